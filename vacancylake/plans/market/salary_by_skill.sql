SELECT skill,
    CASE
        WHEN coalesce(summarized_description.year_exp, 0) <= 0 THEN 'unstated'
        WHEN summarized_description.year_exp < 3 THEN 'junior'
        WHEN summarized_description.year_exp < 6 THEN 'middle'
        ELSE 'senior'
    END AS experience_band,
    count(*) AS ads, avg(pay) AS mean_pay, quantile_cont(pay, 0.25) AS p25,
    quantile_cont(pay, 0.5) AS p50, quantile_cont(pay, 0.75) AS p75
FROM vacancy_skills
WHERE pay IS NOT NULL
GROUP BY ALL
