WITH steps AS (
    SELECT *, lag(salary_max) OVER timeline AS old_pay,
        lag(is_hourly_rate) OVER timeline AS old_period
    FROM good_fetches
    WINDOW timeline AS (PARTITION BY website, web_id ORDER BY fetched_at, seq)
)
SELECT employer_name, count(DISTINCT (website, web_id)) AS revised_ads,
    count(*) FILTER (salary_max > old_pay) AS raises,
    count(*) FILTER (salary_max < old_pay) AS cuts,
    avg(salary_max / old_pay) AS mean_ratio, max(salary_max / old_pay) AS max_ratio
FROM steps
WHERE salary_max <> old_pay AND salary_max > 0 AND old_pay > 0
    AND is_hourly_rate IS NOT DISTINCT FROM old_period AND employer_name IS NOT NULL
GROUP BY employer_name
