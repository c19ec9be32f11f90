WITH demand AS (
    SELECT date_trunc('month', published)::DATE AS month_start, skill, count(*) AS ads
    FROM vacancy_skills
    WHERE published IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    ads / (SELECT count(*) FROM vacancies WHERE date_trunc('month', published) = month_start)
        AS share,
    rank() OVER (PARTITION BY month_start ORDER BY ads DESC)::INTEGER AS rank_no,
    (
        SELECT coalesce(sum(ads), 0)::BIGINT FROM demand
        WHERE skill = d.skill AND date_diff('month', month_start, d.month_start) = 1
    ) AS previous_ads,
    (
        SELECT sum(ads)::BIGINT FROM demand
        WHERE skill = d.skill AND date_diff('month', month_start, d.month_start) BETWEEN 0 AND 2
    ) AS ads_3_months
FROM demand AS d
