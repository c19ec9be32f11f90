WITH favourites AS (
    SELECT employer, array_to_string(list(skill ORDER BY ads DESC, skill)[:3], '|') AS top_skills
    FROM (SELECT employer, skill, count(*) AS ads FROM vacancy_skills GROUP BY ALL)
    GROUP BY employer
)
SELECT e.id AS employer_id, count(v.id) AS ads,
    count(*) FILTER (expires > TIMESTAMP '2024-02-01') AS live_ads,
    count(DISTINCT web_source) AS boards, min(published) AS first_published,
    max(published) AS last_published, avg(remote::INTEGER) AS remote_share,
    median(pay) AS median_pay,
    coalesce(any_value(top_skills), '') AS top_skills
FROM employers AS e
LEFT JOIN skilled_vacancies AS v ON v.employer = e.id
LEFT JOIN favourites ON favourites.employer = e.id
GROUP BY e.id
