WITH uses AS (
    SELECT 'employer' AS dimension, d.id AS db_id, d.title AS name, v.id, expires
    FROM employers AS d LEFT JOIN vacancies AS v ON employer = d.id
    UNION ALL
    SELECT 'country', d.id, country_code, v.id, expires
    FROM countries AS d LEFT JOIN vacancies AS v ON country = d.id
    UNION ALL
    SELECT 'city', d.id, city_name, v.id, expires
    FROM cities AS d LEFT JOIN vacancies AS v ON city = d.id
)
SELECT dimension, db_id, name, row_number() OVER (PARTITION BY dimension ORDER BY db_id) AS list_no,
    count(id) AS ads, count(id) FILTER (expires > TIMESTAMP '2024-02-01') AS live_ads
FROM uses
GROUP BY dimension, db_id, name
