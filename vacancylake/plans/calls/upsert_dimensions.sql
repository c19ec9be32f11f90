-- New ids are the store's choice, so they are null here.
WITH known AS (
    SELECT 'employer' AS dimension, title AS name, id FROM employers
    UNION ALL SELECT 'country', country_code, id FROM countries
    UNION ALL SELECT 'city', city_name, id FROM cities
), mentions AS (
    SELECT seq, unnest(['employer', 'country', 'city']) AS dimension,
        unnest([employer_name, country_code, city_name]) AS name
    FROM ordered_calls
    WHERE call_kind IN ('add', 'update')
)
SELECT dimension, name, id, id IS NULL AS is_new, count(seq) AS calls
FROM known
FULL JOIN mentions USING (dimension, name)
WHERE name IS NOT NULL
GROUP BY ALL
