WITH names AS (
    SELECT 'employers' AS lookup, id, title AS name FROM employers
    UNION ALL SELECT 'countries', id, country_code FROM countries
    UNION ALL SELECT 'cities', id, city_name FROM cities
)
SELECT lookup, row_number() OVER (PARTITION BY lookup ORDER BY id) AS row_no, id AS db_id, name,
    NULL::BOOLEAN AS is_stale
FROM names
UNION ALL
SELECT 'websites', row_number() OVER (ORDER BY website), id, website,
    website IN (SELECT website FROM due_sources)
FROM (SELECT website FROM sources UNION SELECT website FROM saved_searches)
LEFT JOIN sources USING (website)
WHERE website IS NOT NULL
