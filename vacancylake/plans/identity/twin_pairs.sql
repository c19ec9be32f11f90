WITH keyed AS (
    SELECT v.*, name_key
    FROM titled_vacancies AS v
    JOIN employer_keys ON employer_keys.id = employer
    WHERE name_key <> ''
)
SELECT a.id, b.id AS twin_id, b.web_source AS twin_source,
    (a.published, a.id) < (b.published, b.id) AS is_earlier
FROM keyed AS a
JOIN keyed AS b USING (name_key, title_key)
WHERE a.web_source <> b.web_source
    AND b.published BETWEEN a.published - INTERVAL 168 HOUR AND a.published + INTERVAL 168 HOUR
