-- Every row of the six tables, under the column names that they share.
SELECT 'sources' AS table_name, id, website AS name, * EXCLUDE (id, website) FROM sources
UNION ALL BY NAME SELECT 'employers' AS table_name, id, title AS name FROM employers
UNION ALL BY NAME SELECT 'countries' AS table_name, id, country_code AS name FROM countries
UNION ALL BY NAME SELECT 'cities' AS table_name, id, city_name AS name FROM cities
UNION ALL BY NAME
SELECT 'vacancies' AS table_name, id, web_source, vacancy_web_id, last_checked,
    v.* EXCLUDE (id, web_source, vacancy_web_id, last_checked, summarized_description),
    summarized_description IS NOT NULL AS has_summary, f.* EXCLUDE (id)
FROM (SELECT COLUMNS(lambda name: name <> 'content_seq') FROM vacancies) AS v
JOIN flat_summaries AS f USING (id)
UNION ALL BY NAME SELECT 'unscanned_vacancies' AS table_name, * FROM unscanned_vacancies
