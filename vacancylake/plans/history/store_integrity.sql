WITH owned AS (
    SELECT 'sources.id' AS key_name, id::VARCHAR AS held FROM sources
    UNION ALL SELECT 'employers.id', id FROM employers
    UNION ALL SELECT 'countries.id', id FROM countries
    UNION ALL SELECT 'cities.id', id FROM cities
    UNION ALL SELECT 'vacancies.id', id FROM vacancies
    UNION ALL SELECT 'unscanned_vacancies.id', id FROM unscanned_vacancies
    UNION ALL SELECT 'sources(website)', website FROM sources
    UNION ALL SELECT 'employers(title)', title FROM employers
    UNION ALL SELECT 'countries(country_code)', country_code FROM countries
    UNION ALL SELECT 'cities(city_name)', city_name FROM cities
    UNION ALL
    SELECT 'vacancies(web_source, vacancy_web_id)', web_source || ' ' || vacancy_web_id
    FROM vacancies
    UNION ALL
    SELECT 'unscanned_vacancies(web_source, vacancy_web_id)', web_source || ' ' || vacancy_web_id
    FROM unscanned_vacancies
), pointed_to AS (
    SELECT 'sources.id' AS key_name, web_source::VARCHAR AS held FROM vacancies
    UNION SELECT 'sources.id', web_source FROM unscanned_vacancies
    UNION SELECT 'employers.id', employer FROM vacancies
    UNION SELECT 'countries.id', country FROM vacancies
    UNION SELECT 'cities.id', city FROM vacancies
)
SELECT key_name, count(held) AS key_values, count(held) FILTER (owners > 1) AS repeated,
    count(*) FILTER (owners IS NULL) AS missing,
    coalesce(max(owners) FILTER (held IS NULL), 0) AS nulls
FROM (SELECT *, count(*) AS owners FROM owned GROUP BY ALL)
FULL JOIN pointed_to USING (key_name, held)
WHERE held IS NOT NULL OR owners IS NOT NULL
GROUP BY key_name
