SELECT id AS db_id, title, employer AS employer_id, salary_min, salary_max, is_hourly_rate, remote,
    published, expires, country AS country_id, city AS city_id, vacancy_web_id, description,
    flat_summaries.* EXCLUDE (id)
FROM vacancies
JOIN flat_summaries USING (id)
WHERE web_source = (SELECT id FROM sources WHERE website = 'alder-jobs.example')
    AND expires > TIMESTAMP '2024-02-01'
    AND published >= TIMESTAMP '2024-02-01' - INTERVAL 30 DAY
    AND (country IS NULL
        OR country IN (SELECT id FROM countries WHERE country_code IN ('LV', 'EE', 'LT')))
    AND is_hourly_rate IS NOT true
    AND remote IS NOT false
    AND (salary_min IS NULL OR salary_max IS NULL OR salary_max BETWEEN 1000 AND 4000)
