SELECT id AS db_id, row_number() OVER (ORDER BY id) AS result_no, v.vacancy_web_id,
    expires > TIMESTAMP '2024-02-01' AS is_live, facts.*
FROM vacancies AS v
JOIN stored_ads USING (id)
WHERE website = 'birch-work.example'
    AND expires > TIMESTAMP '1970-01-01'
    AND published >= TIMESTAMP '2024-02-01' - INTERVAL 365 DAY
    AND (city IS NULL OR facts.city_name IN ('Velmava', 'Ārzelava'))
    AND is_hourly_rate IS NOT true
    AND remote IS NOT true
    AND (salary_min IS NULL OR salary_max IS NULL OR salary_max BETWEEN 1500 AND 6000)
