SELECT id, web_source, vacancy_web_id, last_checked
FROM vacancies
WHERE last_checked <= TIMESTAMP '2024-02-01' - INTERVAL 5 DAY
    AND (expires IS NULL OR expires >= TIMESTAMP '2024-02-01' - INTERVAL 24 HOUR)
