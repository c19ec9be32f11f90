SELECT id AS db_id, web_source, vacancy_web_id,
    ceil(row_number() OVER (PARTITION BY web_source ORDER BY q.last_checked, id) / 20)::INTEGER
        AS claim_no,
    q.last_checked AS previous_checked, TIMESTAMP '2024-02-01' AS last_checked
FROM unscanned_vacancies AS q
WHERE q.last_checked <= TIMESTAMP '2024-02-01' - INTERVAL 2 HOUR
QUALIFY claim_no <= 2
