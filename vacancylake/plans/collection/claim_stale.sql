SELECT id AS db_id, web_source, vacancy_web_id,
    row_number() OVER (PARTITION BY web_source ORDER BY v.last_checked, id)::INTEGER AS claim_rank,
    v.last_checked AS previous_checked, TIMESTAMP '2024-02-01' - INTERVAL 118 HOUR AS last_checked
FROM stale_vacancies AS v
QUALIFY claim_rank <= 20
