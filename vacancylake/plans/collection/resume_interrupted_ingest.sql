WITH claimed AS (
    SELECT q.id AS queue_id, web_source, vacancy_web_id, v.id AS stored_id, v.last_checked,
        CASE
            WHEN q.last_checked <= TIMESTAMP '2024-01-31 22:00:00' THEN 1
            WHEN q.last_checked <= TIMESTAMP '2024-02-01 00:00:00' THEN 2
        END AS first_run,
        CASE WHEN v.id IS NULL AND seq IS NOT NULL AND reason IS NULL THEN first_run END
            AS inserted_in_run
    FROM unscanned_vacancies AS q
    JOIN sources ON sources.id = q.web_source
    LEFT JOIN vacancies AS v USING (web_source, vacancy_web_id)
    LEFT JOIN newest_postings AS p ON p.website = sources.website AND p.web_id = q.vacancy_web_id
)
SELECT queue_id, web_source, vacancy_web_id, coalesce(3 - first_run, 0) AS times_claimed,
    first_run IS NULL AS still_queued,
    (coalesce(stored_id, inserted_in_run) IS NOT NULL)::BIGINT AS stored_copies,
    inserted_in_run,
    coalesce(TIMESTAMP '2024-02-01' + to_hours(2 * (inserted_in_run - 1)), last_checked)
        AS last_checked
FROM claimed
