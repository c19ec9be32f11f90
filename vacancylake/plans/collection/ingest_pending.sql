WITH judged AS (
    SELECT q.id AS queue_id, sources.website, q.vacancy_web_id AS web_id, seq,
        CASE
            WHEN v.id IS NOT NULL THEN 'already_stored'
            WHEN seq IS NULL THEN 'no_payload'
            ELSE coalesce(reason, 'inserted')
        END AS outcome
    FROM unscanned_vacancies AS q
    JOIN sources ON sources.id = q.web_source
    LEFT JOIN vacancies AS v USING (web_source, vacancy_web_id)
    LEFT JOIN newest_postings AS p ON p.website = sources.website AND p.web_id = q.vacancy_web_id
    WHERE q.last_checked <= TIMESTAMP '2024-02-01' - INTERVAL 2 HOUR
)
SELECT judged.* EXCLUDE (seq),
    CASE WHEN outcome = 'inserted' THEN TIMESTAMP '2024-02-01' END AS last_checked,
    facts.*, description, programming_languages, year_exp
FROM judged
LEFT JOIN newest_postings AS p ON p.seq = if(outcome = 'inserted', judged.seq, NULL)
