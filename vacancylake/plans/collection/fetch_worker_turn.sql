WITH dequeued AS (
    SELECT db_id AS queue_id FROM claim_pending WHERE claim_no = 1
), claimed AS (
    SELECT website, web_id, 'ingest' AS stage, * EXCLUDE (queue_id, website, web_id)
    FROM ingest_pending SEMI JOIN dequeued USING (queue_id)
    UNION ALL
    SELECT website, web_id, 'refresh', refreshed.* EXCLUDE (id)
    FROM refresh_stale AS refreshed
    JOIN stored_ads USING (id)
    WHERE id IN (SELECT db_id FROM claim_stale)
), written AS (
    SELECT * EXCLUDE (stage, outcome) FROM claimed WHERE last_checked IS NOT NULL
), final_ads AS (
    SELECT * FROM written
    UNION ALL
    SELECT website, web_id, last_checked, facts.*, description, programming_languages, year_exp
    FROM stored_ads ANTI JOIN written USING (website, web_id)
), final_queue AS (
    SELECT website, vacancy_web_id AS web_id
    FROM unscanned_vacancies AS q
    JOIN sources ON sources.id = web_source
    WHERE q.id NOT IN (SELECT queue_id FROM dequeued)
)
SELECT claimed.website, claimed.web_id, stage, outcome, final_ads.* EXCLUDE (website, web_id),
    final_queue.web_id IS NOT NULL AS is_queued
FROM claimed
LEFT JOIN final_ads USING (website, web_id)
LEFT JOIN final_queue USING (website, web_id)
