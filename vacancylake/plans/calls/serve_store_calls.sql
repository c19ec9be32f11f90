-- New ids are the store's choice, so this leaves the column id out.
WITH targeted AS (
    SELECT c.* EXCLUDE (web_source, vacancy_web_id),
        CASE
            WHEN call_kind IN ('scan_start', 'scan_end') THEN c.web_source
            WHEN call_kind IN ('add', 'enqueue') THEN if(web_id IS NULL, NULL, c.web_source)
            ELSE coalesce(v.web_source, q.web_source)
        END AS web_source,
        CASE
            WHEN call_kind IN ('add', 'enqueue') THEN if(c.web_source IS NULL, NULL, web_id)
            ELSE coalesce(v.vacancy_web_id, q.vacancy_web_id)
        END AS vacancy_web_id
    FROM ordered_calls AS c
    LEFT JOIN vacancies AS v ON v.id = if(call_kind IN ('update', 'delete'), vacancy_id, NULL)
    LEFT JOIN unscanned_vacancies AS q ON q.id = if(call_kind = 'dequeue', queue_id, NULL)
), originals AS (
    SELECT t.*,
        v.id IS NOT NULL AND count(*) FILTER (call_kind = 'delete') OVER earlier = 0 AS has_vacancy,
        q.id IS NOT NULL AND count(*) FILTER (call_kind = 'dequeue') OVER earlier = 0 AS has_row
    FROM targeted AS t
    LEFT JOIN vacancies AS v USING (web_source, vacancy_web_id)
    LEFT JOIN unscanned_vacancies AS q USING (web_source, vacancy_web_id)
    WINDOW earlier AS (
        PARTITION BY t.web_source, t.vacancy_web_id ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), after_adds AS (
    SELECT *, count(*) FILTER (call_kind = 'add' AND NOT has_vacancy)
        OVER (PARTITION BY web_source, vacancy_web_id ORDER BY seq) AS free_adds
    FROM originals
), judged AS (
    SELECT *, call_kind = 'enqueue' AND NOT (has_vacancy OR has_row OR free_adds > 0) AS finds_room,
        CASE
            WHEN web_source IS NULL THEN 'no_target'
            WHEN call_kind IN ('update', 'delete') AND NOT has_vacancy THEN 'ignored'
            WHEN call_kind = 'dequeue' AND NOT has_row THEN 'ignored'
            WHEN call_kind = 'add' AND (has_vacancy OR free_adds > 1) THEN 'ignored'
            WHEN call_kind = 'enqueue' AND (NOT finds_room OR count(*) FILTER (finds_room)
                OVER (PARTITION BY web_source, vacancy_web_id ORDER BY seq) > 1) THEN 'ignored'
            ELSE 'applied'
        END AS outcome
    FROM after_adds
), applied AS (
    SELECT * FROM judged WHERE outcome = 'applied'
), final_ads AS (
    SELECT * FROM (
        SELECT web_source, vacancy_web_id, NULL AS seq, 'add' AS call_kind, last_checked, facts,
            description
        FROM stored_ads
        UNION ALL
        SELECT web_source, vacancy_web_id, seq, call_kind, called_at, facts, description
        FROM applied WHERE call_kind IN ('add', 'update', 'delete')
    )
    QUALIFY row_number() OVER (PARTITION BY web_source, vacancy_web_id ORDER BY seq DESC) = 1
        AND call_kind <> 'delete'
), final_queue AS (
    SELECT web_source, vacancy_web_id FROM unscanned_vacancies
    EXCEPT SELECT web_source, vacancy_web_id FROM applied WHERE call_kind = 'dequeue'
    UNION SELECT web_source, vacancy_web_id FROM applied WHERE call_kind = 'enqueue'
), final_sources AS (
    SELECT * FROM (
        SELECT id AS web_source, NULL AS seq, scanning, status_updated FROM sources
        UNION ALL
        SELECT web_source, seq, call_kind = 'scan_start', called_at
        FROM applied WHERE call_kind IN ('scan_start', 'scan_end')
    )
    QUALIFY row_number() OVER (PARTITION BY web_source ORDER BY seq DESC) = 1
)
SELECT j.seq, j.call_kind, outcome, j.web_source, j.vacancy_web_id, scanning, status_updated,
    if(j.vacancy_web_id IS NULL, NULL, a.web_source IS NOT NULL) AS is_stored,
    if(j.vacancy_web_id IS NULL, NULL, q.web_source IS NOT NULL) AS is_queued,
    a.last_checked, unnest(a.facts), a.description
FROM judged AS j
LEFT JOIN final_sources USING (web_source)
LEFT JOIN final_ads AS a USING (web_source, vacancy_web_id)
LEFT JOIN final_queue AS q USING (web_source, vacancy_web_id)
