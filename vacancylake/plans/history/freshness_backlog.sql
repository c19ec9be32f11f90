WITH waiting AS (
    SELECT web_source, true AS is_queued, last_checked,
        last_checked <= TIMESTAMP '2024-02-01' - INTERVAL 2 HOUR AS is_due
    FROM unscanned_vacancies
    UNION ALL
    SELECT web_source, false, last_checked, id IN (SELECT id FROM stale_vacancies) FROM vacancies
)
SELECT website, website IN (SELECT website FROM due_sources) AS scan_due,
    count(*) FILTER (is_queued) AS queued,
    count(*) FILTER (is_queued AND is_due) AS queued_due,
    count(*) FILTER (NOT is_queued) AS stored,
    count(*) FILTER (NOT is_queued AND is_due) AS stale_due,
    count(web_source) - count(last_checked) AS never_due,
    (queued_due + 19) // 20 + (stale_due + 19) // 20 AS claims_needed
FROM sources
LEFT JOIN waiting ON web_source = id
GROUP BY website
