WITH marked AS (
    SELECT id, website, rescan_seconds, scanning_seconds,
        coalesce(call_kind = 'scan_start', scanning) AS scanning,
        coalesce(called_at, status_updated) AS status_updated
    FROM sources
    LEFT JOIN (SELECT * FROM ordered_calls WHERE call_kind IN ('scan_start', 'scan_end'))
        USING (website)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY place DESC) = 1
)
SELECT id, website, scanning, status_updated,
    status_updated + to_seconds(
        CASE scanning WHEN true THEN scanning_seconds WHEN false THEN rescan_seconds END
    ) AS due_at,
    coalesce(due_at <= TIMESTAMP '2024-02-03', false) AS is_due
FROM marked
