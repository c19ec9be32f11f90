WITH numbered AS (
    SELECT seq, website, feed, scan_started, fetched_at,
        unnest(entries) AS entry, generate_subscripts(entries, 1)::INTEGER AS entry_no
    FROM listing_pages
)
SELECT seq, entry_no, website, scan_started, fetched_at, entry ->> '$.id' AS web_id
FROM numbered
WHERE json_type(entry, '$.id') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
    AND (feed = 'flat' OR list_contains(json_extract(entry, '$.categories[*]')::VARCHAR[], '10'))
