-- Each listing page once. Its entries are null if it is unreadable.
WITH parsed AS (
    SELECT DISTINCT * REPLACE (
        CASE WHEN http_status < 400 AND json_valid(body) THEN body END AS body
    )
    FROM listing_payloads
)
SELECT seq, website, feed, scan_started, fetched_at,
    json_extract(body, if(feed = 'nested', '$.vacancies', '$')) AS items,
    CASE WHEN json_type(items) = 'ARRAY' THEN json_extract(items, '$[*]') END AS entries
FROM parsed
