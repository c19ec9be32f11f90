SELECT s.website, s.web_id, scan_started, count(DISTINCT seq) AS attempts,
    min(fetched_at) FILTER (http_status < 400) AS first_ok_at,
    (epoch_us(first_ok_at) - epoch_us(scan_started)) // 1000000 AS lag_seconds
FROM (SELECT DISTINCT website, web_id, scan_started FROM scan_listings) AS s
LEFT JOIN detail_payloads AS d ON d.website = s.website AND d.web_id = s.web_id
    AND fetched_at >= scan_started AND fetched_at < scan_started + INTERVAL 72 HOUR
GROUP BY s.website, s.web_id, scan_started
