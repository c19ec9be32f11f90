SELECT s.*, seq AS payload_seq, fetched_at, title, salary_max, expires
FROM (SELECT DISTINCT website, web_id, scan_started FROM scan_listings) AS s
LEFT JOIN good_fetches AS f
    ON f.website = s.website AND f.web_id = s.web_id AND fetched_at <= scan_started
QUALIFY row_number() OVER (
    PARTITION BY s.website, s.web_id, scan_started ORDER BY fetched_at DESC, seq DESC
) = 1
