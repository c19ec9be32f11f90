WITH checked AS (
    SELECT website, max(scan_started) AS checked_scan
    FROM listing_scans
    WHERE unreadable_pages = 0
    GROUP BY website
)
SELECT id AS vacancy_id, website, vacancy_web_id, checked_scan, max(scan_started) AS last_listed
FROM stored_ads
JOIN checked USING (website)
LEFT JOIN scan_listings USING (website, web_id)
WHERE facts.expires > TIMESTAMP '2024-02-01' AND facts.published <= checked_scan
GROUP BY ALL
HAVING count(*) FILTER (scan_started >= checked_scan) = 0
