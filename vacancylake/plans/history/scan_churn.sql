WITH listed AS (
    SELECT website, scan_started, pages, unreadable_pages,
        list_distinct(list(web_id)) AS ids, count(web_id) AS seen
    FROM listing_scans
    LEFT JOIN scan_listings USING (website, scan_started)
    GROUP BY ALL
), compared AS (
    SELECT *, lag(ids, 1, []) OVER (PARTITION BY website ORDER BY scan_started) AS previous
    FROM listed
)
SELECT website, scan_started, pages, unreadable_pages, len(ids) AS ads,
    seen - len(ids) AS repeated_sightings,
    len(ids) - len(list_intersect(ids, previous)) AS appeared,
    len(previous) - len(list_intersect(ids, previous)) AS vanished
FROM compared
