SELECT website, scan_started, count(*) AS pages, count(*) - count(entries) AS unreadable_pages
FROM listing_pages
GROUP BY ALL
