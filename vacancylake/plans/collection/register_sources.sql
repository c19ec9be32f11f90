-- New ids are the store's choice, so they are null here.
SELECT website, id, scanning, status_updated, rescan_seconds, scanning_seconds, false AS is_new
FROM sources
UNION ALL
SELECT website, NULL, false, TIMESTAMP '1970-01-01', 259200, 7200, true
FROM (SELECT website FROM listing_payloads UNION SELECT website FROM detail_payloads)
ANTI JOIN sources USING (website)
