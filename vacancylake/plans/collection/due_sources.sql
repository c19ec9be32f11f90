SELECT id AS web_source, website
FROM sources
WHERE (NOT scanning AND status_updated + to_seconds(rescan_seconds) <= TIMESTAMP '2024-02-01')
    OR (scanning AND status_updated + to_seconds(scanning_seconds) <= TIMESTAMP '2024-02-01')
