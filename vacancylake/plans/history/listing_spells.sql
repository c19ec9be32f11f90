WITH complete AS (
    SELECT website, scan_started, row_number() OVER board AS scan_no,
        lead(scan_started) OVER board AS next_scan
    FROM listing_scans
    WHERE unreadable_pages = 0
    WINDOW board AS (PARTITION BY website ORDER BY scan_started)
), marked AS (
    SELECT *, scan_no - 1 IS DISTINCT FROM lag(scan_no) OVER ad AS starts_spell
    FROM (SELECT DISTINCT website, web_id, scan_started FROM scan_listings)
    JOIN complete USING (website, scan_started)
    WINDOW ad AS (PARTITION BY website, web_id ORDER BY scan_no)
), numbered AS (
    SELECT *, sum(starts_spell::INTEGER) OVER ad AS spell_no
    FROM marked
    WINDOW ad AS (PARTITION BY website, web_id ORDER BY scan_no)
)
SELECT website, web_id, spell_no::INTEGER AS spell_no, min(scan_started) AS first_scan,
    max(scan_started) AS last_scan, count(*) AS scans, arg_max_null(next_scan, scan_no) AS ended_at
FROM numbered
GROUP BY ALL
