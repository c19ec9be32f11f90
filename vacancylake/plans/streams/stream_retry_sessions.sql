WITH marked AS (
    SELECT *, row_number() OVER timeline AS place,
        fetched_at > lag(fetched_at) OVER timeline + INTERVAL 3 HOUR AS is_new
    FROM (SELECT DISTINCT * FROM detail_payloads)
    WINDOW timeline AS (PARTITION BY website, web_id ORDER BY fetched_at, seq)
), numbered AS (
    SELECT *,
        count(*) FILTER (is_new) OVER (PARTITION BY website, web_id ORDER BY place) AS session_no
    FROM marked
)
SELECT website, web_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
    count(*) AS fetches, count(*) FILTER (coalesce(http_status >= 400, true)) AS http_failures,
    arg_max_null(http_status, place) AS last_status
FROM numbered
GROUP BY website, web_id, session_no
HAVING count(*) >= 2
