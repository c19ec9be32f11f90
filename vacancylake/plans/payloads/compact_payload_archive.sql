WITH islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY website, web_id ORDER BY fetched_at, seq) AS place,
        place - row_number() OVER (
            PARTITION BY website, web_id, http_status, body ORDER BY fetched_at, seq
        ) AS island
    FROM (SELECT DISTINCT * FROM detail_payloads)
)
SELECT arg_min(seq, place) AS seq, website, web_id, min(fetched_at) AS fetched_at,
    max(fetched_at) AS last_fetched_at, http_status, count(*) AS fetches, strlen(body) AS body_bytes
FROM islands
GROUP BY website, web_id, http_status, body, island
