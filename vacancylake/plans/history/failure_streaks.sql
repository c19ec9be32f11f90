WITH marked AS (
    SELECT *, row_number() OVER timeline AS place, place - count(reason) OVER timeline AS successes,
        lead(fetched_at) OVER timeline AS next_fetch
    FROM decoded_fetches
    WINDOW timeline AS (PARTITION BY website, web_id ORDER BY fetched_at, seq)
)
SELECT arg_min(seq, place) AS first_seq, website, web_id, min(fetched_at) AS started_at,
    max(fetched_at) AS ended_at, count(*) AS failures, arg_max(reason, place) AS last_reason,
    arg_max_null(next_fetch, place) AS recovered_at
FROM marked
WHERE reason IS NOT NULL
GROUP BY website, web_id, successes
HAVING count(*) >= 3
