SELECT website, web_id, fetched_at, seq, http_status
FROM detail_payloads
QUALIFY row_number() OVER (PARTITION BY website, web_id ORDER BY fetched_at DESC, seq DESC) = 1
