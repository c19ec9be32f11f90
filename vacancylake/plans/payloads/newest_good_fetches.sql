SELECT * EXCLUDE (feed)
FROM good_fetches
QUALIFY row_number() OVER (PARTITION BY website, web_id ORDER BY fetched_at DESC, seq DESC) = 1
