SELECT website, date_trunc('hour', fetched_at) AS hour_start, count(*) AS fetches,
    count(*) FILTER (http_status IS NULL) AS no_response,
    count(*) FILTER (http_status BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (http_status >= 500) AS server_errors,
    (no_response + client_errors + server_errors) / fetches AS failure_share,
    fetches >= 2 AND failure_share > 0.5 AS alarm
FROM (SELECT DISTINCT * FROM detail_payloads)
GROUP BY website, hour_start
