-- Each detail payload once, with its document and its ad where those are JSON objects.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN http_status < 400 AND json_valid(body) THEN body END AS any_json
    FROM detail_payloads
)
SELECT *,
    CASE WHEN json_type(any_json) = 'OBJECT' THEN any_json END AS document,
    json_extract(document, if(feed = 'flat', '$', '/pageProps/vacancy/' || web_id)) AS any_ad,
    CASE WHEN json_type(any_ad) = 'OBJECT' THEN any_ad END AS ad
FROM parsed
