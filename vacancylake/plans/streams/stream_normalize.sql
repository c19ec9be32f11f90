SELECT * EXCLUDE (feed)
FROM (SELECT seq, website, web_id, fetched_at, reason FROM decoded_fetches)
LEFT JOIN good_fetches USING (seq, website, web_id, fetched_at)
