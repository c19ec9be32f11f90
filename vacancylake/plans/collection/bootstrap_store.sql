SELECT website, count(web_id) - count(seq) AS queued_ads, count(seq) AS stored_ads,
    count(DISTINCT employer_name) AS employers, count(DISTINCT country_code) AS countries,
    count(DISTINCT city_name) AS cities, count(*) FILTER (remote) AS remote_ads,
    count(*) FILTER (programming_languages <> '') AS tagged_ads, max(published) AS latest_published
FROM (SELECT DISTINCT website FROM listing_payloads)
LEFT JOIN (SELECT DISTINCT website, web_id FROM scan_listings) USING (website)
LEFT JOIN newest_good_fetches USING (website, web_id)
LEFT JOIN summarize_payloads USING (seq, website, web_id)
GROUP BY website
