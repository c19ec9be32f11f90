-- Each ad's newest fetch, good or bad, with all that would be stored from it.
SELECT website, web_id, seq, fetched_at, reason,
    struct_pack(
        title, employer_name, salary_min, salary_max, is_hourly_rate, remote, published, expires,
        country_code, city_name
    ) AS facts,
    description, programming_languages, year_exp
FROM decoded_fetches
LEFT JOIN extract_descriptions USING (seq, website, web_id)
LEFT JOIN summarize_payloads USING (seq, website, web_id)
QUALIFY row_number() OVER (PARTITION BY website, web_id ORDER BY fetched_at DESC, seq DESC) = 1
