WITH known AS (
    SELECT website, web_id FROM stored_ads
    UNION
    SELECT website, vacancy_web_id FROM unscanned_vacancies JOIN sources ON sources.id = web_source
    UNION SELECT website, web_id FROM scan_listings SEMI JOIN sources USING (website)
), settled AS (
    SELECT website, web_id,
        CASE
            WHEN id IS NULL THEN if(seq IS NULL, 'queued', 'inserted')
            WHEN fetched_at > coalesce(last_checked, '-infinity') THEN 'refreshed'
            ELSE 'unchanged'
        END AS state,
        if(state = 'unchanged', last_checked, fetched_at) AS stamp,
        if(state = 'unchanged', facts, struct_pack(
            title, employer_name, salary_min, salary_max, is_hourly_rate, remote, published,
            expires, country_code, city_name
        )) AS final_facts
    FROM known
    LEFT JOIN stored_ads USING (website, web_id)
    LEFT JOIN newest_good_fetches USING (website, web_id)
)
SELECT website, web_id, state, stamp AS last_checked, final_facts.* FROM settled
