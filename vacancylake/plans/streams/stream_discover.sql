SELECT web_source, vacancy_web_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    count(DISTINCT seq) AS pages
FROM (
    SELECT *, id AS web_source, web_id AS vacancy_web_id
    FROM scan_listings
    JOIN sources USING (website)
)
ANTI JOIN vacancies USING (web_source, vacancy_web_id)
ANTI JOIN unscanned_vacancies USING (web_source, vacancy_web_id)
GROUP BY ALL
