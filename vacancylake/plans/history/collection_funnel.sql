WITH listed AS (
    SELECT website, web_id, min(scan_started) AS first_listed FROM scan_listings GROUP BY ALL
), fetched AS (
    SELECT website, web_id, count(*) AS fetches,
        last(reason ORDER BY fetched_at, seq) AS reason
    FROM decoded_fetches
    GROUP BY ALL
), fates AS (
    SELECT website, fetches, first_listed, CASE
        WHEN s.id IS NULL THEN 'unregistered'
        WHEN (s.id, web_id) IN (SELECT (web_source, vacancy_web_id) FROM vacancies) THEN 'stored'
        WHEN (s.id, web_id) IN (SELECT (web_source, vacancy_web_id) FROM unscanned_vacancies)
            THEN 'queued'
        WHEN fetches IS NULL THEN 'no_payload'
        ELSE coalesce(reason, 'not_loaded')
    END AS fate
    FROM listed
    LEFT JOIN fetched USING (website, web_id)
    LEFT JOIN sources AS s USING (website)
)
SELECT website, fate, count(*) AS ads, ads / sum(ads) OVER (PARTITION BY website) AS share,
    coalesce(sum(fetches), 0)::BIGINT AS fetches, min(first_listed) AS first_listed
FROM fates
GROUP BY website, fate
