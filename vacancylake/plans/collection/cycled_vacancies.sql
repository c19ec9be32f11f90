-- All ads after a cycle. New ids are the store's choice, so they are null here.
SELECT website, web_id, id, 'untouched' AS outcome, last_checked, facts.*,
    programming_languages, year_exp
FROM stored_ads
WHERE id NOT IN (SELECT id FROM stale_vacancies)
UNION ALL
SELECT website, web_id, refresh_stale.* EXCLUDE (description)
    REPLACE (if(outcome = 'refreshed', outcome, 'deferred') AS outcome)
FROM refresh_stale
JOIN stored_ads USING (id)
UNION ALL
SELECT p.website, web_id, NULL, 'inserted', TIMESTAMP '2024-02-01', facts.*,
    programming_languages, year_exp
FROM discover_listings AS q
ANTI JOIN vacancies USING (web_source, vacancy_web_id)
JOIN sources ON sources.id = web_source
JOIN newest_postings AS p ON p.website = sources.website AND web_id = vacancy_web_id
WHERE reason IS NULL AND q.last_checked <= TIMESTAMP '2024-02-01' - INTERVAL 2 HOUR
