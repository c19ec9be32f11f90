WITH judged AS (
    SELECT id,
        if(p.fetched_at > v.last_checked, coalesce(reason, 'refreshed'), 'no_payload') AS outcome,
        outcome = 'refreshed' AS is_fresh,
        TIMESTAMP '2024-02-01' - to_hours(if(is_fresh, 0, 118)) AS stamp,
        if(is_fresh, p.facts, v.facts) AS final_facts,
        if(is_fresh, p.description, v.description) AS description,
        if(is_fresh, p.programming_languages, v.programming_languages) AS programming_languages,
        if(is_fresh, p.year_exp, v.year_exp) AS year_exp
    FROM stored_ads AS v
    LEFT JOIN newest_postings AS p USING (website, web_id)
    WHERE id IN (SELECT id FROM stale_vacancies)
)
SELECT id, outcome, stamp AS last_checked, final_facts.*, description, programming_languages,
    year_exp
FROM judged
