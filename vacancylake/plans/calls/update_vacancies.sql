WITH updated AS (
    SELECT id, seq IS NOT NULL AS was_updated, coalesce(called_at, last_checked) AS last_checked,
        if(was_updated, c.facts, v.facts) AS final_facts,
        if(was_updated, c.description, v.description) AS description,
        if(was_updated, c.summarized_description.year_exp, v.year_exp) AS year_exp
    FROM stored_ads AS v
    LEFT JOIN ordered_calls AS c ON call_kind = 'update' AND vacancy_id = id
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY place DESC) = 1
)
SELECT id, was_updated, last_checked, final_facts.*, description, year_exp FROM updated
