-- New ids are the store's choice, so they are null here.
SELECT web_source, vacancy_web_id, id, false AS is_new, last_checked, facts.* FROM stored_ads
UNION ALL
SELECT web_source, vacancy_web_id, NULL, true, called_at, facts.*
FROM ordered_calls
ANTI JOIN vacancies USING (web_source, vacancy_web_id)
WHERE call_kind = 'add' AND web_source IS NOT NULL AND web_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY web_source, web_id ORDER BY place) = 1
