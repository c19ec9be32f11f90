-- New ids are the store's choice, so they are null here.
WITH originals AS (
    SELECT id, v.web_source, v.vacancy_web_id, min(place) AS deleted_at
    FROM vacancies AS v
    LEFT JOIN ordered_calls ON call_kind = 'delete' AND vacancy_id = id
    GROUP BY ALL
)
SELECT web_source, vacancy_web_id, id, if(was_updated, 'updated', 'stored') AS origin,
    u.* EXCLUDE (id, was_updated, description, year_exp)
FROM originals
JOIN update_vacancies AS u USING (id)
WHERE deleted_at IS NULL
UNION ALL
SELECT web_source, vacancy_web_id, NULL, if(id IS NULL, 'added', 'readded'), called_at, facts.*
FROM ordered_calls
LEFT JOIN originals USING (web_source, vacancy_web_id)
WHERE call_kind = 'add' AND web_source IS NOT NULL AND web_id IS NOT NULL
    AND (id IS NULL OR place > deleted_at)
QUALIFY row_number() OVER (PARTITION BY web_source, web_id ORDER BY place) = 1
