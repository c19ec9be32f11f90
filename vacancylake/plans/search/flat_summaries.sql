-- Each stored summary with its lists joined: '' for an empty list and null for a null one.
WITH joined AS (
    SELECT id, s, [
        CASE WHEN items IS NOT NULL THEN coalesce(array_to_string(items, '|'), '') END
        FOR items IN [s.programming_languages, s.frameworks, s.technologies, s.business_software,
            s.general_keywords, s.languages]
    ] AS lists
    FROM (SELECT id, summarized_description AS s FROM vacancies)
)
SELECT id, lists[1] AS programming_languages, lists[2] AS frameworks, lists[3] AS technologies,
    lists[4] AS business_software, lists[5] AS general_keywords, lists[6] AS languages,
    s.year_exp AS year_exp
FROM joined
