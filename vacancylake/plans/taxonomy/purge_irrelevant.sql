SELECT id AS vacancy_id, web_source,
    CASE
        WHEN s IS NULL THEN 'no_summary'
        WHEN coalesce(len(s.general_keywords), 0) = 0 THEN 'no_general_keyword'
        WHEN greatest(0, len(s.programming_languages), len(s.frameworks), len(s.technologies),
            len(s.business_software)) = 0 THEN 'no_skill'
        ELSE 'relevant'
    END AS verdict,
    verdict = 'relevant' AS kept
FROM (SELECT *, summarized_description AS s FROM vacancies)
