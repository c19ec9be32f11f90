WITH new_lists AS (
    SELECT vacancy_id, category, list(label ORDER BY label_no) AS labels
    FROM tag_keywords
    JOIN (SELECT DISTINCT category, label, label_no FROM current_aliases) USING (category, label)
    GROUP BY ALL
), old_lists AS (
    SELECT id AS vacancy_id, s,
        unnest(['programmingLanguages', 'frameworks', 'technologies', 'businessSoftware',
            'general']) AS category,
        unnest([s.programming_languages, s.frameworks, s.technologies, s.business_software,
            s.general_keywords]) AS stored
    FROM (SELECT id, summarized_description AS s FROM vacancies)
), compared AS (
    SELECT *, coalesce(array_to_string(labels, '|'), '') AS joined,
        coalesce(len(list_intersect(labels, stored)), 0) AS kept
    FROM old_lists
    LEFT JOIN new_lists USING (vacancy_id, category)
)
SELECT vacancy_id,
    max(joined) FILTER (category = 'programmingLanguages') AS programming_languages,
    max(joined) FILTER (category = 'frameworks') AS frameworks,
    max(joined) FILTER (category = 'technologies') AS technologies,
    max(joined) FILTER (category = 'businessSoftware') AS business_software,
    max(joined) FILTER (category = 'general') AS general_keywords,
    coalesce(max(array_to_string(s.languages, '|')), '') AS languages,
    max(year_exp) AS year_exp,
    sum(coalesce(len(labels), 0) - kept)::INTEGER AS labels_gained,
    sum(coalesce(list_unique(stored), 0) - kept)::INTEGER AS labels_lost
FROM compared
JOIN max_experience_years USING (vacancy_id)
GROUP BY vacancy_id
