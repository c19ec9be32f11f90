WITH RECURSIVE subsets AS (
    SELECT id, [skill] AS items FROM vacancy_skills
    UNION ALL
    SELECT id, list_append(items, skill)
    FROM subsets
    JOIN vacancy_skills USING (id)
    WHERE skill > items[-1]
), frequent AS (
    SELECT items, count(*) AS ads, (SELECT count(DISTINCT id) FROM vacancy_skills) AS total
    FROM subsets
    WHERE len(items) >= 2
    GROUP BY items
    HAVING ads >= 2 AND ads * 200 >= (SELECT count(DISTINCT id) FROM vacancy_skills)
)
SELECT array_to_string(items, '|') AS skills, len(items)::INTEGER AS set_size, ads,
    ads / total AS support,
    NOT EXISTS (
        SELECT 1 FROM frequent WHERE len(items) > len(f.items) AND list_has_all(items, f.items)
    ) AS is_maximal
FROM frequent AS f
