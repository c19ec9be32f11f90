WITH aliases AS (
    SELECT *
    FROM scan_taxonomy
    JOIN (SELECT revision, rank() OVER (ORDER BY revision DESC) AS age FROM taxonomy_files)
        USING (revision)
    WHERE age <= 2
), changes AS (
    SELECT category, label,
        CASE
            WHEN max(age) = 1 THEN 'added'
            WHEN min(age) = 2 THEN 'removed'
            WHEN list_sort(list_distinct(list(alias) FILTER (age = 1)))
                = list_sort(list_distinct(list(alias) FILTER (age = 2))) THEN 'same'
            ELSE 'edited'
        END AS label_change
    FROM aliases
    GROUP BY ALL
), tagged AS (
    SELECT id, category, label, bool_or(age = 2) AS had, bool_or(age = 1) AS has
    FROM cleaned_vacancies
    JOIN aliases ON contains(cleaned, ' ' || alias)
    GROUP BY ALL
)
SELECT category, label, label_change,
    count(*) FILTER (had) AS ads_before, count(*) FILTER (has) AS ads_after,
    count(*) FILTER (has AND NOT had) AS gained, count(*) FILTER (had AND NOT has) AS lost
FROM changes
LEFT JOIN tagged USING (category, label)
GROUP BY ALL
