WITH hits AS (
    SELECT DISTINCT id, alias, unnest(if(
        ends_with(alias, ' '),
        [alias[:-2]],
        [alias || split_part(rest, ' ', 1) FOR rest IN string_split(cleaned, ' ' || alias)[2:]]
    )) AS hit
    FROM cleaned_vacancies
    JOIN current_aliases ON contains(cleaned, ' ' || alias)
), totals AS (
    SELECT alias, count(DISTINCT id) AS alias_ads FROM hits GROUP BY alias
)
SELECT alias, hit, count(*) AS ads, count(*) / any_value(alias_ads) AS share,
    length(hit) <= length(alias) AS is_whole_word
FROM hits
JOIN totals USING (alias)
GROUP BY alias, hit
