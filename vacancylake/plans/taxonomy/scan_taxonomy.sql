WITH labels AS (
    SELECT revision, categories.key AS category, entries.key AS label,
        list_position(json_keys(categories.value), entries.key) AS label_no,
        entries.value ->> '$[*]' AS aliases
    FROM taxonomy_files, json_each(body) AS categories, json_each(categories.value) AS entries
), numbered AS (
    SELECT *, unnest(generate_series(least(1, len(aliases)), len(aliases)))::INTEGER AS alias_no
    FROM labels
)
SELECT revision, category, label, alias_no, label_no, aliases[alias_no] AS alias,
    coalesce(
        alias = lower(alias) AND NOT contains(alias, '  ')
            AND NOT regexp_matches(replace(alias, ' ', ''), '[\s\v\x85\pZ();:,\[\]/{}<>?!.]'),
        false
    ) AS can_match
FROM numbered
