WITH RECURSIVE fields AS (
    SELECT seq, website, fetched_at, NULL::VARCHAR AS field_path, ad AS content
    FROM fetched_ads
    WHERE ad IS NOT NULL
    UNION ALL
    SELECT seq, website, fetched_at, concat_ws('.', field_path, child.key), child.value
    FROM fields, json_each(content) AS child
    WHERE json_type(content) = 'OBJECT'
), totals AS (
    SELECT website, count(*) AS ads FROM fields WHERE field_path IS NULL GROUP BY website
)
SELECT website, field_path,
    CASE
        WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(content) = 'VARCHAR' THEN 'string'
        ELSE coalesce(lower(json_type(content)), 'null')
    END AS json_type,
    count(DISTINCT seq) AS payloads,
    count(DISTINCT seq) / any_value(ads) AS share,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen
FROM fields
JOIN totals USING (website)
WHERE field_path IS NOT NULL
GROUP BY ALL
