WITH dated AS (
    SELECT cleaned, published >= TIMESTAMP '2024-02-01' - INTERVAL 30 DAY AS is_recent
    FROM cleaned_vacancies
    WHERE published IS NOT NULL
), terms AS (
    SELECT term, count(*) FILTER (is_recent) AS recent_ads,
        count(*) FILTER (NOT is_recent) AS earlier_ads
    FROM (SELECT is_recent, unnest(list_distinct(string_split(cleaned, ' '))) AS term FROM dated)
    WHERE length(term) >= 3 AND regexp_matches(term, '^\pL')
    GROUP BY term
), scored AS (
    SELECT *, ((recent_ads + 1) / (earlier_ads + 1)) * (
        SELECT (count(*) FILTER (NOT is_recent) + 1) / (count(*) FILTER (is_recent) + 1) FROM dated
    ) AS growth
    FROM terms
    WHERE recent_ads >= 5
        AND NOT EXISTS (SELECT 1 FROM current_aliases WHERE starts_with(term || ' ', alias))
)
SELECT term, row_number() OVER (ORDER BY growth DESC, term)::INTEGER AS rank_no,
    recent_ads, earlier_ads, growth
FROM scored
QUALIFY rank_no <= 100
