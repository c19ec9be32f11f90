WITH fetches AS (
    SELECT website, web_id, fetched_at, seq, struct_pack(
        title, employer_name, salary_min, salary_max, is_hourly_rate, remote, published, expires,
        country_code, city_name, description
    ) AS facts
    FROM good_fetches
    JOIN (SELECT seq, description FROM extract_descriptions) USING (seq)
), steps AS (
    SELECT website, facts IS DISTINCT FROM lag(facts) OVER timeline AS is_change,
        date_sub('day', lag(fetched_at) OVER timeline, fetched_at)::INTEGER AS days_waited
    FROM fetches
    WINDOW timeline AS (PARTITION BY website, web_id ORDER BY fetched_at, seq)
)
SELECT website, days_waited, count(*) AS refetches, count(*) FILTER (is_change) AS changed,
    changed / refetches AS change_share
FROM steps
WHERE days_waited IS NOT NULL
GROUP BY website, days_waited
