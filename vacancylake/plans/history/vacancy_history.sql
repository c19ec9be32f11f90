WITH fetches AS (
    SELECT website, web_id, fetched_at, seq, struct_pack(
        title, employer_name, salary_min, salary_max, is_hourly_rate, remote, published, expires,
        country_code, city_name
    ) AS facts
    FROM good_fetches
), marked AS (
    SELECT *, facts IS DISTINCT FROM lag(facts) OVER timeline AS is_change
    FROM fetches
    WINDOW timeline AS (PARTITION BY website, web_id ORDER BY fetched_at, seq)
), numbered AS (
    SELECT *, sum(is_change::INTEGER) OVER timeline AS version_no
    FROM marked
    WINDOW timeline AS (PARTITION BY website, web_id ORDER BY fetched_at, seq)
), versions AS (
    SELECT website, web_id, version_no, facts, min(fetched_at) AS valid_from, count(*) AS fetches
    FROM numbered
    GROUP BY ALL
)
SELECT website, web_id, version_no::INTEGER AS version_no, valid_from,
    lead(valid_from) OVER (PARTITION BY website, web_id ORDER BY version_no) AS valid_to,
    fetches, facts.*
FROM versions
