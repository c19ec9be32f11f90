-- Each call once, with its place in time, its source if that is registered, and its ten facts.
SELECT c.*, row_number() OVER (ORDER BY called_at, seq) AS place,
    sources.id AS web_source, web_id AS vacancy_web_id,
    struct_pack(
        title, employer_name, salary_min, salary_max, is_hourly_rate, remote, published, expires,
        country_code, city_name
    ) AS facts
FROM (SELECT DISTINCT * FROM store_calls) AS c
LEFT JOIN sources USING (website)
