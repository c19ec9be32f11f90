WITH spans AS (
    SELECT web_source, published::DATE AS first_day, expires::DATE AS last_day
    FROM vacancies
    WHERE expires >= published
), calendar AS (
    SELECT web_source,
        unnest(generate_series(min(first_day), DATE '2024-01-31', INTERVAL 1 DAY))::DATE
            AS calendar_day
    FROM spans
    GROUP BY web_source
), counted AS (
    SELECT web_source, calendar_day,
        count(*) FILTER (calendar_day BETWEEN first_day AND last_day) AS open_ads,
        count(*) FILTER (calendar_day = first_day) AS opened,
        count(*) FILTER (calendar_day = last_day) AS closed
    FROM calendar
    JOIN spans USING (web_source)
    GROUP BY ALL
)
SELECT *, avg(open_ads) OVER (PARTITION BY web_source ORDER BY calendar_day ROWS 6 PRECEDING)
    AS mean_open_7_days
FROM counted
