WITH used AS (
    SELECT skills, (published::DATE - DATE '2023-07-31') // 7 AS week_no
    FROM skilled_vacancies
    WHERE published >= TIMESTAMP '2023-07-31' AND published < TIMESTAMP '2024-01-29'
), shares AS (
    SELECT skill, week_no, avg(list_contains(skills, skill)::INTEGER) AS share
    FROM used, (SELECT DISTINCT unnest(skills) AS skill FROM used)
    GROUP BY ALL
), lines AS (
    SELECT skill, regr_slope(share, week_no) AS slope, regr_intercept(share, week_no) AS intercept
    FROM shares
    GROUP BY skill
    HAVING count(*) >= 2
)
SELECT skill, DATE '2023-07-31' + 7 * week_no::INTEGER AS week_start, slope,
    least(greatest(intercept + slope * week_no, 0), 1) AS forecast_share
FROM lines, range(26, 30) AS future(week_no)
