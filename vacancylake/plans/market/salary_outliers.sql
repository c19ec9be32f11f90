WITH paid AS (
    SELECT *, count(*) OVER peers AS size, median(salary_max) OVER peers AS peer_median
    FROM vacancies
    WHERE salary_max > 0 AND isfinite(salary_max)
    WINDOW peers AS (PARTITION BY web_source, is_hourly_rate)
), spread AS (
    SELECT *, median(abs(salary_max - peer_median)) OVER (PARTITION BY web_source, is_hourly_rate)
        AS peer_mad
    FROM paid
)
SELECT id AS vacancy_id, web_source, salary_max, peer_median, peer_mad,
    (salary_max - peer_median) / peer_mad AS deviation,
    if(salary_max > peer_median, 'high', 'low') AS direction
FROM spread
WHERE size >= 10 AND peer_mad > 0 AND (salary_max > 5 * peer_median OR salary_max * 5 < peer_median)
