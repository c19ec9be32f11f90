WITH described AS (
    SELECT employer, pay, coalesce(website, '(unknown)') AS board,
        coalesce(facts.country_code, '(unknown)') AS place,
        coalesce(year(published) || '-Q' || quarter(published), '(unknown)') AS period,
        coalesce(remote::VARCHAR, '(unknown)') AS is_remote
    FROM skilled_vacancies
    JOIN stored_ads USING (id)
)
SELECT coalesce(board, '(all)') AS website, coalesce(place, '(all)') AS country_code,
    coalesce(period, '(all)') AS published_quarter, coalesce(is_remote, '(all)') AS remote,
    count(*) AS ads, count(DISTINCT employer) AS employers, count(pay) AS paid_ads,
    avg(pay) AS mean_pay
FROM described
GROUP BY CUBE (board, place, period, is_remote)
HAVING count(*) > 0
