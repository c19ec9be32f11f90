SELECT city AS city_id,
    row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, employer)::INTEGER AS rank_no,
    city_name, employer AS employer_id, employers.title AS employer_name, count(*) AS live_ads,
    count(*) / sum(count(*)) OVER (PARTITION BY city) AS city_share
FROM vacancies
JOIN employers ON employers.id = employer
JOIN cities ON cities.id = city
WHERE expires > TIMESTAMP '2024-02-01'
GROUP BY city, city_name, employer, employers.title
QUALIFY rank_no <= 5
