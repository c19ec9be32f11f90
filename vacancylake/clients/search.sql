-- The vacancy search as a Spark SQL table function. An empty list passes every ad. As elsewhere
-- in SQL, comparing with a null argument fails.
CREATE OR REPLACE TEMPORARY FUNCTION search_vacancies(
    board STRING,
    include_expired BOOLEAN,
    employer_ids ARRAY<BIGINT>,
    min_salary DOUBLE,
    max_salary DOUBLE,
    salary_hourly BOOLEAN,
    remote_job BOOLEAN,
    max_age INTERVAL DAY TO SECOND,
    country_ids ARRAY<BIGINT>,
    city_ids ARRAY<BIGINT>,
    as_of TIMESTAMP_NTZ
)
RETURNS TABLE
RETURN
SELECT
    ad.id AS db_id, ad.title, ad.employer AS employer_id, ad.salary_min, ad.salary_max,
    ad.is_hourly_rate, ad.remote, ad.published, ad.expires, ad.country AS country_id,
    ad.city AS city_id, ad.vacancy_web_id, ad.description, ad.summarized_description
FROM vacancies AS ad
JOIN sources ON sources.id = ad.web_source
WHERE sources.website = board
    AND ad.expires > if(include_expired, TIMESTAMP_NTZ '1970-01-01', as_of)
    AND ad.published >= as_of - max_age
    AND (size(employer_ids) = 0 OR isnull(ad.employer) OR array_contains(employer_ids, ad.employer))
    AND (size(country_ids) = 0 OR isnull(ad.country) OR array_contains(country_ids, ad.country))
    AND (size(city_ids) = 0 OR isnull(ad.city) OR array_contains(city_ids, ad.city))
    AND (isnull(ad.is_hourly_rate) OR ad.is_hourly_rate = salary_hourly)
    AND (isnull(ad.remote) OR ad.remote = remote_job)
    AND (isnull(ad.salary_min) OR isnull(ad.salary_max)
        OR ad.salary_max BETWEEN min_salary AND max_salary)
ORDER BY db_id
