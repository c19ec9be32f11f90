SELECT search_id, v.id AS vacancy_id,
    row_number() OVER (PARTITION BY search_id ORDER BY v.id) AS result_no
FROM saved_searches
JOIN sources USING (website)
JOIN vacancies AS v ON web_source = sources.id
WHERE expires > if(include_expired, TIMESTAMP '1970-01-01', TIMESTAMP '2024-02-01')
    AND published >= TIMESTAMP '2024-02-01' - to_days(max_age_days)
    AND (employer IS NULL OR len(employer_ids) = 0 OR list_contains(employer_ids, employer))
    AND (country IS NULL OR len(country_ids) = 0 OR list_contains(country_ids, country))
    AND (city IS NULL OR len(city_ids) = 0 OR list_contains(city_ids, city))
    AND (is_hourly_rate IS NULL OR is_hourly_rate = salary_hourly)
    AND (remote IS NULL OR remote = remote_job)
    AND (salary_min IS NULL OR salary_max IS NULL OR salary_max BETWEEN min_salary AND max_salary)
