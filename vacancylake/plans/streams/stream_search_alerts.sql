SELECT search_id, website, web_id, seq AS call_seq, called_at AS alerted_at, c.title
FROM ordered_calls AS c
ANTI JOIN vacancies USING (web_source, vacancy_web_id)
JOIN saved_searches USING (website)
LEFT JOIN employers ON employers.title = employer_name
LEFT JOIN countries USING (country_code)
LEFT JOIN cities USING (city_name)
WHERE call_kind = 'add' AND web_source IS NOT NULL AND web_id IS NOT NULL
    AND expires > if(include_expired, TIMESTAMP '1970-01-01', called_at)
    AND published >= called_at - to_days(max_age_days)
    AND (employer_name IS NULL OR len(employer_ids) = 0
        OR list_contains(employer_ids, employers.id))
    AND (country_code IS NULL OR len(country_ids) = 0 OR list_contains(country_ids, countries.id))
    AND (city_name IS NULL OR len(city_ids) = 0 OR list_contains(city_ids, cities.id))
    AND (is_hourly_rate IS NULL OR is_hourly_rate = salary_hourly)
    AND (remote IS NULL OR remote = remote_job)
    AND (salary_min IS NULL OR salary_max IS NULL OR salary_max BETWEEN min_salary AND max_salary)
QUALIFY row_number() OVER (PARTITION BY search_id, website, web_id ORDER BY place) = 1
