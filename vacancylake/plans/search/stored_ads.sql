-- The stored ads with their board and their ten facts, names in place of ids.
SELECT v.id, web_source, vacancy_web_id, website, vacancy_web_id AS web_id, last_checked,
    struct_pack(
        title := v.title, employer_name := employers.title, salary_min, salary_max, is_hourly_rate,
        remote, published, expires, country_code, city_name
    ) AS facts,
    description, programming_languages, year_exp
FROM vacancies AS v
JOIN flat_summaries USING (id)
LEFT JOIN sources ON sources.id = web_source
LEFT JOIN employers ON employers.id = employer
LEFT JOIN countries ON countries.id = country
LEFT JOIN cities ON cities.id = city
