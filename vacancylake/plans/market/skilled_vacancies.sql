-- All stored ads with their distinct skills and their monthly pay.
SELECT *,
    list_sort(list_distinct(list_concat(
        [], summarized_description.programming_languages, summarized_description.frameworks,
        summarized_description.technologies, summarized_description.business_software
    ))) AS skills,
    CASE WHEN NOT is_hourly_rate AND salary_max > 0 AND isfinite(salary_max) THEN salary_max END
        AS pay
FROM vacancies
