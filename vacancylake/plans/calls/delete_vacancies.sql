SELECT id, web_source, vacancy_web_id, title, employer, last_checked
FROM vacancies
WHERE NOT EXISTS (SELECT 1 FROM store_calls WHERE call_kind = 'delete' AND vacancy_id = id)
