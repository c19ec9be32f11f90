SELECT * EXCLUDE (was_updated, description, year_exp)
FROM update_vacancies
SEMI JOIN delete_vacancies USING (id)
