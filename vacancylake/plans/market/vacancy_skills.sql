SELECT *, unnest(skills) AS skill FROM skilled_vacancies
