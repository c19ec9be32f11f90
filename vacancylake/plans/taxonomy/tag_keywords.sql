SELECT id AS vacancy_id, category, label, arg_min(alias, alias_no) AS alias
FROM cleaned_vacancies
JOIN current_aliases ON contains(cleaned, ' ' || alias)
GROUP BY ALL
