-- All columns but the document's text, whose spacing and key order are free.
SELECT id AS vacancy_id, summarized_description IS NOT NULL AS has_summary,
    flat_summaries.* EXCLUDE (id)
FROM vacancies
JOIN flat_summaries USING (id)
