-- New ids are the store's choice, so they are null here.
SELECT web_source, vacancy_web_id, id, last_checked, false AS is_new FROM unscanned_vacancies
UNION ALL
SELECT *, NULL, TIMESTAMP '1970-01-01', true
FROM (
    SELECT web_source, web_id FROM scan_listings JOIN due_sources USING (website)
    EXCEPT SELECT web_source, vacancy_web_id FROM vacancies
    EXCEPT SELECT web_source, vacancy_web_id FROM unscanned_vacancies
)
