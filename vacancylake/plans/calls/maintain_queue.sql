-- New ids are the store's choice, so they are null here.
WITH remaining AS (
    SELECT web_source, vacancy_web_id, id, last_checked
    FROM unscanned_vacancies
    WHERE NOT EXISTS (SELECT 1 FROM store_calls WHERE call_kind = 'dequeue' AND queue_id = id)
)
SELECT *, false AS is_new FROM remaining
UNION ALL
SELECT *, NULL, TIMESTAMP '1970-01-01', true
FROM (
    SELECT web_source, web_id
    FROM ordered_calls
    WHERE call_kind = 'enqueue' AND web_source IS NOT NULL AND web_id IS NOT NULL
    EXCEPT SELECT web_source, vacancy_web_id FROM vacancies
    EXCEPT SELECT web_source, vacancy_web_id FROM remaining
)
