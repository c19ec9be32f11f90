-- The ads whose title has a key.
SELECT id, web_source, employer, published, expires,
    lower(array_to_string(regexp_extract_all(title, '[\pL\pN+#]+'), ' ')) AS title_key
FROM vacancies
WHERE title_key <> ''
