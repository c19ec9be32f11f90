WITH found AS (
    SELECT id, [
        regexp_extract(phrase, '^\d+')::DOUBLE
        FOR phrase IN regexp_extract_all(cleaned, '[\pL\pN_]*\d\+? (?:year|gad)[\pL\pN_]*')
        IF phrase SIMILAR TO '\d+\+? (years?|gad)'
    ] AS numbers
    FROM cleaned_vacancies
)
SELECT id AS vacancy_id, coalesce(list_max(numbers), 0) AS year_exp,
    len(numbers)::INTEGER AS mentions
FROM found
