WITH behind AS (
    SELECT v.id, seq, if(feed = 'nested', ad ->> '$.details.fileDetails.fileId', NULL) AS file_id
    FROM stored_ads AS v
    JOIN decoded_fetches USING (website, web_id)
    WHERE reason IS NULL AND fetched_at <= last_checked
    QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY fetched_at DESC, seq DESC) = 1
), judged AS (
    SELECT id AS vacancy_id, file_id,
        if(file_id IS NULL, 'no_image', if(ocr_text IS NULL, 'waiting', 'filled')) AS outcome,
        last_checked, title, description, seq
    FROM vacancies
    LEFT JOIN behind USING (id)
    LEFT JOIN image_readings USING (file_id)
)
SELECT judged.* EXCLUDE (seq), programming_languages, frameworks, technologies, business_software,
    general_keywords, languages, year_exp
FROM judged
JOIN flat_summaries ON id = vacancy_id
WHERE outcome <> 'filled'
UNION ALL
SELECT judged.* EXCLUDE (description, seq), rebuilt.description, programming_languages, frameworks,
    technologies, business_software, general_keywords, languages, year_exp
FROM judged
JOIN extract_descriptions AS rebuilt USING (seq)
JOIN summarize_payloads USING (seq)
WHERE outcome = 'filled'
