WITH pictured AS (
    SELECT website, web_id, ad ->> '$.details.fileDetails.fileId' AS file_id,
        list_sort(list_intersect(ad ->> '$.languages[*].iso', ['en', 'lv'])) AS spoken
    FROM decoded_fetches
    WHERE feed = 'nested' AND seq IN (SELECT seq FROM newest_good_fetches)
)
SELECT website, web_id, file_id,
    CASE spoken WHEN ['en'] THEN 'eng' WHEN ['lv'] THEN 'lav' ELSE 'eng+lav' END AS ocr_languages,
    ocr_text IS NOT NULL AS has_text
FROM pictured
LEFT JOIN image_readings USING (file_id)
WHERE file_id IS NOT NULL
