WITH texts AS (
    SELECT seq, website, web_id,
        CASE feed
            WHEN 'nested' THEN list_concat(
                ad ->> '$.settings.keywords[*].value', ad ->> '$.skills[*].value'
            )
            ELSE list_concat(
                ad ->> '$.datorprasmes[*].nosaukums', ad ->> '$.esco_prasmes[*].nosaukums',
                [ad ->> '$.papildus_prasibas']
            )
        END AS keywords,
        lower(regexp_replace(
            array_to_string(list_concat(['', title], keywords, [description, '']), ' '),
            '[\s\v\x85\pZ();:,\[\]/{}<>?!.]+', ' ', 'g'
        )) AS cleaned,
        if(feed = 'nested', ad ->> '$.languages[*].iso', ad ->> '$.valodu_zinasanas[*].valoda')
            AS spoken
    FROM decoded_fetches
    JOIN extract_descriptions USING (seq, website, web_id)
), labels AS (
    SELECT DISTINCT seq, category, label, label_no
    FROM texts
    JOIN current_aliases ON contains(cleaned, ' ' || alias)
), lists AS (
    SELECT seq, category, string_agg(label, '|' ORDER BY label_no) AS joined
    FROM labels
    GROUP BY ALL
), summaries AS (
    SELECT seq, map(list(category), list(joined)) AS found FROM lists GROUP BY seq
)
SELECT seq, website, web_id,
    coalesce(found['programmingLanguages'], '') AS programming_languages,
    coalesce(found['frameworks'], '') AS frameworks,
    coalesce(found['technologies'], '') AS technologies,
    coalesce(found['businessSoftware'], '') AS business_software,
    coalesce(found['general'], '') AS general_keywords,
    coalesce(array_to_string(spoken, '|'), '') AS languages,
    coalesce(list_max([
        regexp_extract(phrase, '^\d+')::DOUBLE
        FOR phrase IN regexp_extract_all(cleaned, '[\pL\pN_]*\d\+? (?:year|gad)[\pL\pN_]*')
        IF phrase SIMILAR TO '\d+\+? (years?|gad)'
    ]), 0) AS year_exp
FROM texts
LEFT JOIN summaries USING (seq)
