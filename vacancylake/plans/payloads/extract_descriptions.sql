-- DuckDB has no entity decoder, so this knows numeric entities and the common named ones.
WITH assembled AS (
    SELECT seq, website, web_id,
        ad ->> '$.nativeTranslation.content' AS translated,
        [piece FOR piece IN (ad ->> '$.details.standardDetails[*].content') IF piece <> '']
            AS sections,
        list_append(if(translated IS NULL, sections, [translated]), ocr_text) AS pieces,
        CASE feed
            WHEN 'flat' THEN ad ->> '$.darba_apraksts'
            ELSE coalesce(array_to_string([' ' || piece || ' ' FOR piece IN pieces], ''), '')
        END AS markup
    FROM decoded_fetches
    LEFT JOIN image_readings ON file_id = (ad ->> '$.details.fileDetails.fileId')
    WHERE reason IS NULL
), stripped AS (
    SELECT *, regexp_replace(
        markup,
        '(?is)<!--.*?-->|<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>'
            || '|<[/!?]?[a-z][^>]*>',
        '',
        'g'
    ) AS plain
    FROM assembled
), decoded AS (
    SELECT *, [
        CASE
            WHEN part SIMILAR TO '&#\d+;' THEN chr(part[3:-2]::INTEGER)
            WHEN part SIMILAR TO '&#x[0-9a-fA-F]+;' THEN chr(('0' || part[3:-2])::INTEGER)
            ELSE coalesce(MAP {
                '&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&nbsp;': chr(160),
                '&ndash;': '–', '&euro;': '€', '&scaron;': 'š'
            }[part], part)
        END FOR part IN regexp_extract_all(plain, '&#?\w+;|&|[^&]+')
    ] AS parts
    FROM stripped
)
SELECT seq, website, web_id,
    regexp_replace(array_to_string(parts, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
        AS description
FROM decoded
