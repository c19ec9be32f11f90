WITH live AS (
    SELECT id, web_source, regexp_extract_all(cleaned, '[^ ]+') AS words,
        len(words) / avg(len(words)) OVER () AS relative_length, count(*) OVER () AS ads
    FROM cleaned_vacancies
    WHERE expires > TIMESTAMP '2024-02-01'
), counted AS (
    SELECT id, web_source, relative_length, ads, word, count(*) AS f,
        count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT *, unnest(words) AS word FROM live)
    WHERE word IN ('senior', 'data', 'engineer', 'pelith', 'rqx')
    GROUP BY id, web_source, relative_length, ads, word
), scored AS (
    SELECT id, web_source, sum(
        ln(1 + (ads - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * relative_length))
    ) AS score
    FROM counted
    GROUP BY ALL
)
SELECT id AS vacancy_id, web_source,
    row_number() OVER (PARTITION BY web_source ORDER BY round(score, 6) DESC, id)::INTEGER
        AS rank_no,
    score
FROM scored
QUALIFY rank_no <= 50
