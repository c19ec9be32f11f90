-- Two keys are one edit apart when they agree before and after a gap of at most one character.
WITH RECURSIVE gaps AS (
    SELECT id, left(name_key, kept) AS head, substr(name_key, kept + 1 + width) AS tail
    FROM employer_keys, generate_series(0, length(name_key)) AS k(kept), range(2) AS w(width)
    WHERE length(name_key) >= 8
), links AS (
    SELECT a.id, b.id AS other FROM gaps AS a JOIN gaps AS b USING (head, tail)
    UNION
    SELECT a.id, b.id
    FROM employer_keys AS a
    JOIN employer_keys AS b USING (name_key)
    WHERE name_key <> ''
), reached AS (
    SELECT id, id AS origin FROM employers
    UNION
    SELECT other, origin FROM reached JOIN links USING (id)
)
SELECT id AS employer_id, name_key, group_id, count(*) OVER (PARTITION BY group_id) AS spellings,
    sum((SELECT count(*) FROM vacancies WHERE employer = e.id)) OVER (PARTITION BY group_id)::BIGINT
        AS group_ads
FROM employer_keys AS e
JOIN (SELECT id, min(origin) AS group_id FROM reached GROUP BY id) USING (id)
