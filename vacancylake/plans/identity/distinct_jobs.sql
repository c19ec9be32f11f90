WITH RECURSIVE links AS (
    SELECT id, twin_id AS other FROM twin_pairs
    UNION SELECT vacancy_id, predecessor_id FROM repost_chains WHERE depth > 0
    UNION SELECT predecessor_id, vacancy_id FROM repost_chains WHERE depth > 0
), reached AS (
    SELECT id, id AS origin FROM vacancies
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT id AS vacancy_id, job_id, count(*) OVER job AS ads,
    count(DISTINCT web_source) OVER job AS boards, min(published) OVER job AS first_published,
    max(expires) OVER job AS last_expires
FROM vacancies
JOIN (SELECT id, min(origin) AS job_id FROM reached GROUP BY id) USING (id)
WINDOW job AS (PARTITION BY job_id)
