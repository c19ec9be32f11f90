WITH held AS (
    SELECT id, skill, count(*) OVER (PARTITION BY skill) AS holders FROM vacancy_skills
)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS ads,
    count(*) / a.holders AS share_of_a, count(*) / b.holders AS share_of_b,
    count(*) * (SELECT count(DISTINCT id) FROM held) / (a.holders * b.holders) AS lift
FROM held AS a
JOIN held AS b ON a.id = b.id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.holders, b.holders
