WITH RECURSIVE used AS (
    SELECT * FROM titled_vacancies WHERE employer IS NOT NULL AND published < expires
), linked AS (
    SELECT a.id, a.published, b.id AS predecessor_id
    FROM used AS a
    LEFT JOIN used AS b
        ON a.web_source = b.web_source AND a.employer = b.employer AND a.title_key = b.title_key
        AND b.expires BETWEEN a.published - INTERVAL 30 DAY AND a.published
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY b.expires DESC, b.id DESC) = 1
), chains AS (
    SELECT *, id AS root_id, 0 AS depth, published AS first_published
    FROM linked
    WHERE predecessor_id IS NULL
    UNION ALL
    SELECT linked.*, root_id, depth + 1, first_published
    FROM linked
    JOIN chains ON linked.predecessor_id = chains.id
)
SELECT id AS vacancy_id, predecessor_id, root_id, depth,
    (published::DATE - first_published::DATE)::INTEGER AS days_since_first
FROM chains
