SELECT id AS vacancy_id, count(*) AS twins, count(DISTINCT twin_source) AS other_boards,
    min(twin_id) AS first_twin_id, bool_and(is_earlier) AS is_earliest
FROM twin_pairs
GROUP BY id
