WITH stored_values AS (
    FROM (SELECT id, COLUMNS(* EXCLUDE (id))::VARCHAR FROM (SELECT id, facts.* FROM stored_ads))
    UNPIVOT INCLUDE NULLS (in_store FOR field_name IN (COLUMNS(* EXCLUDE (id))))
), fetched_values AS (
    FROM (
        SELECT seq, COLUMNS(* EXCLUDE (seq, website, web_id, fetched_at))::VARCHAR
        FROM newest_good_fetches
    )
    UNPIVOT INCLUDE NULLS (in_payload FOR field_name IN (COLUMNS(* EXCLUDE (seq))))
)
SELECT id AS vacancy_id, field_name,
    CASE
        WHEN in_store IS NULL THEN 'missing_in_store'
        WHEN in_payload IS NULL THEN 'missing_in_payload'
        ELSE 'changed'
    END AS difference,
    seq AS payload_seq, coalesce(fetched_at > last_checked, true) AS payload_is_newer
FROM stored_ads
JOIN newest_good_fetches USING (website, web_id)
JOIN stored_values USING (id)
JOIN fetched_values USING (seq, field_name)
WHERE in_store IS DISTINCT FROM in_payload
