-- Whether a board's pause has ended or its scan counts as crashed. It is false for an unknown
-- website or state.
CREATE OR REPLACE TEMPORARY FUNCTION scan_is_due(board STRING, as_of TIMESTAMP_NTZ)
RETURNS BOOLEAN
RETURN coalesce(
    (
        SELECT min(
            timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', status_updated)
            + CAST(1000000 AS DECIMAL(7, 0))
                * CASE scanning WHEN true THEN scanning_seconds WHEN false THEN rescan_seconds END
        )
        FROM sources
        WHERE sources.website = board
    ) <= timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', as_of),
    false
)
