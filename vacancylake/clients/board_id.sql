-- The id of the board with exactly this website, or null.
CREATE OR REPLACE TEMPORARY FUNCTION board_id(board STRING)
RETURNS BIGINT
RETURN (SELECT min(sources.id) FROM sources WHERE sources.website = board)
