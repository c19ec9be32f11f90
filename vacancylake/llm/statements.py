"""DuckDB reference queries that define the expected results of some corpus queries.

They use brute-force comparisons and are only suitable for small tables with unique ids.
"""

from __future__ import annotations

# Connected components: each node's degree and the smallest node id reachable from it.
# Requires a ``nodes`` CTE and a symmetric ``links`` CTE.
_CLUSTERS_SQL = """
reached(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT reached.node, links.other FROM reached JOIN links ON links.node = reached.other
), classes AS (
    SELECT node, min(other) AS leader,
        (SELECT count(*) FROM links WHERE links.node = reached.node) AS n_links
    FROM reached
    GROUP BY node
)
"""

JACCARD_CLUSTERS_SQL = rf"""
WITH RECURSIVE nodes AS (
    SELECT doc_id AS node, regexp_extract_all(lower(text), '[^\s\p{{Z}}]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT node, words[place:place + 4] AS shingle
    FROM nodes, unnest(range(1, greatest(len(words) - 3, 2))) AS places(place)
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY node) AS size FROM shingles
), links AS (
    SELECT a.node, b.node AS other
    FROM sized AS a
    JOIN sized AS b ON a.shingle = b.shingle AND a.node <> b.node
    GROUP BY a.node, b.node, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), {_CLUSTERS_SQL}
SELECT node AS doc_id, leader AS class_id, n_links, node = leader AS kept FROM classes
"""

EMBEDDING_CLUSTERS_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT vec_id AS node, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
        AND len([x FOR x IN vector IF x <> 0]) > 0
), links AS (
    SELECT a.node, b.node AS other
    FROM usable AS a
    JOIN usable AS b ON a.node <> b.node AND len(a.vector) = len(b.vector)
    WHERE list_cosine_similarity(a.vector, list_resize(b.vector, len(a.vector), 0)) >= 0.95
), {_CLUSTERS_SQL}
SELECT node AS vec_id, n_links, leader AS component_id, node = leader AS kept FROM classes
"""

REMOVE_REPEATED_RUNS_SQL = r"""
WITH lines AS (
    SELECT doc_id, number - 1 AS number, line,
        regexp_replace(line, '^\s+|\s+$', '', 'g') AS content,
        count(*) FILTER (content <> '') OVER (PARTITION BY doc_id ORDER BY number) AS place
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, number)
), filled AS (
    SELECT *, len(regexp_split_to_array(content, '\s+')) AS words,
        count(*) OVER (PARTITION BY content) AS copies
    FROM lines WHERE content <> ''
), runs AS (
    SELECT head.doc_id, head.place, size, list(line.content ORDER BY line.place) AS run
    FROM filled AS head
    CROSS JOIN range(1, 4) AS sizes(size)
    JOIN filled AS line
        ON line.doc_id = head.doc_id AND line.place BETWEEN head.place AND head.place + size - 1
    GROUP BY head.doc_id, head.place, size, head.content, head.copies
    HAVING count(*) = size AND (
        size = 3 OR sum(line.words) >= 50
        OR size = 1 AND head.copies >= 4 AND regexp_matches(head.content, '[\pL\pN]')
    )
), later AS (
    SELECT doc_id, unnest(range(place, place + size)) AS place
    FROM (FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1)
), judged AS (
    SELECT *, (doc_id, place) IN (SELECT (doc_id, place) FROM later) AS goes FROM lines
)
SELECT doc_id,
    CASE WHEN documents.text IS NOT NULL
        THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '')
    END AS text,
    coalesce(list(number::INTEGER ORDER BY number) FILTER (goes), []) AS removed_lines,
    len(removed_lines)::INTEGER AS n_removed
FROM documents
LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, documents.text
"""

RANKED_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM documents, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\n-\r]'
    )) AS split(piece)
), counts AS MATERIALIZED (
    SELECT lang, phrase, count(*) AS uses
    FROM (
        SELECT lang,
            unnest([words[place:place + size - 1] FOR place IN range(1, len(words) - size + 2)])
        FROM pieces, range(1, 4) AS sizes(size)
    ) AS found(lang, phrase)
    GROUP BY ALL
), candidates AS (
    SELECT * FROM counts WHERE len(phrase) > 1 AND uses >= 10
), inside AS (
    SELECT lang, unnest([phrase[1:2], phrase[2:3]]) AS phrase, uses
    FROM candidates WHERE len(phrase) = 3
), cuts AS (
    SELECT *, phrase[1:cut] AS head, phrase[cut + 1:] AS rest
    FROM candidates, unnest(range(1, len(phrase))) AS places(cut)
), scored AS (
    SELECT cuts.lang, cuts.phrase, cuts.uses AS a, heads.uses AS l, rests.uses AS r,
        (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN counts AS heads ON heads.lang = cuts.lang AND heads.phrase = head
    JOIN counts AS rests ON rests.lang = cuts.lang AND rests.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1
), kept AS (
    SELECT * REPLACE (array_to_string(phrase, ' ') AS phrase)
    FROM scored
    ANTI JOIN inside
        ON inside.lang = scored.lang AND inside.phrase = scored.phrase AND 100 * uses >= 50 * a
), totals AS (
    SELECT lang, sum(uses)::BIGINT AS n FROM counts WHERE len(phrase) = 1 GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM kept
JOIN totals USING (lang)
QUALIFY rank <= 2000
"""

# The language model output columns that can be computed from unigram counts alone.
UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^ \t-\r]+'
    ), '')) AS token
    FROM documents, LATERAL (
        -- CRC-32, bit by bit, with its usual reversed polynomial.
        SELECT xor(list_reduce(
            flatten([
                [ascii(digit)::BIGINT >> place & 1 FOR place IN range(8)]
                FOR digit IN string_split(doc_id::VARCHAR, '')
            ]),
            lambda crc, bit: xor(crc >> 1, if(xor(crc, bit) & 1 = 1, 3988292384, 0)),
            4294967295
        ), 4294967295) % 10 = 0 AS held_out
    )
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS types FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
    sum(log10((coalesce(uses, 0) + 0.1) / (train_tokens + 0.1 * (types + 1)))) AS base_score
FROM tokens
LEFT JOIN counts USING (token)
CROSS JOIN totals
GROUP BY ALL
"""
