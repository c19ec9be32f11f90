"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from tests.builders import by, collect_sorted
from tests.llm.corpus import (
    reference_components,
    documents,
    make_random_text,
    read_sample_table,
)
from tests.measuring import measured
from vacancylake.llm import queries
from vacancylake.llm.jaccard import (
    JaccardJoinConfig,
    drop_near_duplicates,
    cluster_by_jaccard,
    select_prefix_depth,
    build_shingle_sets,
)


def get_shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def assert_matches_brute_force(clusters_df, texts):
    shingle_sets = {
        doc_id: shingles
        for doc_id, text in texts.items()
        if (shingles := get_shingles(text))
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 0.8 <= len(shingle_sets[a]) / len(shingle_sets[b]) <= 1.25
        and 9 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    rows = by(clusters_df, "doc_id")
    actual = {key: (row.n_links, row.class_id) for key, row in rows.items()}
    assert actual == reference_components(texts, edges)
    assert all(row.kept == (key == row.class_id) for key, row in rows.items())
    assert edges


def test_chains_dense_clusters_and_threshold_pairs_match_brute_force(spark):
    rng = random.Random(1)
    chain_words = make_random_text(rng, 600).split()
    cluster_words = make_random_text(rng, 80).split()
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 8)]
    for _ in range(150):
        edit_positions = set(rng.sample(range(80), rng.randrange(3)))
        texts.append(
            " ".join(
                make_random_text(rng, 1) if n in edit_positions else w
                for n, w in enumerate(cluster_words)
            )
        )
    for words in (make_random_text(rng, 24).split() for _ in range(20)):
        texts += [" ".join(words), " ".join(words[:20]), " ".join(words[5:])]
    texts += [
        f"{make_random_text(rng, 40)} {' '.join(chain_words[:60])}" for _ in range(30)
    ]
    texts_by_id = dict(zip(rng.sample(range(-100, 2**40), len(texts)), texts))
    docs = documents(spark, texts_by_id.items())
    config = JaccardJoinConfig(shard_rows=16)
    assert_matches_brute_force(cluster_by_jaccard(docs, config), texts_by_id)


def test_dedup_finds_isolated_pairs_in_large_candidate_group(spark):
    rng = random.Random(4)
    base = make_random_text(rng, 70)
    # All texts are similar, but after the first 100 each is a near duplicate of only one other.
    texts = [f"{base} {make_random_text(rng, 2)}" for _ in range(100)]
    texts += [
        f"{base} {tail} {n}"
        for tail in (make_random_text(rng, 18) for _ in range(40))
        for n in (0, 1)
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, enumerate(texts)), JaccardJoinConfig(shard_rows=6)
    )
    assert sorted(by(deduped_df, "doc_id")) == [0, *range(100, 180, 2)]


def test_texts_without_candidate_pairs_are_not_shuffled(spark):
    rng = random.Random(5)
    texts = [make_random_text(rng, 5000) for _ in range(100)]
    docs = documents(
        spark, [*enumerate(texts), (1, texts[1]), (100, f"{texts[0]} more")]
    )
    with measured(spark) as metrics:
        deduped_rows = drop_near_duplicates(docs).collect()
    assert sorted((row.doc_id, row.text) for row in deduped_rows) == list(
        enumerate(texts)
    )
    assert metrics.bytes_shuffled < sum(map(len, texts)) / 5


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = {
        key: row["text"]
        for key, row in read_sample_table(sample_dir, "documents").items()
    }
    assert_matches_brute_force(queries.jaccard_join(spark, sample_dir), texts)


def test_handles_edge_case_rows(spark):
    long_text = make_random_text(random.Random(2), 200_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " "),
        (5, "Too short"),
        (6, "too\nSHORT "),
    ]
    rows += [(7, "again"), (7, "again"), (7, "other"), (None, "no id"), (8, "no id")]
    rows += [
        (9, long_text),
        (10, f"{long_text} more"),
        (11, long_text[: len(long_text) // 2]),
    ]
    docs = documents(spark, rows, "key", "row", "size", "labels", "turn", "a.b")
    assert sorted(
        collect_sorted(cluster_by_jaccard(docs)), key=lambda row: row[0] or 0
    ) == [
        (None, None, 1, True),
        *((n, n, 0, True) for n in range(1, 5)),
        (5, 5, 1, True),
        (6, 5, 1, False),
        (7, 7, 0, True),
        *[(7, 7, 1, True)] * 2,
        (8, None, 1, False),
        (9, 9, 1, True),
        (10, 9, 1, False),
        (11, 11, 0, True),
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduped_df.collect()) == [
        0,
        1,
        2,
        3,
        4,
        5,
        7,
        7,
        9,
        11,
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(documents(spark, [])).isEmpty()


def test_multi_chunk_text_keeps_all_shingles():
    text = make_random_text(random.Random(3), 50_000).replace("a ", "a\n")
    single, (_, batched) = build_shingle_sets([text], 5)[0], build_shingle_sets(
        ["x y", f"  {text}"], 5
    )
    assert (
        len(single) == len(get_shingles(text)) and single.tolist() == batched.tolist()
    )


def test_prefix_depth_is_reduced_until_target_recall_is_met():
    assert select_prefix_depth({8: 1000}, JaccardJoinConfig(recall=0.99)) == 8
    assert select_prefix_depth({8: 1000}, JaccardJoinConfig(recall=0.9995)) == 6
    assert select_prefix_depth({8: 1000}, JaccardJoinConfig()) == 5
    assert (
        select_prefix_depth({8: 980, 5: 5, 4: 15}, JaccardJoinConfig(recall=0.99)) == 4
    )
    with pytest.raises(ValueError, match="cannot reach"):
        select_prefix_depth({}, JaccardJoinConfig(threshold=0.05))


def test_word_longer_than_chunk_is_not_split():
    word = "ab" * 50_000
    standalone, in_context, suffixed = build_shingle_sets(
        [word, f"x {word} y", f"{word}c"], words=1
    )
    assert (len(standalone), len(in_context), len(suffixed)) == (1, 3, 1)
    assert standalone[0] in in_context and standalone[0] != suffixed[0]


def test_low_threshold_uses_more_lsh_trees(spark):
    docs = documents(spark, enumerate(["a b c d", "a b e f", "a g h i"]))
    clusters_df = cluster_by_jaccard(docs, JaccardJoinConfig(words=1, threshold=0.3))
    assert sorted(row[:3] for row in clusters_df.collect()) == [
        (0, 0, 1),
        (1, 0, 1),
        (2, 2, 0),
    ]
