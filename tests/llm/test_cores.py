"""Tests that large near-duplicate clusters get exact link counts and tight ones skip tiling."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    reference_components,
    documents,
    embeddings,
    make_random_text,
)
from vacancylake.llm import embedding_dedup, jaccard, linking


@pytest.fixture
def sent_rows(monkeypatch):
    """Record, for each join, how many rows from multi-shard groups are sent to tiles."""
    counts = []

    def spy_link_tiles(sharded_df, find_links):
        counts.append(
            sharded_df.where("shards > 1").groupBy().sum("partners").first()[0] or 0
        )
        return linking.link_tiles(sharded_df, find_links)

    for module in (jaccard, embedding_dedup):
        monkeypatch.setattr(module, "link_tiles", spy_link_tiles)
    return counts


def edited(rng, words, n_edits):
    positions = rng.sample(range(len(words)), n_edits)
    return " ".join(
        f"x{rng.random()}" if i in positions else word for i, word in enumerate(words)
    )


def collect_text_components(spark, texts):
    docs = documents(spark, enumerate(texts), "key", "core", "group")
    rows = jaccard.cluster_by_jaccard(
        docs, jaccard.JaccardJoinConfig(shard_rows=16)
    ).collect()
    return {row.doc_id: (row.n_links, row.class_id) for row in rows}


def collect_vector_components(spark, matrix):
    vectors = embeddings(spark, enumerate(matrix), "core", "group")
    rows = embedding_dedup.cluster_embeddings(vectors, cell_rows=64).collect()
    return {row.vec_id: (row.n_links, row.component_id) for row in rows}


def test_tight_text_cluster_skips_tile_comparison(spark, sent_rows):
    rng = random.Random(1)
    words = make_random_text(rng, 150).split()
    texts = [edited(rng, words, 1) for _ in range(400)]
    assert collect_text_components(spark, texts) == dict.fromkeys(range(400), (399, 0))
    assert sent_rows == [0]


def test_text_clusters_of_varying_similarity_match_brute_force(spark, small_pieces):
    rng = random.Random(2)
    originals = [make_random_text(rng, 200).split() for _ in range(2)]
    texts = [edited(rng, words, n % 6) for words in originals for n in range(90)]
    texts += [*texts[:20], *(make_random_text(rng, 200) for _ in range(10))]
    shingles = [
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    assert collect_text_components(spark, texts) == reference_components(
        range(len(texts)), edges
    )


def test_tight_vector_cluster_skips_tile_comparison(spark, sent_rows):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=16) + rng.normal(0, 0.005, (400, 16))
    assert collect_vector_components(spark, matrix) == dict.fromkeys(
        range(400), (399, 0)
    )
    assert sent_rows == [0]


def test_vector_clusters_of_varying_similarity_match_brute_force(spark):
    rng = np.random.default_rng(4)
    noise_scales = rng.choice([0.02, 0.1, 0.16, 0.3], (240, 1))
    noisy_copies = rng.normal(size=(2, 16)).repeat(
        120, axis=0
    ) + noise_scales * rng.normal(size=(240, 16))
    matrix = np.vstack(
        [noisy_copies, noisy_copies[:20], rng.normal(size=(40, 16))]
    ).astype(np.float32)
    unit_vectors = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    edges = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1)).tolist()
    assert collect_vector_components(spark, matrix) == reference_components(
        range(len(matrix)), edges
    )
