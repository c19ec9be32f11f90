"""Tests that the embedding dedup range joins find every pair and avoid shuffling full vectors."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import reference_components, make_file_backed_embeddings
from tests.measuring import measured
from vacancylake.llm.embedding_dedup import cluster_embeddings
from vacancylake.llm.subspaces import (
    CellTree,
    CandidatePairs,
    Subspaces,
    iter_nearby_pairs,
)


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)


def make_vectors_at_cosine(rng, unit_vectors, cosines):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def make_integer_vectors(count, dim):
    return np.rint(np.random.default_rng(count).normal(0, 48, (count, dim))).astype(
        np.float32
    )


@pytest.mark.parametrize("length", [2, 9, 20, 64, 300])
def test_every_pair_at_threshold_is_candidate_in_some_block(length):
    rng = np.random.default_rng(length)
    base_vectors = l2_normalize(rng.normal(size=(300, length)))
    unit_vectors = np.vstack(
        [base_vectors, make_vectors_at_cosine(rng, base_vectors, 0.95)]
    )
    subspaces = Subspaces.fit(unit_vectors, 0.95, 8, len(unit_vectors))
    points = subspaces.split(unit_vectors)
    pairs = CandidatePairs(*np.split(np.arange(600), 2), np.eye(300, dtype=bool))
    runs = [
        [points[n] for n in subspaces.run_from(block)] for block in range(len(points))
    ]
    assert {
        row for run in runs for row in subspaces.candidates(pairs, run).left
    } == set(range(300))


def test_in_range_pair_is_emitted_by_exactly_one_cell_and_batch():
    points = make_integer_vectors(3000, 4)
    max_sq_distance = 900
    tree = CellTree.fit(points[:1000], max_sq_distance / 4, cell_rows=200)
    pair_counts = Counter()
    for cell, rows in tree.cells_near(points):
        for pairs in iter_nearby_pairs(points, max_sq_distance, rows):
            pairs = pairs.where(pairs.distances(points) <= max_sq_distance)
            pairs = pairs.where(
                tree.meet_in(cell, points[pairs.left], points[pairs.right])
            )
            pair_counts.update(tuple(sorted(pair)) for pair in zip(*pairs.ends()))
    in_range = np.triu(
        ((points[:, None] - points) ** 2).sum(axis=2) <= max_sq_distance, 1
    )
    assert np.count_nonzero(tree.halves == 0) > 8
    assert pair_counts == Counter(map(tuple, np.argwhere(in_range)))


def test_cell_is_not_split_when_splitting_increases_cost():
    dense_points = np.rint(make_integer_vectors(1000, 8) / 20)
    assert len(CellTree.fit(dense_points, 500, cell_rows=10).halves) == 1


def test_fraction_of_pairs_compared_decreases_with_input_size():
    def compared_fraction(count):
        batches = iter_nearby_pairs(
            make_integer_vectors(count, 8), 2100, np.arange(count)
        )
        return sum(pairs.mask.size for pairs in batches) / (count * count / 2)

    assert compared_fraction(64_000) < compared_fraction(4000) / 2


@pytest.mark.parametrize("cell_rows", [900, 50_000])
def test_borderline_pairs_chains_and_large_cluster_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(5)
    base_vectors = l2_normalize(rng.normal(size=(600, 64)))
    chain = [base_vectors[:1]]
    for _ in range(50):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.96))
    borderline = make_vectors_at_cosine(
        rng, base_vectors, 0.95 + rng.normal(0, 1e-6, (600, 1))
    )
    large_cluster = base_vectors[1] + rng.normal(size=(1200, 64)) * rng.choice(
        [0.003, 0.003, 0.03], (1200, 1)
    )
    matrix = np.vstack([base_vectors, borderline, *chain, large_cluster]).astype(
        np.float32
    )
    edges = np.argwhere(
        np.triu(l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.95, 1)
    ).tolist()
    actual = cluster_embeddings(
        make_file_backed_embeddings(spark, matrix), cell_rows=cell_rows
    ).collect()
    assert {row[0]: row[1:3] for row in actual} == reference_components(
        range(len(matrix)), edges
    )


def test_dissimilar_vectors_are_not_shuffled_in_full(spark):
    matrix = np.random.default_rng(6).normal(size=(30_000, 64)).astype(np.float32)
    matrix[:100] = matrix[100:200] + 0.01
    vectors = make_file_backed_embeddings(spark, matrix)
    with measured(spark) as metrics:
        assert cluster_embeddings(vectors).where("n_links = 1").count() == 200
    assert metrics.bytes_shuffled < 4 * matrix.nbytes
