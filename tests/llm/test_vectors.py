"""Tests for nearest-neighbour search and embedding deduplication against brute-force results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import by, collect_sorted
from tests.llm.corpus import (
    reference_components,
    embeddings,
    read_sample_table,
    make_file_backed_embeddings,
    make_invalid_embeddings,
)
from vacancylake.llm import queries
from vacancylake.llm.embedding_dedup import cluster_embeddings
from vacancylake.llm.neighbours import NeighbourIndex, find_neighbours
from vacancylake.llm.routing import MAX_IMBALANCE, balanced_partition, find_nearest_rows


def make_clustered_vectors(count, dim, clusters, noise, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(clusters, dim))[rng.integers(clusters, size=count)]
    return (centres + rng.normal(0, noise, (count, dim))).astype(np.float32)


def nearest(matrix, query_id, k=10):
    distances = np.sqrt(
        ((matrix.astype(float) - matrix[query_id].astype(float)) ** 2).sum(axis=1)
    )
    ranked_ids = [
        vec_id for vec_id in distances.argsort(kind="stable") if vec_id != query_id
    ][:k]
    return [
        (query_id, rank, vec_id, distances[vec_id])
        for rank, vec_id in enumerate(ranked_ids, 1)
    ]


def test_graph_partition_is_balanced_with_small_edge_cut():
    points = make_clustered_vectors(1000, 8, clusters=7, noise=0.3)
    graph = find_nearest_rows(points, points, 11)
    partition_ids = balanced_partition(points, graph, 10, np.random.default_rng(0))
    assert np.bincount(partition_ids).max() <= MAX_IMBALANCE * 100 + 1
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.25


def test_clustered_search_needs_few_probes_and_breaks_ties_by_lowest_id(spark):
    matrix = make_clustered_vectors(1500, 16, clusters=25, noise=0.3) + 1000
    matrix[::3] = matrix[0]
    vectors_df = embeddings(spark, enumerate(matrix), "part", "score", "block")
    index = NeighbourIndex.build(vectors_df, 16)
    query_df = vectors_df.where("vec_id % 20 = 0")
    assert index.sizes.sum() == 1500
    assert index.visits(query_df).count() / query_df.count() <= len(index.sizes) / 4
    assert index.measure_recall(query_df) >= 0.9
    exact_df = index.search(query_df, recall=1.0, block_rows=30)
    expected = [row for n in range(0, 1500, 20) for row in nearest(matrix, n)]
    assert sorted(collect_sorted(exact_df)) == expected


def test_large_partitions_get_routers_so_scanned_fraction_decreases_with_size(spark):
    scanned_fractions = []
    for count in (2000, 32_000):
        matrix = make_clustered_vectors(count, 8, clusters=count // 40, noise=0.05)
        vectors_df = make_file_backed_embeddings(spark, matrix)
        index = NeighbourIndex.build(vectors_df, 8, sample_rows=400)
        query_ids = range(0, count, count // 100)
        query_df = vectors_df.where(F.col("vec_id").isin(*query_ids))
        ground_truth = [row for n in query_ids for row in nearest(matrix, n)]
        actual_pairs = {
            (row.query_id, row.vec_id) for row in index.search(query_df).collect()
        }
        assert (
            np.mean([(row[0], row[2]) in actual_pairs for row in ground_truth]) >= 0.9
        )
        assert index.sizes.sum() == count
        scanned_fractions.append(index.visited_share(query_df))
    assert np.count_nonzero(index.sizes) > 5 * index.router.parts
    assert scanned_fractions[1] < scanned_fractions[0] / 2
    assert sorted(collect_sorted(index.search(query_df, recall=1.0))) == ground_truth


def test_large_partition_of_duplicates_is_searched_through_its_router(
    spark, small_pieces
):
    matrix = make_clustered_vectors(900, 6, clusters=12, noise=0.2)
    matrix[::3] = matrix[0]
    vectors_df = embeddings(spark, enumerate(matrix), "leaf", "router")
    index = NeighbourIndex.build(vectors_df, 6, sample_rows=100)
    query_df = vectors_df.where("vec_id < 9")
    assert index.branches.width > 1
    assert index.search(query_df).count() == 90
    expected = [row for n in range(9) for row in nearest(matrix, n)]
    assert sorted(collect_sorted(index.search(query_df, recall=1.0))) == expected


def test_search_on_sample_data_has_exact_scores_and_high_recall(
    spark, large_sample_dir
):
    rows_by_id = read_sample_table(large_sample_dir, "embeddings", "vec_id")
    matrix = np.array(
        [rows_by_id[key]["embedding"] for key in range(len(rows_by_id))], np.float32
    )
    query_ids = range(0, len(matrix), 100)
    actual = sorted(queries.nearest_neighbours(spark, large_sample_dir).collect())
    assert [row[:2] for row in actual] == [
        (n, rank) for n in query_ids for rank in range(1, 11)
    ]
    ground_truth = {
        (n, vec_id): (rank, score)
        for n in query_ids
        for _, rank, vec_id, score in nearest(matrix, n, 99)
    }
    assert all(row.score == ground_truth[row.query_id, row.vec_id][1] for row in actual)
    assert (
        np.mean([ground_truth[row.query_id, row.vec_id][0] <= 10 for row in actual])
        >= 0.9
    )


def test_search_with_invalid_and_duplicate_rows_returns_all_valid_candidates(spark):
    rows = [
        (0, [1.0, 0.0, 0.0]),
        (1, [1.0, 2.0, 0.0]),
        (1, [1.0, 2.0, 0.0]),
        (2, [1.0, 0.0, 2.0]),
    ]
    rows += [(None, [1.0, 0.0, 0.0]), *enumerate(make_invalid_embeddings(3), 3)]
    vectors_df = embeddings(spark, rows)
    neighbours_df = find_neighbours(
        vectors_df, vectors_df.where("vec_id NOT IN (1, 2)")
    )
    assert collect_sorted(neighbours_df) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]
    assert NeighbourIndex.build(embeddings(spark, []), 3).search(vectors_df).isEmpty()
    assert find_neighbours(vectors_df, embeddings(spark, [])).isEmpty()


@pytest.mark.parametrize(("length", "cell_rows"), [(3, 40), (20, 250), (64, 8192)])
def test_pigeonhole_similarity_join_matches_brute_force(spark, length, cell_rows):
    matrix = make_clustered_vectors(700, length, clusters=40, noise=0.23, seed=length)
    matrix[:200] = make_clustered_vectors(200, length, clusters=1, noise=0.1)
    matrix[200:260] = matrix[300]
    matrix[400:] *= np.random.default_rng(1).choice(
        np.float32([1e-20, 1, 1e20]), (300, 1)
    )
    unit_vectors = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    edges = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1)).tolist()

    vectors_df = embeddings(spark, enumerate(matrix))
    rows = by(cluster_embeddings(vectors_df, cell_rows=cell_rows), "vec_id")
    actual = {key: (row.n_links, row.component_id) for key, row in rows.items()}
    assert actual == reference_components(range(700), edges)
    assert all(row.kept == (key == row.component_id) for key, row in rows.items())


def test_invalid_embeddings_form_singleton_clusters(spark):
    *invalid_vectors, unique_dim_vector = make_invalid_embeddings(3)
    invalid_rows = list(enumerate([*invalid_vectors * 2, unique_dim_vector], 10))
    rows = [(1, [1.0, 2.0, 3.0])] * 2 + [(None, [2.0, 4.0, 6.0]), (2, [3.0, 2.0, 1.0])]
    clusters_df = cluster_embeddings(
        embeddings(spark, rows + invalid_rows, "key", "kept", "group")
    )
    expected = [(1, 2, 1, True)] * 2 + [(None, 2, 1, False), (2, 0, 2, True)]
    assert collect_sorted(clusters_df) == sorted(
        expected + [(n, 0, n, True) for n, _ in invalid_rows], key=repr
    )
    assert cluster_embeddings(embeddings(spark, [])).isEmpty()


def test_vectors_of_different_dimensions_are_searched_and_clustered_separately(spark):
    common = make_clustered_vectors(11, 6, clusters=3, noise=0.05)
    rare = make_clustered_vectors(4, 2, clusters=1, noise=0.01)
    vectors_df = embeddings(spark, [*enumerate(common), *enumerate(rare, 100)])
    actual = sorted(
        collect_sorted(
            find_neighbours(vectors_df, vectors_df.where("vec_id % 100 = 0"))
        )
    )
    expected_rare = [
        (100, rank, vec_id + 100, score) for _, rank, vec_id, score in nearest(rare, 0)
    ]
    assert actual == nearest(common, 0) + expected_rare

    edges = []
    for id_offset, matrix in ((0, common), (100, rare)):
        unit_vectors = matrix / np.linalg.norm(
            matrix.astype(float), axis=1, keepdims=True
        )
        edges += (
            id_offset + np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1))
        ).tolist()
    rows = by(cluster_embeddings(vectors_df), "vec_id")
    assert {key: row[1:3] for key, row in rows.items()} == reference_components(
        rows, edges
    )
    assert rows[103][1:] == (3, 100, False)
