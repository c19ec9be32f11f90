"""Near-duplicate detection for embeddings using a subspace pigeonhole join.

A range join in each block of ``subspaces`` produces candidates that cover every link. It runs on
compact rows that store one byte per coordinate for four blocks. Instead of pairs, it returns groups
of vectors connected by candidates, and only those vectors are then shuffled in full.

Each candidate pair is assigned to the first block that finds it and the cell that contains its
midpoint. It is verified there exactly once, on the original vectors. Close duplicates in an
oversized group skip pairwise comparison entirely (see ``cores``).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.llm.cores import (
    THRESHOLD_EPSILON,
    select_large_group_nodes,
    find_dense_cores,
    with_core,
)
from vacancylake.llm.linking import (
    Tile,
    assign_clusters,
    assign_shards,
    union_roots,
    link_tiles,
    collapse_exact_duplicates,
)
from vacancylake.llm.subspaces import (
    CandidatePairs,
    Subspaces,
    iter_nearby_pairs,
    split_columns,
)
from vacancylake.llm.tasks import distribute_library, slice_by_size, to_bytes
from vacancylake.llm.vectors import (
    is_valid_embedding,
    sample_matrix,
    to_matrix,
    count_vectors_by_length,
)
from vacancylake.runtime import stage

MIN_COSINE = 0.95
SUBSPACE_WIDTH = 8
MAX_CELL_ROWS = 1 << 19
SAMPLE_ROWS = 65_536

# Approximate maximum number of full vectors per shard of a candidate group.
SHARD_ROWS = 4096

# Target fill factor and sample size per cell, chosen so that few cells overflow by chance.
_CELL_FILL_FACTOR = 0.75
_SAMPLES_PER_CELL = 512

# A group's ID is its cell ID times this, plus its index within the cell.
_BUCKET_ID_RANGE = 1 << 24

# This many candidate pairs in one batch indicates a large group of duplicates.
_DENSE_PAIR_THRESHOLD = 1 << 17


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_width: int = SUBSPACE_WIDTH,
    cell_rows: int = MAX_CELL_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for every row, with no missed links.

    Two rows are linked when their cosine similarity, in double precision, is at least
    ``min_cosine``. ``component_id`` is the minimum ID in the connected component, and ``kept``
    flags the rows with that ID. The last three arguments only affect performance: cells are fitted
    on at most ``sample_rows`` vectors so that each holds up to ``cell_rows``.

    Embeddings are compared with all others of the same dimension. An embedding has no links if it
    is null, zero, or has a null or non-finite component. Repeated rows are treated as ordinary
    duplicates. A row with a null ID is linked as usual but never kept. Other columns are ignored,
    and empty input produces empty output.
    """
    keyed_df = vectors.select(F.col("vec_id").cast("long").alias("key"), "embedding")
    dim_col = F.when(is_valid_embedding(), F.size("embedding")).otherwise(0)
    dims = [
        dim for dim, count in count_vectors_by_length(keyed_df).items() if count > 1
    ]
    clusters = keyed_df.where(~dim_col.isin(dims)).selectExpr(
        "key", "0L AS n_links", "key AS leader"
    )
    for dim in dims:
        cluster_args = dim, min_cosine, block_width, cell_rows, sample_rows
        clusters = clusters.union(
            _cluster_for_dimension(keyed_df.where(dim_col == dim), *cluster_args)
        )
    return clusters.select(
        F.col("key").alias("vec_id"),
        "n_links",
        F.col("leader").alias("component_id"),
        F.coalesce(F.col("key") == F.col("leader"), F.lit(False)).alias("kept"),
    )


def _cluster_for_dimension(
    vectors: DataFrame,
    length: int,
    min_cosine: float,
    block_width: int,
    cell_rows: int,
    sample_rows: int,
) -> DataFrame:
    """Return ``(key, n_links, leader)`` for valid ``(key, embedding)`` rows of one dimension."""
    distribute_library(vectors.sparkSession)
    digest = F.concat_ws(
        " ", F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")
    )
    hashed_df = vectors.select(
        "key", digest.cast("binary").alias("digest"), "embedding"
    )
    nodes = collapse_exact_duplicates(hashed_df)
    num_nodes = nodes.count()
    sample_size = min(sample_rows, _SAMPLES_PER_CELL * math.ceil(num_nodes / cell_rows))
    presampled = nodes.sample(
        min(2 * max(sample_size, _SAMPLES_PER_CELL) / num_nodes, 1.0), seed=0
    )
    sample = _normalize_rows(sample_matrix(presampled, length, sample_size))
    space = Subspaces.fit(
        sample,
        min_cosine,
        block_width,
        _CELL_FILL_FACTOR * cell_rows * len(sample) / num_nodes,
    )

    num_shards = F.ceil(F.col("population") / min(cell_rows, SHARD_ROWS)).alias(
        "shards"
    )
    groups = stage(
        _build_candidate_groups(nodes, num_nodes, space, cell_rows).select(
            "*", num_shards
        ),
        "bundles",
    )
    full_vectors = nodes["node", "copies", "embedding"]
    verify = partial(_verify_candidates, space, min_cosine)
    if groups.where("shards > 1").isEmpty():
        single_shard_cols = {
            "core": F.col("node"),
            "shard": F.lit(0),
            "partners": F.lit(1),
        }
        sharded = groups.withColumns(single_shard_cols).join(full_vectors, "node")
        return assign_clusters(hashed_df, nodes, link_tiles(sharded, verify))

    large_group_nodes = select_large_group_nodes(
        groups.join(nodes["node", "copies"], "node")
    )
    cores = find_dense_cores(
        large_group_nodes.join(nodes["node", "embedding"], "node"),
        partial(_compute_median_direction, length),
        partial(_is_near_center, min_cosine),
    )
    sharded = assign_shards(with_core(groups, cores)).join(full_vectors, "node")
    return assign_clusters(hashed_df, nodes, link_tiles(sharded, verify).union(cores))


def _build_candidate_groups(
    nodes: DataFrame, count: int, space: Subspaces, cell_rows: int
) -> DataFrame:
    """Return ``(group, node, population)`` so that both nodes of each candidate pair share a group.

    A cell with more than ``cell_rows`` rows is too large for one task and becomes a single group
    without filtering.
    """

    def find_candidates(key, rows):
        return _find_cell_candidates(
            space, min(cell_rows, SHARD_ROWS), key[0].as_py(), rows
        )

    schema = "cell bigint, nodes array<bigint>, codes binary"
    partitioned = nodes["node", "embedding"].mapInArrow(
        partial(_partition_by_cell, space), schema
    )
    population = F.sum(F.size("nodes")).alias("population")
    oversized_df = (
        partitioned.groupBy("cell")
        .agg(population)
        .where(F.col("population") > cell_rows)
    )
    # Safe to collect: at most one row per cell, and the sample size bounds the number of cells.
    oversized_cells = oversized_df.collect() if count > cell_rows else []
    cells = partitioned.where(
        ~F.col("cell").isin([cell for cell, _ in oversized_cells])
    ).groupBy("cell")
    groups = cells.applyInArrow(
        find_candidates, "group bigint, node bigint, population bigint"
    )
    if not oversized_cells:
        return groups
    unfiltered = partitioned.join(
        F.broadcast(nodes.sparkSession.createDataFrame(oversized_cells)), "cell"
    )
    return groups.union(
        unfiltered.select(
            F.col("cell") * _BUCKET_ID_RANGE, F.explode("nodes"), "population"
        )
    )


def _get_projected_blocks(space: Subspaces, block: int) -> list[int]:
    """Return the blocks in a compact row: the run from ``block``, then the previous one, if any."""
    return space.run_from(block) + ([block - 1] if block else [])


def _partition_by_cell(
    space: Subspaces, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the compact rows of each batch, packed into one Spark row per cell."""
    for batch in filter(len, batches):
        nodes = batch["node"].to_numpy()
        points = space.split(
            _normalize_rows(to_matrix(batch["embedding"], len(space.rotation)))
        )
        for block, tree in enumerate(space.trees):
            codes = np.hstack(
                [points[i] for i in _get_projected_blocks(space, block)]
            ).astype(np.int8)
            leaves, members = zip(*tree.cells_near(points[block]))
            yield pa.record_batch(
                {
                    "cell": [leaf * len(points) + block for leaf in leaves],
                    "nodes": [nodes[rows] for rows in members],
                    "codes": [codes[rows].tobytes() for rows in members],
                }
            )


def _find_cell_candidates(
    space: Subspaces, group_rows: int, cell: int, cell_table: pa.Table
) -> pa.Table:
    """Range-join one cell and pack the connected components of its candidates into groups."""
    block = cell % len(space.widths)
    nodes = pc.list_flatten(cell_table["nodes"]).to_numpy()
    codes = (
        to_bytes(cell_table["codes"].combine_chunks())[0]
        .view(np.int8)
        .reshape(len(nodes), -1)
    )
    points = split_columns(
        codes, [space.widths[i] for i in _get_projected_blocks(space, block)]
    )
    run = points[: len(space.run_from(block))]
    roots = np.arange(len(nodes))
    for batch in iter_nearby_pairs(
        run[0], space.budget * space.widths[block], np.arange(len(nodes))
    ):
        for pairs in _drop_connected_pairs(batch, roots):
            pairs = space.candidates(pairs, run)
            # A pair that is also in range in the previous block belongs to an earlier block. Large
            # groups are merged anyway, because their remaining pairs can then be skipped.
            if block and 0 < np.count_nonzero(pairs.mask) < _DENSE_PAIR_THRESHOLD:
                pairs = pairs.where(~space.is_candidate(pairs, points[-1:]))
            union_roots(roots, *pairs.ends())

    sizes = np.bincount(roots, minlength=len(nodes))
    group_by_root = np.zeros(len(nodes), np.int64)
    component_roots = np.flatnonzero(sizes > 1)
    for group_id, chunk in enumerate(slice_by_size(sizes[component_roots], group_rows)):
        group_by_root[component_roots[chunk]] = group_id
    has_candidate = sizes[roots] > 1
    group_ids = group_by_root[roots[has_candidate]]
    columns = (
        cell * _BUCKET_ID_RANGE + group_ids,
        nodes[has_candidate],
        np.bincount(group_ids)[group_ids],
    )
    return pa.table(list(columns), names=["group", "node", "population"])


def _drop_connected_pairs(
    pairs: CandidatePairs, roots: np.ndarray
) -> list[CandidatePairs]:
    """Drop pairs within the connected component that holds at least half of the left rows."""
    unique_roots, counts = np.unique(roots[pairs.left], return_counts=True)
    if 2 * counts.max() < len(pairs.left):
        return [pairs]
    majority_root = unique_roots[counts.argmax()]
    left_inside = roots[pairs.left] == majority_root
    right_outside = roots[pairs.right] != majority_root
    return [
        CandidatePairs(
            pairs.left[left_inside],
            pairs.right[right_outside],
            pairs.mask[left_inside][:, right_outside],
        ),
        CandidatePairs(pairs.left[~left_inside], pairs.right, pairs.mask[~left_inside]),
    ]


def _verify_candidates(space: Subspaces, min_cosine: float, tile: Tile) -> None:
    leaf, block = divmod(tile.group // _BUCKET_ID_RANGE, len(space.widths))
    unit_vectors = _normalize_rows(
        to_matrix(tile.members["embedding"], len(space.rotation))
    )
    points = space.split(unit_vectors)
    tree = space.trees[block]
    *earlier_runs, run = (
        [points[i] for i in space.run_from(start)] for start in range(block + 1)
    )
    right_rows = None if tile.is_diagonal else tile.right
    for batch in iter_nearby_pairs(
        run[0], space.budget * space.widths[block], tile.left, right_rows
    ):
        pairs = space.candidates(batch, run)
        for earlier_run in earlier_runs:
            if pairs.mask.size:
                pairs = pairs.where(~space.is_candidate(pairs, earlier_run))
        pairs = pairs.where(tree.meet_in(leaf, run[0][pairs.left], run[0][pairs.right]))
        tile.link(
            *pairs.where(
                unit_vectors[pairs.left] @ unit_vectors[pairs.right].T >= min_cosine
            ).ends()
        )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, first scaling by a power of two to avoid overflow and underflow."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _compute_median_direction(length: int, members: pa.Table) -> bytes:
    """Return the coordinate-wise median of the unit vectors, which is robust to outliers."""
    return np.median(
        _normalize_rows(to_matrix(members["embedding"], length)), axis=0
    ).tobytes()


def _is_near_center(min_cosine: float, members: pa.Table, median: bytes) -> np.ndarray:
    centre = np.frombuffer(median)
    if not centre.any():
        return np.zeros(len(members), bool)
    cosines = (
        _normalize_rows(to_matrix(members["embedding"], len(centre)))
        @ _normalize_rows(centre[None])[0]
    )
    return cosines >= math.cos(math.acos(min_cosine) / 2) + THRESHOLD_EPSILON
