"""Approximate nearest neighbour search over learned partitions.

Each vector is assigned to the partition that a ``Router`` scores highest. Within a large partition,
a second-level router assigns it to the most probable leaf (see ``branches``). A query probes every
leaf whose odds relative to its best leaf reach a threshold, so queries far from a leaf boundary
probe few leaves and those near boundaries probe many. The threshold is calibrated on the true
neighbours of sampled vectors, found with a single full scan.

Candidates are reranked by exact distance. Leaves are split into blocks, so a task holds one block
of bounded size in memory while streaming that block's queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.llm.branches import PartitionRouters, split_batches_by_block
from vacancylake.llm.routing import GRAPH_DEGREE, Router
from vacancylake.llm.tasks import offsets, distribute_library
from vacancylake.llm.vectors import (
    is_sampled,
    is_valid_embedding,
    sample_matrix,
    to_matrix,
    count_vectors_by_length,
)
from vacancylake.operators.ranking import top_n_per_key
from vacancylake.runtime import stage

SAMPLE_ROWS = 16_384
BLOCK_ROWS = 65_536
TARGET_RECALL = 0.97

# The threshold is calibrated on up to this many held-out vectors and as many training vectors.
PROBE_ROWS = 256

# Approximate limit on the distances, or vector-pair components, that a task holds at once.
_MAX_MATRIX_ELEMENTS = 1 << 21

# Upper bound on the floating-point difference in scores between batches of different sizes.
_ROUNDING_TOLERANCE = 1e-3

_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def find_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int = 10
) -> DataFrame:
    """Run ``NeighbourIndex.search`` for each query against the vectors of the same dimension."""
    indexes = (
        NeighbourIndex.build(vectors, length)
        for length in count_vectors_by_length(queries) or [1]
    )
    return reduce(DataFrame.union, (index.search(queries, count) for index in indexes))


@dataclass(frozen=True)
class NeighbourIndex:
    """An index with two levels of routers over ``rows`` of ``(vec_id, embedding, leaf)``.

    Attributes:
        sizes: Row counts by partition and leaf. A leaf's id is its flat index in this array.
        neighbour_scores: Routing scores of the leaves containing sampled vectors' true neighbours.
    """

    router: Router
    branches: PartitionRouters
    rows: DataFrame
    sizes: np.ndarray
    neighbour_scores: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        length: int,
        target_leaves: int | None = None,
        sample_rows: int = SAMPLE_ROWS,
    ) -> NeighbourIndex:
        """Index all vectors of dimension ``length``, fitting each router on up to ``sample_rows``.

        ``target_leaves`` is the desired number of leaves and defaults to the square root of the row
        count. A row is dropped if its id is null, or if its embedding is null or zero or has a null
        or non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest
        embedding. Other columns are ignored.
        """
        distribute_library(vectors.sparkSession)
        rows = _deduplicate_by_id(vectors, length)
        num_rows = vectors.where(F.size("embedding") == length).count()
        target_leaves = target_leaves or max(math.isqrt(num_rows), 1)
        # The sample is gathered in a single task, so prefilter to slightly more rows than needed.
        presampled = rows.where(is_sampled(1.25 * sample_rows / max(num_rows, 1)))
        sample = sample_matrix(presampled, length, sample_rows)
        held_out, train_vectors = np.split(sample, [min(len(sample) // 5, PROBE_ROWS)])
        router = Router.fit(train_vectors, target_leaves)

        def assign_partition(embeddings):
            return pa.array(router.scores(to_matrix(embeddings, length)).argmax(axis=1))

        rows = stage(
            rows.withColumn("part", F.arrow_udf(assign_partition, "long")("embedding")),
            "index",
        )
        branches = PartitionRouters.fit(
            rows, held_out, num_rows / target_leaves, sample_rows
        )
        rows = branches.file(rows)
        leaf_counts = rows.groupBy("leaf").count().toArrow()
        sizes = np.zeros((router.parts, branches.width), np.int64)
        sizes.put(leaf_counts["leaf"].to_numpy(), leaf_counts["count"].to_numpy())
        scores = _score_true_neighbours(
            router, branches, rows, held_out, train_vectors[: len(held_out)]
        )
        return cls(router, branches, rows, sizes, scores)

    def visits(
        self, queries: DataFrame, count: int = 10, recall: float = TARGET_RECALL
    ) -> DataFrame:
        """Return ``(vec_id, embedding, leaf)`` for each leaf a query must probe for ``recall``."""
        router = self.router
        sizes = self.sizes
        length = len(self.router.centre)
        allowed_misses = int((1 - min(recall, 1)) * (len(self.neighbour_scores) - 1))
        threshold = (
            self.neighbour_scores[allowed_misses] - _ROUNDING_TOLERANCE
            if recall < 1
            else -np.inf
        )

        def route(embeddings):
            scores = router.scores(to_matrix(embeddings, length))
            is_selected = _select_partitions(
                scores, sizes.sum(axis=1), threshold, count
            )
            partitions = pa.record_batch(
                {"part": is_selected.nonzero()[1], "score": scores[is_selected]}
            )
            bounds = offsets(is_selected.sum(axis=1)).astype("i4")
            return pa.ListArray.from_arrays(bounds, partitions.to_struct_array())

        partitions = F.arrow_udf(route, "array<struct<part: long, score: double>>")(
            "embedding"
        )
        routed_queries = _deduplicate_by_id(queries, length).select(
            "*", F.inline(partitions)
        )
        return self.branches.descend(
            routed_queries,
            lambda part, scores: _select_partitions(
                scores, sizes[part, : len(scores.T)], threshold, count
            ),
        )

    def search(
        self,
        queries: DataFrame,
        count: int = 10,
        recall: float = TARGET_RECALL,
        block_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Return each query's ``count`` nearest candidates as ``(query_id, rank, vec_id, score)``.

        ``queries`` are ``(vec_id, embedding)`` rows, filtered and deduplicated as in ``build``. A
        query never matches its own id. ``score`` is the Euclidean distance in double precision, and
        ties are broken by the smaller id. A query returns fewer than ``count`` rows only if the
        index has too few. A ``recall`` of 1 gives an exact search.
        """
        sizes = self.sizes
        length = len(self.router.centre)
        block_size = min(
            block_rows, max(2 * sizes.sum() / max(np.count_nonzero(sizes), 1), 1)
        )
        leaves = self._leaves()
        num_blocks = F.ceil(F.col("size") / float(block_size))
        index_rows = self.rows.join(leaves, "leaf").withColumns(
            {
                "block": F.pmod(F.xxhash64("vec_id"), num_blocks),
                "is_query": F.lit(False),
            }
        )
        query_rows = (
            self.visits(queries, count, recall)
            .join(leaves, "leaf")
            .withColumn("block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
            .withColumn("is_query", F.lit(True))
        )
        block_key = (F.col("block") * sizes.size + F.col("leaf")).alias("block")
        candidates = (
            index_rows.unionByName(query_rows)
            .select(block_key, "is_query", "vec_id", "embedding")
            .repartition("block")
            .sortWithinPartitions("block", "is_query")
            .mapInArrow(partial(_rerank, length, count), _RESULT_SCHEMA)
        )
        nearest = top_n_per_key(
            candidates, ["query_id"], ["score", "vec_id"], count, "rank"
        )
        return nearest.select("query_id", "rank", "vec_id", "score")

    def measure_recall(
        self, queries: DataFrame, count: int = 10, recall: float = TARGET_RECALL
    ) -> float:
        """Return the fraction of exact neighbours that ``search`` finds, or 1 if there are none."""
        approximate = self.search(queries, count, recall).selectExpr(
            "query_id", "vec_id", "1 AS hit"
        )
        joined = self.search(queries, count, 1.0).join(
            approximate, ["query_id", "vec_id"], "left"
        )
        num_expected, num_hits = joined.select(F.count("*"), F.count("hit")).first()
        return num_hits / num_expected if num_expected else 1.0

    def visited_share(
        self, queries: DataFrame, count: int = 10, recall: float = TARGET_RECALL
    ) -> float:
        """Return the average fraction of indexed rows scanned per query."""
        visits = self.visits(queries, count, recall).join(self._leaves(), "leaf")
        rows_scanned, num_queries = visits.select(
            F.sum("size"), F.count_distinct("vec_id")
        ).first()
        return rows_scanned / num_queries / self.sizes.sum() if num_queries else 0.0

    def _leaves(self) -> DataFrame:
        """Return ``(leaf, size)`` for non-empty leaves, with a broadcast hint.

        The table is safe to broadcast because the sample size bounds the fan-out at both levels.
        """
        leaves = np.flatnonzero(self.sizes)
        table = pa.table({"leaf": leaves, "size": self.sizes.ravel()[leaves]})
        return F.broadcast(self.rows.sparkSession.createDataFrame(table))


def _select_partitions(
    scores: np.ndarray, sizes: np.ndarray, threshold: float, count: int
) -> np.ndarray:
    """Return a mask of the non-empty partitions that score at least ``threshold``.

    The top-scoring partitions are always included until they cover ``count`` rows besides the query.
    """
    ranked = np.argsort(-scores, axis=1, kind="stable")
    preceding_rows = np.empty(scores.shape, np.int64)
    np.put_along_axis(
        preceding_rows, ranked, sizes[ranked].cumsum(axis=1) - sizes[ranked], axis=1
    )
    return ((scores >= threshold) | (preceding_rows <= count)) & (sizes > 0)


def _score_true_neighbours(
    router: Router,
    branches: PartitionRouters,
    rows: DataFrame,
    held_out: np.ndarray,
    train_vectors: np.ndarray,
) -> np.ndarray:
    """Return the sorted routing scores of the leaves holding the probe vectors' true neighbours.

    A router is more confident on its training vectors, so this takes the element-wise minimum of
    the sorted training and held-out scores.
    """
    probes = np.vstack([held_out, train_vectors])
    if not len(probes) or router.parts * branches.width == 1:
        return np.array([-np.inf])
    # Use negative probe ids so that they cannot collide with leaf ids.
    probe_ids = ~np.arange(len(probes))

    def scan(batches):
        for batch in filter(len, batches):
            leaves, matrix = batch["leaf"].to_numpy(), to_matrix(
                batch["embedding"], len(probes.T)
            )
            chunk_size = max(_MAX_MATRIX_ELEMENTS // len(probes), 1)
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, len(leaves), chunk_size)
            ):
                yield _find_top_k(
                    probe_ids, probes, leaves[chunk], matrix[chunk], GRAPH_DEGREE + 1
                )

    candidates = rows["leaf", "embedding"].mapInArrow(scan, _RESULT_SCHEMA)
    # A probe's nearest row is itself, so fetch one extra neighbour and drop rank 1.
    nearest = top_n_per_key(
        candidates, ["query_id"], ["score", "vec_id"], GRAPH_DEGREE + 1, "rank"
    )
    true_neighbours = nearest.where("rank > 1").toArrow()
    probe_indices = ~true_neighbours["query_id"].to_numpy()
    leaves = true_neighbours["vec_id"].to_numpy()
    scores = router.scores(probes)[probe_indices, leaves // branches.width]
    scores += branches.scores_of(probes, probe_indices, leaves)
    is_train = probe_indices >= len(held_out)
    return np.minimum(np.sort(scores[is_train]), np.sort(scores[~is_train]))


def _deduplicate_by_id(vectors: DataFrame, length: int) -> DataFrame:
    valid_rows = vectors.where(
        F.isnotnull("vec_id") & is_valid_embedding() & (F.size("embedding") == length)
    )
    vec_id = F.col("vec_id").cast("long").alias("vec_id")
    return valid_rows.groupBy(vec_id).agg(F.min("embedding").alias("embedding"))


def _rerank(
    length: int, count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's nearest rows per block. Input must be sorted by block, queries last."""
    for _, runs in groupby(
        split_batches_by_block(batches), key=lambda run: run["block"][0].as_py()
    ):
        ids = np.zeros(0, np.int64)
        matrix = np.zeros((0, length))
        for run in runs:
            run_ids = run["vec_id"].to_numpy()
            vectors = to_matrix(run["embedding"], length)
            if not run["is_query"][0].as_py():
                ids = np.append(ids, run_ids)
                matrix = np.vstack([matrix, vectors])
            elif len(ids):
                chunk_size = max(_MAX_MATRIX_ELEMENTS // len(ids), 1)
                for start in range(0, len(run_ids), chunk_size):
                    chunk = slice(start, start + chunk_size)
                    yield _find_top_k(
                        run_ids[chunk], vectors[chunk], ids, matrix, count
                    )


def _find_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    matrix: np.ndarray,
    count: int,
) -> pa.RecordBatch:
    """Shortlist with a matrix product, allowing for rounding error, then rank by exact distance."""
    squared_norms = (queries * queries).sum(axis=1)[:, None] + (matrix * matrix).sum(
        axis=1
    )
    approx_sq_dist = squared_norms - 2 * queries @ matrix.T
    tolerance = squared_norms * (matrix.shape[1] + 4) * 1e-15
    # Keep one extra candidate, since the query itself may be among them.
    kth = min(count, len(ids) - 1)
    cutoff = np.partition(approx_sq_dist + tolerance, kth, axis=1)[:, kth, None]
    rows, columns = np.nonzero(
        ~(approx_sq_dist - tolerance > cutoff) & (query_ids[:, None] != ids)
    )

    scores = np.empty(len(rows))
    chunk_size = max(_MAX_MATRIX_ELEMENTS // matrix.shape[1], 1)
    for start in range(0, len(rows), chunk_size):
        diffs = (
            queries[rows[start : start + chunk_size]]
            - matrix[columns[start : start + chunk_size]]
        )
        scores[start : start + chunk_size] = np.sqrt((diffs * diffs).sum(axis=1))
    order = np.lexsort((ids[columns], scores, rows))
    top_k = order[np.arange(len(rows)) - rows.searchsorted(rows) < count]
    return pa.record_batch(
        {
            "query_id": query_ids[rows[top_k]],
            "vec_id": ids[columns[top_k]],
            "score": scores[top_k],
        }
    )
