"""Second-level routers that split the large partitions of a nearest-neighbour index into leaves.

A single sample supports only a limited number of partitions. Each partition that is still large
therefore gets its own router, fitted in a task on a sample of that partition. The routers are
stored in a DataFrame and shuffled to the vector blocks that need them. They are never broadcast to
all executors or collected to the driver.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.llm.routing import Router, get_max_partitions
from vacancylake.llm.vectors import is_sampled, to_matrix
from vacancylake.operators.ranking import top_n_per_key
from vacancylake.runtime import stage

# Approximate number of rows handled by each replica of a partition's router.
_ROUTING_BATCH_ROWS = 1 << 18

# Partitions smaller than this fraction of the sample size do not justify a router.
_MIN_SHARE = 1 / 16

# Maps a partition ID and a (vectors x leaves) score matrix to a mask of the selected leaves.
RoutingFn = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class PartitionRouters:
    """``(part, router)`` rows for the partitions in ``sizes``. Other partitions are single leaves.

    Attributes:
        width: Leaf ID stride. A partition's leaf IDs start at ``part * width``.
    """

    routers: DataFrame | None
    sizes: dict[int, int]
    width: int

    @classmethod
    def fit(
        cls, df: DataFrame, held_out: np.ndarray, leaf_rows: float, sample_rows: int
    ) -> PartitionRouters:
        """Fit a router for each partition of ``(embedding, part)`` larger than two leaves.

        Vectors in ``held_out`` are excluded from training.
        """
        is_large = F.col("count") > max(2 * leaf_rows, _MIN_SHARE * sample_rows)
        sizes = dict(df.groupBy("part").count().where(is_large).collect())
        if not sizes or get_max_partitions(sample_rows) == 1:
            return cls(None, {}, 1)

        def fit_router(key, sample):
            part = key[0].as_py()
            held_out_bytes = {row.tobytes() for row in held_out}
            matrix = to_matrix(
                sample.sort_by("rank_no")["embedding"], held_out.shape[1]
            )
            train_matrix = matrix[
                [row.tobytes() not in held_out_bytes for row in matrix]
            ]
            router = Router.fit(
                train_matrix, math.ceil(sizes[part] / leaf_rows), seed=part
            )
            return pa.table({"part": [part], "router": [pickle.dumps(router)]})

        # Presample so that only about twice the required number of vectors is shuffled.
        presampled = df.where(is_sampled(2 * sample_rows / _partition_size(sizes)))[
            "part", "embedding"
        ]
        samples = top_n_per_key(
            presampled.distinct(), ["part"], [F.xxhash64("embedding")], sample_rows
        )
        samples = samples.repartition(len(sizes), "part")
        routers = samples.groupBy("part").applyInArrow(
            fit_router, "part long, router binary"
        )
        width = min(
            math.ceil(max(sizes.values()) / leaf_rows), get_max_partitions(sample_rows)
        )
        return cls(stage(routers, "routers"), sizes, width)

    def file(self, df: DataFrame) -> DataFrame:
        """Assign each row to the most probable leaf of its ``part``.

        Returns ``(vec_id, embedding, leaf)``.
        """

        def select_best_leaf(part: int, scores: np.ndarray) -> np.ndarray:
            return np.arange(len(scores.T)) == scores.argmax(axis=1)[:, None]

        assigned = self.descend(df.withColumn("score", F.lit(0.0)), select_best_leaf)
        return stage(assigned, "index") if self.sizes else assigned

    def descend(self, df: DataFrame, select_leaves: RoutingFn) -> DataFrame:
        """Route ``(vec_id, embedding, part, score)`` rows to the selected leaves.

        Returns ``(vec_id, embedding, leaf)``. A leaf's score is its partition's score plus its own
        score within that partition.
        """
        width = self.width
        has_router = F.col("part").isin(list(self.sizes))
        single_leaf = (F.col("part") * width).alias("leaf")
        single_leaf_df = df.where(~has_router).select(
            "vec_id", "embedding", single_leaf
        )
        if not self.sizes:
            return single_leaf_df

        def route_batches(batches):
            for batch in split_batches_by_block(batches):
                if not batch["is_query"][0].as_py():
                    part = batch["part"][0].as_py()
                    router = pickle.loads(batch["router"][0].as_py())
                    continue
                scores = router.scores(
                    to_matrix(batch["embedding"], len(router.centre))
                )
                row_indices, leaves = select_leaves(
                    part, scores + batch["score"].to_numpy()[:, None]
                ).nonzero()
                for chunk in (
                    slice(i, i + len(batch))
                    for i in range(0, len(row_indices), len(batch))
                ):
                    vectors = batch.select(["vec_id", "embedding"]).take(
                        row_indices[chunk]
                    )
                    yield vectors.append_column(
                        "leaf", pa.array(part * width + leaves[chunk])
                    )

        num_shards = F.ceil(_partition_size(self.sizes) / _ROUTING_BATCH_ROWS)
        routers = self.routers.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
        )
        queries = df.where(has_router).withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), num_shards)
        )
        block = F.col("shard") * (max(self.sizes) + 1) + F.col("part")
        return single_leaf_df.union(
            queries.unionByName(routers, allowMissingColumns=True)
            .withColumns({"block": block, "is_query": F.isnull("router")})
            .repartition("block")
            .sortWithinPartitions("block", "is_query")
            .mapInArrow(route_batches, single_leaf_df.schema.simpleString())
        )

    def scores_of(
        self, probes: np.ndarray, probe_indices: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        """Return each leaf's score within its partition for the corresponding probe vector."""
        (parts, leaf_offsets), scores = np.divmod(leaves, self.width), np.zeros(
            len(leaves)
        )

        def score_batches(batches):
            for row in (row for batch in batches for row in batch.to_pylist()):
                indices = np.flatnonzero(parts == row["part"])
                leaf_scores = pickle.loads(row["router"]).scores(
                    probes[probe_indices[indices]]
                )
                yield pa.record_batch(
                    {
                        "at": indices,
                        "score": leaf_scores[
                            np.arange(len(indices)), leaf_offsets[indices]
                        ],
                    }
                )

        if self.sizes:
            result = self.routers.mapInArrow(
                score_batches, "at long, score double"
            ).toArrow()
            scores[result["at"].to_numpy()] = result["score"].to_numpy()
        return scores


def split_batches_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split sorted batches wherever ``block`` or ``is_query`` changes."""
    for batch in batches:
        keys = 2 * batch["block"].to_numpy() + batch["is_query"].to_numpy(
            zero_copy_only=False
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
        ):
            yield batch.slice(start, end - start)


def _partition_size(sizes: dict[int, int]) -> Column:
    """Return the size of each row's ``part``, or null if that partition has no router."""
    size_lookup = [sizes.get(part) for part in range(max(sizes) + 1)]
    return F.get(F.lit(size_lookup), F.col("part").cast("int"))
