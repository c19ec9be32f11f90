"""Count the links within a large group of near-duplicates without pairwise comparison.

Jaccard and angular distances satisfy the triangle inequality, so all nodes within half the distance
threshold of a common centre are linked to each other. They form a core (a clique) whose link counts
follow from its size. A poorly chosen centre only shrinks the core, leaving more pairs to be
compared in tiles.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.llm.linking import shard_for_node
from vacancylake.llm.tasks import distribute_library
from vacancylake.runtime import join_skewed_aggregate, stage

# Safety margin on the similarity threshold for core membership, well above rounding error.
THRESHOLD_EPSILON = 1e-9


def select_large_group_nodes(members: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``(node, group, shards, copies, ...)`` for each node in a multi-shard group.

    A node in several such groups is assigned to the one with the largest ``population``.
    """
    largest_group = F.max(
        F.struct("population", "group", "shards", "copies", *extra_cols)
    ).alias("home")
    assignments = members.where("shards > 1").groupBy("node").agg(largest_group)
    return assignments.select("node", "home.*").drop("population")


def find_dense_cores(
    group_nodes: DataFrame,
    compute_centre: Callable[[pa.Table], bytes],
    is_near: Callable[[pa.Table, bytes], np.ndarray],
) -> DataFrame:
    """Return ``(node, core, links)`` for nodes in a core, where ``core`` is its minimum node ID.

    ``group_nodes`` is the output of ``select_large_group_nodes`` plus any columns the two callbacks
    read. Each group's centre is computed from its first shard, then compared with every node.
    """
    distribute_library(group_nodes.sparkSession)

    def compute_group_centre(key, rows):
        return pa.table({"group": [key[0].as_py()], "centre": [compute_centre(rows)]})

    def filter_near_centre(rows, centres):
        nodes = rows.select(["group", "node", "copies"])
        if not len(centres):
            return nodes.slice(0, 0)
        return nodes.filter(is_near(rows, centres["centre"][0].as_py()))

    group_nodes = stage(
        group_nodes.withColumn("shard", shard_for_node("shards")), "crowd"
    )
    shard_key = ["group", "shard"]
    first_shards = group_nodes.where("shard = 0").groupBy("group")
    centres = first_shards.applyInArrow(
        compute_group_centre, "group bigint, centre binary"
    )
    shard_centres = join_skewed_aggregate(
        stage(group_nodes.select(*shard_key).distinct(), "shards"), centres, "group"
    )
    cogrouped = group_nodes.groupBy(*shard_key).cogroup(
        shard_centres.groupBy(*shard_key)
    )
    core_nodes = stage(
        cogrouped.applyInArrow(
            filter_near_centre, "group bigint, node bigint, copies bigint"
        ),
        "near",
    )

    totals = core_nodes.groupBy("group").agg(
        F.min("node").alias("core"), F.sum("copies").alias("rows")
    )
    links = (F.col("rows") - F.col("copies")).alias("links")
    return stage(
        join_skewed_aggregate(core_nodes, totals, "group").select(
            "node", "core", links
        ),
        "cores",
    )


def with_core(nodes: DataFrame, cores: DataFrame) -> DataFrame:
    """Add a ``core`` column, which is null for nodes that are not in a core."""
    return nodes.join(cores["node", "core"], "node", "left")
