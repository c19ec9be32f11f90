"""Shared similarity join steps: exact deduplication, tiled comparison and clustering.

Exact duplicates are collapsed into one weighted node. Each group of candidate nodes is split into
shards, and each pair of shards forms a tile of bounded size. A tile counts its links, runs
union-find on them locally and returns one row per node, so pairs are never materialized as rows.
Nodes in the same ``core`` are already known to be connected, so the shards of a group's largest
core are not compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.llm.tasks import distribute_library
from vacancylake.operators.graphs import connected_components
from vacancylake.runtime import join_skewed_aggregate, stage

# The initial ring pass over a large group uses shards this many times smaller than usual.
_RING_SHARD_FACTOR = 4

_TILE_KEY = ["group", "left", "right"]


class Tile:
    """The members of a pair of shards within one group, and the links found between them so far.

    Attributes:
        left, right: Row indices of the members in each shard. Identical for a diagonal tile.
    """

    def __init__(self, group: int, left: int, right: int, members: pa.Table) -> None:
        shard_ids = members["shard"].to_numpy()
        self.group = group
        self.members = members
        self.is_diagonal = left == right
        self.left = np.flatnonzero(shard_ids == left)
        self.right = np.flatnonzero(shard_ids == right)
        self._copies = members["copies"].to_numpy()
        self._cores = pc.coalesce(members["core"], members["node"]).to_numpy()
        self._links = np.zeros(len(shard_ids), np.int64)
        self._roots = np.arange(len(shard_ids))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between members, given as row indices. Each link must be passed only once.

        Links within a core are already known and are skipped.
        """
        is_new = self._cores[left] != self._cores[right]
        left, right = left[is_new], right[is_new]
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        union_roots(self._roots, left, right)

    def summary(self) -> pa.Table:
        nodes = self.members["node"].to_numpy()
        table = pa.table(
            {"node": nodes, "parent": nodes[self._roots], "links": self._links}
        )
        return table.filter(self._links > 0)


FindLinks = Callable[[Tile], None]


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union pairs of rows in place. ``roots`` maps each row to the minimum row of its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def collapse_exact_duplicates(df: DataFrame) -> DataFrame:
    """Return one row per non-null ``digest``, with a unique ``node`` id and a ``copies`` count.

    ``key`` becomes the minimum key among the duplicates. All other columns must be functionally
    dependent on the digest.
    """
    first_values = [
        F.first(name).alias(name)
        for name in df.columns
        if name not in ("key", "digest")
    ]
    deduplicated = (
        df.where(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(F.min("key").alias("key"), F.count("*").alias("copies"), *first_values)
    )
    return stage(
        deduplicated.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )


def assign_shards(members: DataFrame) -> DataFrame:
    """Add ``shard`` and ``partners`` to ``(group, shards, node, core, ...)`` rows.

    ``partners`` is the number of shards to compare against. A group's outer shards are numbered
    first and are compared with all shards. Its inner shards hold the largest core and are compared
    only with the outer ones. Members with no shards to compare against are dropped.
    """

    def allocate_shards(member_count: Column) -> Column:
        return F.ceil(F.max("shards") * (member_count / F.sum("count")))

    core_size = F.when(F.isnotnull("core"), F.col("count"))
    largest_cores = (
        members.where("shards > 1")
        .groupBy("group", "shards", "core")
        .count()
        .groupBy("group")
        .agg(
            F.max_by("core", core_size).alias("largest"),
            allocate_shards(F.max(core_size)).alias("inner"),
            allocate_shards(F.sum("count") - F.max(core_size)).alias("outer"),
        )
        .where(F.isnotnull("largest"))
    )
    num_inner = F.coalesce("inner", F.lit(0))
    num_outer = F.coalesce("outer", "shards")
    is_inner = F.col("core") == F.col("largest")
    return (
        join_skewed_aggregate(members, largest_cores, "group", "left")
        .withColumn(
            "shard",
            F.when(is_inner, num_outer + shard_for_node(num_inner)).otherwise(
                shard_for_node(num_outer)
            ),
        )
        .withColumn(
            "partners", F.when(is_inner, num_outer).otherwise(num_outer + num_inner)
        )
        .where("partners > 0")
        .drop("largest", "inner", "outer")
    )


def link_tiles(sharded_members: DataFrame, find_links: FindLinks) -> DataFrame:
    """Run ``find_links`` on each tile from ``assign_shards``, giving ``(node, parent, links)``."""
    tiles = _replicate_to_tiles(
        sharded_members, F.sequence(F.lit(0), F.col("partners") - 1)
    )
    # Repartition, or input already partitioned by group would keep all its tiles in one task.
    return _run_tiles(tiles.repartition(*_TILE_KEY), find_links)


def connect_tiles(members: DataFrame, find_links: FindLinks) -> DataFrame:
    """Find enough links among ``(group, shards, node, copies, ...)`` to connect each component.

    Link counts in the result are not exact. A large group is first split into a ring of small
    shards, each compared only with itself and the next. This already connects most of a group of
    near-duplicates, so only the nodes outside its largest component must then be compared with all
    others. Range partitioning on the tile key balances rows across tasks.
    """
    members = stage(members, "members")
    shard = F.col("shard")
    is_large = F.col("shards") > 1
    num_shards = F.when(is_large, _RING_SHARD_FACTOR * F.col("shards")).otherwise(1)
    adjacent_shards = F.array_distinct(
        F.array(*(F.pmod(shard + offset, num_shards) for offset in (-1, 0, 1)))
    )
    ring_members = members.withColumns(
        {"shard": shard_for_node(num_shards), "core": F.col("node")}
    )
    ring_links = _run_tiles(
        _replicate_to_tiles(ring_members, adjacent_shards).repartitionByRange(
            *_TILE_KEY
        ),
        find_links,
    )
    large_group_members = members.where(is_large)
    if large_group_members.isEmpty():
        return ring_links

    components = connected_components(ring_links.where("node != parent"))
    node_cores = large_group_members.join(components, "node", "left").select(
        "group", "shards", "node", F.coalesce("component", "node").alias("core")
    )
    shard_assignments = assign_shards(stage(node_cores, "placed")).drop("shards")
    return ring_links.union(
        link_tiles(
            large_group_members.join(shard_assignments, ["group", "node"]), find_links
        )
    )


def shard_for_node(num_shards: Column | str) -> Column:
    """Hash-partition ``node`` into one of ``num_shards`` shards."""
    return F.pmod(F.xxhash64("node"), num_shards)


def _replicate_to_tiles(members: DataFrame, partner_shards: Column) -> DataFrame:
    """Replicate each member to every tile that pairs its ``shard`` with a partner shard."""
    return (
        members.withColumn("other", F.explode(partner_shards))
        .withColumns(
            {"left": F.least("shard", "other"), "right": F.greatest("shard", "other")}
        )
        .drop("shards", "population", "partners", "other")
    )


def _run_tiles(tiled_members: DataFrame, find_links: FindLinks) -> DataFrame:
    distribute_library(tiled_members.sparkSession)

    def process_tile(key, table):
        tile = Tile(*(scalar.as_py() for scalar in key), table)
        find_links(tile)
        return tile.summary()

    tiles = tiled_members.groupBy(*_TILE_KEY)
    return stage(
        tiles.applyInArrow(process_tile, "node bigint, parent bigint, links bigint"),
        "links",
    )


def assign_clusters(df: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(key, n_links, leader)`` for each row of ``df``.

    ``nodes`` must be the result of ``collapse_exact_duplicates(df)``. ``leader`` is the minimum key
    in the row's connected component. Rows with a null digest are never linked.
    """
    components = connected_components(links.where("node != parent"))
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = stage(
        nodes.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "digest",
            "key",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
        .where("n_links > 0"),
        "classes",
    )
    leaders = linked_nodes.groupBy("component").agg(F.min("key").alias("leader"))
    clusters = join_skewed_aggregate(linked_nodes.drop("key"), leaders, "component")
    # Salt null digests so that they do not all land in one task and skew the join.
    salted_digest = F.coalesce(
        "digest", F.xxhash64("key").cast("string").cast("binary")
    ).alias("digest")
    return (
        df.select("key", salted_digest)
        .join(clusters, "digest", "left")
        .select(
            "key",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("leader", "key").alias("leader"),
        )
    )
