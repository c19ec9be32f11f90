"""Connected components and root resolution, in O(log path length) iterations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.sources.files import IterationCheckpointer

# Approximate maximum number of edges that a task contracts at once, which bounds its memory use.
LINKS_PER_CHUNK = 2_000_000

# Joins between checkpoints in ``resolve_roots``. Each iteration multiplies the distance covered
# by this value plus one.
_HOPS_PER_PASS = 3


def connected_components(
    edges: DataFrame, chunk_size: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Return ``(node, component)`` for undirected ``(node, parent)`` edges.

    A component is labelled with its lowest node id, which has no row of its own. Each iteration
    links nodes to their grandparents and then contracts the edges within each partition. This is
    the large-star/small-star algorithm of Kiveris et al. (2014), with the second step extended
    from one node's edges to a partition's. The edge count never grows, and edges are partitioned
    by child, so the root of a very large component does not become a hot key.
    """
    edges = _contract_local_components(edges.select("node", "parent"), chunk_size)
    checkpointer = IterationCheckpointer("components")
    while True:
        edges = checkpointer.finish(
            _contract_local_components(edges.repartition("node"), chunk_size)
        )
        if _is_flat(edges):
            return edges.withColumnRenamed("parent", "component")
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        edges = edges.join(checkpointer.stage(grandparents), "parent", "left").select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def _is_flat(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and is not itself a parent."""
    children = edges.select(
        "node", F.lit(1).alias("parents"), F.lit(0).alias("is_parent")
    )
    node_roles = children.union(edges.select("parent", F.lit(0), F.lit(1)))
    role_counts = node_roles.groupBy("node").agg(
        (F.sum("parents") + F.max("is_parent")).alias("roles")
    )
    return role_counts.where(F.col("roles") > 1).isEmpty()


def _contract_local_components(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Rewrite each partition's edges so that nodes point to their local component's lowest id."""

    # Nested so that they are pickled by value and executors do not need this package installed.
    def contract_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.hstack(
            [[column.to_numpy() for column in batch.columns] for batch in batches]
        )
        ids, indices = np.unique(endpoints, return_inverse=True)
        left, right = indices.reshape(2, -1)
        root = np.arange(len(ids))
        while (left != right).any():
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
            left, right = root[left], root[right]
        is_child = ids[root] != ids
        return pa.record_batch({"node": ids[is_child], "parent": ids[root][is_child]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            row_count += batch.num_rows
            if row_count >= chunk_size:
                yield contract_chunk(buffer)
                buffer, row_count = [], 0
        if buffer:
            yield contract_chunk(buffer)

    # Sort so that a retried task produces the same chunks, since downstream readers may mix the
    # output of two task attempts.
    sorted_edges = edges.sortWithinPartitions("node", "parent")
    return sorted_edges.mapInArrow(contract_partition, "node bigint, parent bigint")


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Traverse ``(node, parent)`` edges upwards and add each node's ``root`` and ``depth``.

    Every node must have exactly one row, roots must have a null parent, and the graph must be
    acyclic.
    """
    is_root = F.isnull("parent")
    checkpointer = IterationCheckpointer("chains")
    paths = edges.withColumns(
        {
            "root": F.coalesce("parent", "node"),
            "depth": (~is_root).cast("int"),
            "arrived": is_root,
        }
    )
    while True:
        next_hops = paths.select(
            F.col("node").alias("via"),
            F.struct("root", "depth", "arrived").alias("ahead"),
        )
        unresolved = paths.where(~F.col("arrived"))
        for _ in range(_HOPS_PER_PASS):
            unresolved = (
                unresolved.withColumnRenamed("root", "via")
                .join(next_hops, "via")
                .select(
                    *edges.columns,
                    "ahead.root",
                    (F.col("depth") + F.col("ahead.depth")).alias("depth"),
                    "ahead.arrived",
                )
            )
        paths = checkpointer.finish(paths.where("arrived").unionByName(unresolved))
        if paths.where(~F.col("arrived")).isEmpty():
            return paths.drop("arrived")
