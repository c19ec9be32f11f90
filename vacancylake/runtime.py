"""Spark session setup, shared scratch space and execution helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
    # A single streaming micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation, each stream gets its own class loader and recompiles those classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on them."""
    builder = SparkSession.builder.appName("vacancylake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="vacancylake-")
        sc.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as Parquet in shared scratch space and read it back.

    Use this for results that are reused. It truncates lineage, survives executor loss, and gives
    the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_skewed_aggregate(
    df: DataFrame,
    aggregate_df: DataFrame,
    join_key: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, which may be skewed on ``join_key``, with an aggregate computed on that key.

    AQE splits a skewed partition only when both join sides come directly from a shuffle, which is
    not the case after an aggregate or window on the same key. Staging the aggregate forces that
    shuffle, or allows a broadcast join if it is small.
    """
    return df.join(stage(aggregate_df, "summary"), join_key, how)


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not recompute an expensive ``expr``.

    Catalyst pushes a filter below a projection by inlining the projected expression, but never
    below the generator that produces the filtered column.
    """
    return F.explode(F.array(expr))


def repartition_small_scan(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a scan across all cores if it has at most half as many partitions as cores.

    Larger scans are returned unchanged to avoid a large shuffle before heavy text and JSON work.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, partition_key)
        if 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
