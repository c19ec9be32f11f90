"""Tests for tree reduction of per-partition results."""

import random

from tests.measuring import measured
from vacancylake.llm.tasks import tree_reduce_partitions
from vacancylake.sources.files import IterationCheckpointer


def test_tree_reduce_combines_in_order_without_shuffling_values(spark):
    def summarize(batches):
        ids = [row_id for batch in batches for row_id in batch["id"].to_pylist()]
        return str(ids), random.Random(str(ids)).randbytes(50_000)

    def combine(left, right):
        return f"{left[0]}({right[0]})", right[1]

    tables_before = spark.catalog.listTables()
    df = spark.range(0, 11, 1, 11).where("id != 2").selectExpr("nullif(id, 4) AS id")
    with measured(spark) as metrics:
        tree, _ = tree_reduce_partitions(df, summarize, combine)
    assert tree == "[0]([1])([])([3])([None])([5])([6])([7])([8]([9])([10]))"
    assert metrics.bytes_shuffled < 50_000
    assert spark.catalog.listTables() == tables_before


def test_bucketed_staging_allocates_no_sort_memory(spark):
    df = spark.range(0, 8, 1, 8)
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    with measured(spark) as metrics:
        staged = IterationCheckpointer("loop").stage(df, bucket_by="id")
    assert metrics.peak_memory == 0 and spark.conf.get(conf_key) == "0"
    assert sorted(staged.collect()) == df.collect()


def test_empty_input_returns_empty_summary(spark):
    assert (
        tree_reduce_partitions(
            spark.range(0), lambda batches: sum(map(len, batches)), max
        )
        == 0
    )
