"""Maintenance jobs for the archive of landed detail payloads. The input is never modified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake.operators.postings import group_fetches_into_runs
from vacancylake.schemas import DETAIL_PAYLOADS
from vacancylake.sources.details import decode_details
from vacancylake.sources.editions import get_current_snapshot_path, publish_snapshot

_SPLIT_SCHEMA = f"{DETAIL_PAYLOADS.ddl}, reason string, verdict string"
_COMPACT_SCHEMA = (
    f"{DETAIL_PAYLOADS.ddl}, last_fetched_at timestamp_ntz, fetches bigint, "
    "board string, fetch_date date"
)


def split_rejects(payloads: DataFrame, path: str) -> None:
    """Write deduplicated payloads and their bodies to verdict=accepted or verdict=rejected."""
    validated = decode_details(
        payloads.withColumn("raw_body", F.col("body"))
    ).withColumns(
        {
            "body": F.col("raw_body"),
            "verdict": F.when(F.isnull("reason"), "accepted").otherwise("rejected"),
        }
    )
    deduplicated = validated.select(
        *DETAIL_PAYLOADS.columns, "reason", "verdict"
    ).dropDuplicates(["seq"])
    spark = payloads.sparkSession
    write = deduplicated.write.partitionBy("verdict").parquet
    publish_snapshot(spark, path, write, spark.read.schema(_SPLIT_SCHEMA).parquet)


def read_split_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read both ``verdict`` partitions of the latest ``split_rejects`` snapshot."""
    return spark.read.schema(_SPLIT_SCHEMA).parquet(
        get_current_snapshot_path(spark, path)
    )


def compact_archive(payloads: DataFrame, path: str) -> None:
    """Write the first payload of each run of identical consecutive responses for an ad.

    The output is partitioned by board and fetch date. Each row also records the run's length in
    ``fetches`` and its end in ``last_fetched_at``. Runs are detected on SHA-256 digests to avoid
    sorting the full bodies.
    """
    response_fingerprint = F.struct(
        "http_status", F.unhex(F.sha2("body", 256)).alias("digest")
    )
    runs = group_fetches_into_runs(payloads, payloads, response_fingerprint).select(
        "first.seq",
        F.col("last.fetched_at").alias("last_fetched_at"),
        F.col("length").alias("fetches"),
    )
    compacted = (
        payloads.dropDuplicates(["seq"])
        .join(runs, "seq")
        .withColumns(
            {"board": F.url_encode("website"), "fetch_date": F.to_date("fetched_at")}
        )
        .hint("rebalance", "board", "fetch_date")
    )
    spark = payloads.sparkSession
    write = compacted.write.partitionBy("board", "fetch_date").parquet
    publish_snapshot(spark, path, write, spark.read.schema(_COMPACT_SCHEMA).parquet)


def read_compacted_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot written by ``compact_archive``."""
    return spark.read.schema(_COMPACT_SCHEMA).parquet(
        get_current_snapshot_path(spark, path)
    )
