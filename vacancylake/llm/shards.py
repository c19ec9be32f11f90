"""Partition the labelled texts of a corpus into shards that each fit in one task's memory."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.llm.tasks import sanitized_text
from vacancylake.operators.sieves import bloom_filter_rows
from vacancylake.runtime import new_scratch_path, stage

FOLDS = 3

# A class with fewer texts per shard than this is replicated across shards.
_MIN_CLASS_ROWS = 32


@dataclass(frozen=True)
class ShardedDataset:
    """Labelled texts stored as one file per shard.

    Attributes:
        rows: ``(shard, is_lent, fold, label, hash, text)``, where ``is_lent`` marks replicas.
        count: The number of shards.
        sizes: The number of distinct texts by fold and label.
        documents: The number of documents by label, including duplicates.
    """

    rows: DataFrame
    count: int
    sizes: np.ndarray
    documents: np.ndarray

    @property
    def distinct_rows(self) -> DataFrame:
        return self.rows.where("NOT is_lent")


@dataclass(frozen=True)
class Shard:
    number: int
    texts: list[str]
    folds: np.ndarray
    labels: np.ndarray


def build_labelled_shards(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    shard_rows: int,
    shard_bytes: int,
) -> ShardedDataset:
    """Partition labelled texts into shards averaging at most ``shard_rows`` and ``shard_bytes``.

    ``labels`` must contain ``doc_id`` and the column named by ``label_col``; values other than 0
    and 1 are ignored. Null text is treated as empty, and texts are deduplicated. Shards are
    assigned by hash, so they do not depend on how ``docs`` is partitioned. Folds are assigned by
    text suffix, which keeps most near-duplicates in the same fold.
    """
    doc_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    texts = docs.select("doc_id", F.coalesce(sanitized_text(), F.lit("")).alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    fold = (F.crc32(F.right("text", F.lit(24))) % FOLDS).alias("fold")
    canonical_docs = stage(
        texts.select("doc_id", "hash", fold, F.octet_length("text").alias("size"))
        .join(doc_labels.where("label IN (0, 1)").distinct(), "doc_id")
        .distinct()
        .groupBy("hash", "fold", "size", "label")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")),
        "labels",
    )
    totals = np.zeros((3, FOLDS, 2), np.int64)
    class_stats = canonical_docs.groupBy("fold", "label").agg(
        F.count("*"), F.sum("size"), F.sum("copies")
    )
    for fold_id, label, *metrics in class_stats.collect():
        totals[:, fold_id, label] = metrics
    row_counts, byte_counts, doc_counts = totals.sum(axis=1)
    num_shards = max(
        math.ceil(row_counts.sum() / shard_rows),
        math.ceil(byte_counts.sum() / shard_bytes),
        1,
    )

    min_shards = np.ceil(np.maximum(row_counts / shard_rows, byte_counts / shard_bytes))
    primary_counts = (
        np.maximum(row_counts // _MIN_CLASS_ROWS, min_shards)
        .clip(1, num_shards)
        .astype(int)
        .tolist()
    )
    canonical_docs = canonical_docs.withColumn(
        "homes", F.lit(primary_counts)[F.col("label")]
    )
    # Join texts to labels after partitioning both by shard, so the texts are shuffled only once.
    join_keys = ["shard", "hash", "homes", "doc_id"]
    is_replica = F.col("shard") >= F.col("homes")
    sharded_df = (
        _replicate_to_shards(
            _select_candidate_texts(texts, canonical_docs, primary_counts), num_shards
        )
        .dropDuplicates(join_keys)
        .join(_replicate_to_shards(canonical_docs, num_shards), join_keys)
        .select("shard", is_replica.alias("is_lent"), "fold", "label", "hash", "text")
    )
    spark = docs.sparkSession
    path = new_scratch_path(docs.sparkSession, "shards")
    sharded_df.write.parquet(path, compression="zstd")
    return ShardedDataset(
        spark.read.schema(sharded_df.schema).parquet(path),
        num_shards,
        totals[0],
        doc_counts,
    )


def _select_candidate_texts(
    texts: DataFrame, canonical_docs: DataFrame, primary_counts: list[int]
) -> DataFrame:
    """Filter ``texts`` to those in ``canonical_docs``, plus a few Bloom filter false positives.

    Adds ``homes``, the number of primary shards for the text's class, from ``primary_counts``.
    A replicated class gets its own Bloom filter. With a shared one it would inherit the other
    class's false positive rate, and each false positive would be copied to many shards.
    """
    distinct_counts = sorted(set(primary_counts))
    texts = texts.withColumn("homes", F.explode(F.lit(distinct_counts)))
    for primary_count in distinct_counts:
        # The other class has a null key on both sides, so its rows pass this filter.
        filter_key = {
            "own_id": F.when(F.col("homes") == primary_count, F.col("doc_id"))
        }
        texts = bloom_filter_rows(
            texts.withColumns(filter_key),
            canonical_docs.withColumns(filter_key),
            ["own_id"],
        )
    return texts.drop("own_id")


def _replicate_to_shards(df: DataFrame, num_shards: int) -> DataFrame:
    """Hash each row to one of the first ``homes`` shards and replicate it every ``homes`` shards."""
    shard_ids = F.sequence(
        F.pmod("hash", "homes").cast("int"), F.lit(num_shards - 1), "homes"
    )
    return df.withColumn("shard", F.explode(shard_ids)).repartitionById(
        num_shards, "shard"
    )


def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[Shard]:
    """Yield the shards in a task's batches one at a time, with texts in a deterministic order."""
    shard_batches = (
        batch.filter(pc.equal(batch["shard"], shard_id))
        for batch in batches
        for shard_id in batch["shard"].unique()
    )
    for shard_id, group in groupby(
        shard_batches, lambda batch: batch["shard"][0].as_py()
    ):
        table = pa.Table.from_batches(group).sort_by(
            [("hash", "ascending"), ("label", "ascending")]
        )
        texts = table["text"].to_pylist()
        folds, labels = (
            table[name].to_numpy().astype(np.int64) for name in ("fold", "label")
        )
        del table
        pa.default_memory_pool().release_unused()
        yield Shard(shard_id, texts, folds, labels)
