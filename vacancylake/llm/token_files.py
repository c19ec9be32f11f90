"""Entropy-coded storage for token ids, sorted by ascending ``doc_id``.

An output directory contains two tables. Parquet is only used as a container: it lets Spark commit
each file exactly once on any file system, regardless of task retries.

``segments``
    One row per group of consecutive, complete documents, ordered by ``(part, first_id)``. Each row
    holds the document ids and lengths, a frequency table, and the blocks encoded with that table
    (see ``rans``). ``first_id`` is the segment's token offset within its partition.
``parts``
    One row per partition, where ``part_start`` is the token count of all preceding partitions.
    This table is written last, so its presence marks the output as complete.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vacancylake.llm import rans
from vacancylake.llm.tasks import (
    from_bytes,
    offsets,
    distribute_library,
    iter_text_slices,
    sanitized_text,
)
from vacancylake.llm.tokenizing import encode_documents, broadcast_file

# Flush a segment once it holds at least this many token ids.
SEGMENT_IDS = 2 << 20

_BLOCK_TYPE = pa.struct(
    {
        "n_ids": pa.int32(),
        "checkpoint": pa.binary(),
        "words": pa.binary(),
        "crc32": pa.int64(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "first_id": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "frequencies": pa.binary(),
        "blocks": pa.list_(_BLOCK_TYPE),
    }
)
_PARTITION_SCHEMA = "part int, part_start bigint"

# Each row is megabytes of compressed data, so skip recompression and buffer only a few rows at a time.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    segment_ids: int = SEGMENT_IDS,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new directory at ``path``.

    All rows are written, including duplicates. Null texts are treated as empty, null ``doc_id``
    values sort first, and ties on ``doc_id`` are broken by a hash of the text. Empty input produces
    a readable, empty dataset. Other columns are ignored. The texts are shuffled once; the token ids
    are never shuffled.
    """
    spark = docs.sparkSession
    distribute_library(spark)
    tokenizer_bc = broadcast_file(spark, tokenizer_file)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_written, n_buffered = [], 0, 0
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                ids, doc_offsets = encode_documents(
                    tokenizer_bc.value, batch["text"][row_slice], end_id
                )
                buffer.append(
                    (batch["doc_id"][row_slice].to_pylist(), np.diff(doc_offsets), ids)
                )
                n_buffered += len(ids)
                if n_buffered >= segment_ids:
                    yield _encode_segment(n_written, *zip(*buffer))
                    buffer = []
                    n_written = n_written + n_buffered
                    n_buffered = 0
        if buffer:
            yield _encode_segment(n_written, *zip(*buffer))

    sort_keys = ["doc_id", "tie"]
    segments = (
        docs.select(
            F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", sanitized_text().alias("text"))
        .mapInArrow(encode_partition, from_arrow_schema(_SEGMENT_SCHEMA))
        .withColumn("part", F.spark_partition_id())
    )
    segments.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/segments")

    # Safe to collect: there is only one row per shuffle partition.
    sizes = sorted(_read_segments(spark, path).groupBy("part").sum("n_ids").collect())
    starts = offsets([size for _, size in sizes]).tolist()
    parts = spark.createDataFrame(
        [(row.part, start) for row, start in zip(sizes, starts)], _PARTITION_SCHEMA
    )
    parts.coalesce(1).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files into ``(doc_id, start, n_tokens, ids)``, verifying each block's checksum.

    ``start`` is the document's global token offset. No shuffle is required.
    """
    distribute_library(spark)
    parts = spark.read.schema(_PARTITION_SCHEMA).parquet(f"{path}/parts")
    segments = _read_segments(spark, path).join(F.broadcast(parts), "part")
    with_offsets = segments.withColumn(
        "first_id", F.col("part_start") + F.col("first_id")
    )
    return with_offsets.mapInArrow(
        _decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    schema = from_arrow_schema(_SEGMENT_SCHEMA).add("part", "integer")
    return spark.read.schema(schema).parquet(f"{path}/segments")


def _encode_segment(
    first_id: int,
    doc_id_chunks: Iterable[list[int | None]],
    length_chunks: Iterable[np.ndarray],
    token_chunks: Iterable[np.ndarray],
) -> pa.RecordBatch:
    ids = np.concatenate(token_chunks)
    freq_table = rans.FrequencyTable.of(ids)
    row = {
        "first_id": first_id,
        "n_ids": len(ids),
        "doc_ids": [doc_id for chunk in doc_id_chunks for doc_id in chunk],
        "lengths": np.concatenate(length_chunks),
        "frequencies": freq_table.to_bytes(),
        "blocks": [block._asdict() for block in rans.encode(ids, freq_table)],
    }
    return pa.RecordBatch.from_pylist([row], _SEGMENT_SCHEMA)


def _decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx in range(batch.num_rows):
            (segment,) = batch.slice(row_idx, 1).to_pylist()
            freq_table = rans.FrequencyTable.from_bytes(segment["frequencies"])
            ids = rans.decode(
                [rans.EncodedBlock(**block) for block in segment["blocks"]], freq_table
            )
            doc_offsets = offsets(segment["lengths"])
            if doc_offsets[-1] != len(ids):
                raise ValueError(
                    "A segment's document lengths do not match its blocks."
                )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                    "start": segment["first_id"] + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": from_bytes(ids, doc_offsets),
                }
            )
