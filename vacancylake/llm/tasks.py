"""Helpers for running this package's NumPy code in Spark tasks on batches of bounded size."""

from __future__ import annotations

import io
import pickle
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacancylake.runtime import new_scratch_path, stage
from vacancylake.sources.files import Folder, IterationCheckpointer

# The target amount of text a task processes at a time. A longer text gets a slice of its own.
SLICE_BYTES = 4 << 20

# The number of partial results combined at each node of a tree reduction.
FAN_IN = 8

Summary = TypeVar("Summary")

_LIBRARY_DIR = Path(__file__).resolve().parents[1]
_distribution_lock = threading.Lock()
_distributed_to: set[str] = set()


def distribute_library(spark: SparkSession) -> None:
    """Make the library importable on every executor, including those that start later."""
    sc = spark.sparkContext
    with _distribution_lock:
        if sc.applicationId in _distributed_to:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(_LIBRARY_DIR.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_LIBRARY_DIR.parent)), module.read_bytes()
                )
        folder = Folder(spark, new_scratch_path(spark, "code"))
        zip_name = f"{_LIBRARY_DIR.name}-modules.zip"
        folder.create(zip_name, zip_buffer.getvalue())
        sc.addPyFile(f"{folder.path}/{zip_name}")
        _distributed_to.add(sc.applicationId)


def sanitized_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def document_key() -> Column:
    """Return a key that identifies and orders documents, even when ids are null or duplicated."""
    # Match the type read back from Parquet, so joins on this key need no cast or extra shuffle.
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: bigint, hash: bigint>"
    )


def key_documents(docs: DataFrame) -> DataFrame:
    """Return ``(document, row)``: the ``document_key`` and the full row as a struct."""
    return docs.select(document_key().alias("document"), F.struct("*").alias("row"))


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return ``key_documents`` deduplicated by key. Each task shuffles only one row per key."""
    keyed_df = key_documents(docs)
    tiebreaker = F.xxhash64(F.col("row").dropFields("text").cast("string"))
    row_number = F.row_number().over(Window.partitionBy("document").orderBy(tiebreaker))
    return keyed_df.withColumn("turn", row_number).where("turn = 1").drop("turn")


def join_without_broadcast(
    df: DataFrame, summary_df: DataFrame, join_key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join with a summary that grows with the corpus and must not be broadcast.

    The summary is staged first, which lets Spark split partitions of ``df`` with a skewed key.
    """
    return df.join(stage(summary_df, "summary").hint("merge"), join_key, how)


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], Mapping[str, pa.Array]],
    fields: Mapping[str, str],
) -> DataFrame:
    """Add the columns that ``compute`` returns for each slice of texts, replacing existing ones.

    ``fields`` maps the output column names to SQL types. There is no shuffle, and only ``text`` is
    sent to Python.
    """
    distribute_library(docs.sparkSession)

    def compute_in_slices(texts):
        batches = [
            pa.record_batch(dict(compute(texts[row_slice])))
            for row_slice in iter_text_slices(texts)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in fields.items())
    computed = F.arrow_udf(compute_in_slices, schema)(sanitized_text())
    # Wrap the UDF in a generator so a downstream filter on the new columns cannot re-evaluate it.
    return docs.drop(*fields).select("*", F.inline(F.array(computed)))


def tree_reduce_partitions(
    df: DataFrame,
    summarize: Callable[[Iterable[pa.RecordBatch]], Summary],
    combine: Callable[[Summary, Summary], Summary],
) -> Summary:
    """Aggregate each partition of ``df`` into a summary of bounded size and tree-reduce the results.

    Summaries are combined in partition order, so task retries do not affect floating-point rounding.
    Each level is bucketed by parent, so a task reads its children without a shuffle.
    """
    distribute_library(df.sparkSession)
    schema = "place bigint, value binary"
    checkpointer = IterationCheckpointer("summaries")

    def summarize_partition(batches):
        serialized = pickle.dumps(summarize(batches))
        yield pa.record_batch(
            {"place": [TaskContext.get().partitionId()], "value": [serialized]}
        )

    def reduce_summaries(table):
        return reduce(
            combine, map(pickle.loads, table.sort_by("place")["value"].to_pylist())
        )

    def combine_group(key, table):
        return pa.table(
            {
                "place": [key[0].as_py()],
                "value": [pickle.dumps(reduce_summaries(table))],
            }
        )

    def checkpoint_level(summaries_df: DataFrame) -> DataFrame:
        parent = F.expr(f"place div {FAN_IN}")
        return checkpointer.finish(
            summaries_df.withColumn("parent", parent), bucket_by="parent"
        )

    level_df = checkpoint_level(df.mapInArrow(summarize_partition, schema))
    num_summaries = level_df.count()
    while num_summaries > FAN_IN:
        groups = level_df.groupBy("parent")
        level_df = checkpoint_level(groups.applyInArrow(combine_group, schema))
        num_summaries = -(-num_summaries // FAN_IN)
    return reduce_summaries(level_df.toArrow()) if num_summaries else summarize([])


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, each covering about ``SLICE_BYTES``.

    Python workers are reused across tasks, so unused Arrow memory is released after each slice.
    """
    for row_slice in slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES
    ):
        yield row_slice
        pa.default_memory_pool().release_unused()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. Larger items get their own slice."""
    bounds, start = offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``values``, split at the element offsets ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )
