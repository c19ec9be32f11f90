"""Incremental indexes over the landing folders, so that a run's cost scales with the new files.

Files are identified by path, size and modification time. They may arrive in any order, and later
files may contain duplicate rows. The list of processed files is committed atomically with the
results, so a run that fails midway never loses a file.
"""

from __future__ import annotations

import copy
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake.operators.sieves import bloom_filter_rows
from vacancylake.runtime import run_concurrently
from vacancylake.schemas import Table, hash_range_key
from vacancylake.sources.store import Transaction, Store, Version
from vacancylake.sources.tables import Landing

# Spark evaluates filters on this expression during file listing, so pruned files are never opened.
_FILE_KEY_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def list_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file`` key of each file currently in a landing folder, without opening any.

    List the files before reading the rows, so a file that arrives in between is at worst read twice.
    """
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .selectExpr(f"{_FILE_KEY_EXPR} AS file")
    )


def filter_by_files(scan: DataFrame, file_keys: Iterable[int] | None) -> DataFrame:
    """Filter a landing scan to the given files (all files if None) and add the ``file`` key."""
    if file_keys is not None:
        scan = scan.where(
            f"{_FILE_KEY_EXPR} IN ({', '.join(f'{file}L' for file in file_keys) or 'NULL'})"
        )
    return scan.selectExpr("*", f"{_FILE_KEY_EXPR} AS file")


def collect_file_keys(df: DataFrame) -> list[int]:
    """Collect the distinct ``file`` keys. The result is no larger than Spark's own file listing."""
    return [row.file for row in df.select("file").dropna().distinct().collect()]


def lookup_landed_rows(scan: DataFrame, keys: DataFrame) -> DataFrame:
    """Look up landed rows by ``(file, seq)``, opening only those files. May return false positives."""
    return bloom_filter_rows(
        filter_by_files(scan, collect_file_keys(keys)), keys, ["seq"]
    )


@dataclass(frozen=True)
class LatestRowIndex:
    """A store table that holds the latest row per key of a landed log in its ``newest`` column.

    ``fields`` are the columns stored from that row. In order, they also form the sort key that
    determines which row is the latest.
    """

    name: str
    key: list[str]
    fields: dict[str, str]

    @cached_property
    def table(self) -> Table:
        struct_fields = ", ".join(
            f"{name}: {data_type}" for name, data_type in self.fields.items()
        )
        columns = {
            **dict.fromkeys(self.key, "string"),
            "newest": f"struct<{struct_fields}>",
        }
        return Table(self.name, columns, ranges=hash_range_key(*self.key))

    @cached_property
    def files(self) -> Table:
        """The table that tracks which landed files have been indexed."""
        return Table(f"{self.name}_files", {"file": "bigint"})


LATEST_FETCHES = LatestRowIndex(
    "newest_fetches",
    ["website", "web_id"],
    {
        "fetched_at": "timestamp_ntz",
        "seq": "bigint",
        "http_status": "int",
        "file": "bigint",
    },
)
LATEST_OCR_RESULTS = LatestRowIndex(
    "newest_readings", ["file_id"], {"seq": "bigint", "ocr_text": "string"}
)
TABLES = tuple(
    t
    for index in (LATEST_FETCHES, LATEST_OCR_RESULTS)
    for t in (index.table, index.files)
)


class LandedLog:
    """A view of a landing folder at a store version: a latest-row index plus the unindexed files.

    If an indexed file has been deleted or modified, for example by compacting the archive, the
    index is invalidated and all files are treated as new.
    """

    def __init__(
        self,
        version: Version,
        digest: LatestRowIndex,
        files: DataFrame,
        scan: DataFrame,
    ) -> None:
        self._version = version
        self._digest = digest
        self._files = files
        self.scan = scan
        self._new_files: list[int] | None = None
        if version.has(digest.files):
            indexed_files = version.read(digest.files).selectExpr(
                "file", "-1 AS change"
            )
            deltas = (
                files.selectExpr("file", "1 AS change")
                .union(indexed_files)
                .groupBy("file")
            )
            changed_files = (
                deltas.agg(F.sum("change").alias("change"))
                .where("change != 0")
                .collect()
            )
            if all(row.change > 0 for row in changed_files):
                self._new_files = [row.file for row in changed_files]

    def newest(self, keys: DataFrame) -> DataFrame:
        """Return the latest row for each of ``keys``, possibly with Bloom filter false positives.

        Reads the new files and the index partitions for those keys, and shuffles only matching rows.
        With no new files, the index already has one row per key, so no shuffle is needed.
        """
        key, table = self._digest.key, self._digest.table
        if self._new_files == []:
            return bloom_filter_rows(
                self._version.read(table, near=keys), keys, key
            ).select(*key, "newest.*")
        candidates = self._new_rows()
        if self._new_files is not None:
            candidates = candidates.union(self._version.read(table, near=keys))
        return self._per_key(bloom_filter_rows(candidates, keys, key)).select(
            *key, "newest.*"
        )

    def catch_up(self, txn: Transaction) -> LandedLog:
        """Merge the new files into the index and return the log as seen by the transaction."""
        if self._new_files == []:
            return self
        if self._new_files is None:
            txn.clear(self._digest.table)
        updates = self._per_key(self._new_rows())
        run_concurrently(
            txn.spark,
            lambda: txn.fold(self._digest.table, updates, {"newest": F.max}),
            lambda: txn.replace(self._digest.files, self._files),
        )
        updated_log = copy.copy(self)
        updated_log._version, updated_log._new_files = txn, []
        return updated_log

    def _new_rows(self) -> DataFrame:
        row_struct = F.struct(*self._digest.fields).alias("newest")
        return filter_by_files(self.scan, self._new_files).select(
            *self._digest.key, row_struct
        )

    def _per_key(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._digest.key).agg(F.max("newest").alias("newest"))


def open_fetch_log(version: Version, landing: Landing) -> LandedLog:
    """Open the log of landed detail payloads, keyed by ad."""
    files = list_landed_files(version.spark, landing.details)
    return LandedLog(
        version, LATEST_FETCHES, files, landing.read_details(version.spark)
    )


def open_ocr_log(version: Version, landing: Landing) -> LandedLog:
    """Open the log of landed OCR results, keyed by image."""
    files = list_landed_files(version.spark, landing.attachments)
    return LandedLog(
        version, LATEST_OCR_RESULTS, files, landing.read_attachments(version.spark)
    )


def update_landing_indexes(store: Store, landing: Landing) -> None:
    """Merge newly landed payloads and OCR results into ``newest_fetches`` and ``newest_readings``.

    Cycles and refreshes do this automatically. Schedule it if ads are loaded only by small workers.
    """
    with store.change() as txn:
        run_concurrently(
            store.spark,
            lambda: open_fetch_log(txn.base, landing).catch_up(txn),
            lambda: open_ocr_log(txn.base, landing).catch_up(txn),
        )
