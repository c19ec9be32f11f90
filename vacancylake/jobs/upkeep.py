"""Periodic full-table maintenance jobs: retagging, purging and compaction."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame

from vacancylake.functions.ads import cleaned_text, relevance_verdict, summary
from vacancylake.jobs.integrity import IntegrityError
from vacancylake.operators.checksums import checksum
from vacancylake.operators.tagging import with_summary
from vacancylake.runtime import run_concurrently, repartition_small_scan
from vacancylake.schemas import VACANCIES, Table
from vacancylake.sources.files import Folder
from vacancylake.sources.store import Store
from vacancylake.sources.taxonomy import Taxonomy

TARGET_FILE_BYTES = 128 << 20

# Approximate number of sample rows written to estimate how many rows fit in a file.
_SIZE_SAMPLE_ROWS = 20_000


def retag_vacancies(store: Store, taxonomy: Taxonomy) -> None:
    """Recompute every ad's labels and years of experience, for example after a taxonomy change.

    Spoken languages come from the boards rather than from the text, so they are preserved.
    """
    with store.change() as txn:
        vacancies = repartition_small_scan(txn.read(VACANCIES), "id").withColumn(
            "cleaned", cleaned_text()
        )
        txn.replace(
            VACANCIES, with_summary(vacancies, taxonomy, ["id"], summary("languages"))
        )


def purge_irrelevant(store: Store) -> None:
    """Delete ads whose summary shows that they are not IT jobs. Dimension tables are unchanged."""
    with store.change() as txn:
        txn.last_id(VACANCIES)
        txn.replace(
            VACANCIES, txn.read(VACANCIES).where(relevance_verdict() == "relevant")
        )


def compact_tables(
    store: Store, *tables: Table, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact tables fragmented by many small writes. Tables that were never written are skipped.

    Each range partition is rewritten as one sorted run of files of about ``file_bytes``, or as one
    smaller file. Pending timestamp updates are merged into their rows, indexes are rebuilt, and an
    adopted table no longer depends on its original source files. Nothing is committed unless every
    table's checksum is unchanged.
    """

    def compact_table(table: Table) -> None:
        df = txn.read(table)
        if checksum(txn.replace(table, *_in_files(df, table, file_bytes))) != checksum(
            df
        ):
            raise IntegrityError(
                f"Compacting {table.name} would have changed its rows."
            )

    with store.change() as txn:
        run_concurrently(
            store.spark,
            *(partial(compact_table, table) for table in tables if txn.has(table)),
        )


def _in_files(df: DataFrame, table: Table, file_bytes: int) -> tuple[DataFrame, int]:
    """Return ``df``, repartitioned unless the table is range-partitioned, and the rows per file."""
    row_count = max(df.count(), 1)
    fraction = min(_SIZE_SAMPLE_ROWS / row_count, 1.0)
    with Folder.temporary(df.sparkSession, "row-size") as sample_dir:
        df.sample(fraction, seed=0).repartition(1).write.parquet(sample_dir.path)
        rows_per_file = math.ceil(file_bytes * row_count * fraction / sample_dir.size())
    return (
        df if table.ranges else df.repartition(-(-row_count // rows_per_file))
    ), rows_per_file
