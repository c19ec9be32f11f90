"""A versioned store of partitioned Parquet tables with atomic multi-table commits.

A job writes new directories alongside the existing ones, then commits a small JSON manifest,
``versions/<number>.json``, that lists the segments of every table. Readers see the previous
version until the commit, so a failed job needs no recovery. A store supports one writer at a time.

Small updates stay cheap regardless of the size of the store:

- Tables are range-partitioned on a key (see ``ranges``). An update rewrites only the affected
  partitions, and a partition that exceeds the store's ``range_bytes`` is split.
- A table partitioned by id may have an ``index`` from its natural key to the id. New ids only go
  to a board's last partition, so that partition is scanned directly and is indexed when it splits.
- A wide table may store updates to ``last_checked`` in a narrow side table, ``stamps``.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence, Set
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake.runtime import run_concurrently
from vacancylake.schemas import CORE_TABLES, Table
from vacancylake.sources.files import Folder
from vacancylake.sources.ranges import RangePartitioner, get_partition_columns
from vacancylake.sources.tables import read_files, table_path

TARGET_RANGE_BYTES = 128 << 20

# A partition with files from more than this many writes is compacted into one directory.
WRITES_PER_RANGE = 16

# The version manifest marks a write as committed, so _SUCCESS markers are not needed.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class TableSegment(NamedTuple):
    """A directory that contains part of a table's data.

    Attributes:
        partitions: The partitions that are still active, such as 'web_source=3/range=52000', or
            None if the whole directory is active.
        is_adopted: Whether it was written externally, with an arbitrary layout.
        is_counted: Whether its ids are already reflected in the version's ``last_ids``.
        is_ranged: Whether it is range-partitioned.
    """

    path: str
    partitions: list[str] | None = None
    is_adopted: bool = False
    is_counted: bool = False
    is_ranged: bool = False

    @property
    def paths(self) -> list[str]:
        return [f"{self.path}/{name}" for name in self.partitions or ()] or [self.path]


class Version:
    """A snapshot of the store's tables as committed by one job.

    Attributes:
        parts: The segments of each table.
        last_ids: The id high-water mark of each table, excluding segments not yet counted.
        batches: The last micro-batch applied by each stream.
    """

    def __init__(self, spark: SparkSession, number: int, manifest: dict) -> None:
        self.spark = spark
        self.number = number
        self.parts: dict[str, list[TableSegment]] = {
            name: [TableSegment(**segment) for segment in segments]
            for name, segments in manifest["parts"].items()
        }
        self.last_ids: dict[str, int] = dict(manifest.get("last_ids", {}))
        self.batches: dict[str, int] = dict(manifest.get("batches", {}))

    @property
    def manifest(self) -> dict:
        segments_by_table = {
            name: [segment._asdict() for segment in segments]
            for name, segments in self.parts.items()
        }
        return {
            "parts": segments_by_table,
            "last_ids": self.last_ids,
            "batches": self.batches,
        }

    def has(self, table: Table) -> bool:
        """Return whether ``table`` has any segments."""
        return bool(self._parts(table))

    def ranges(self, table: Table) -> RangePartitioner:
        """Return a partitioner for the current range partitions of ``table``."""
        ranged_segments = (
            segment for segment in self._parts(table) if segment.is_ranged
        )
        return RangePartitioner(
            table, (name for segment in ranged_segments for name in segment.partitions)
        )

    def read(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Read ``table``, returning an empty DataFrame if it was never written.

        With ``near``, partitions that contain none of its keys may be pruned. The keys are the
        table's range columns or, failing that, those of its index.
        """
        segments = self._parts(table) if near is None else self._parts_near(table, near)
        df = self._read(table, segments)
        if not (table.stamps and self.has(table.stamps)):
            return df
        stamps_df = self.read(table.stamps, None if near is None else df)
        # Ids are already unique. Grouping proves it to Spark, which can then eliminate the join
        # when the timestamp is unused.
        stamps_df = stamps_df.groupBy("id").agg(F.max("last_checked").alias("stamp"))
        last_checked = F.coalesce("stamp", "last_checked")
        return df.join(stamps_df, "id", "left").withColumn(
            "last_checked", last_checked
        )[table.columns]

    def rows_for(self, table: Table, batch_df: DataFrame, key: list[str]) -> DataFrame:
        """Return the rows of ``table`` that match ``batch_df`` on ``key``, with partition pruning.

        An outer or anti join from a small batch would shuffle all rows of the scanned partitions,
        because the batch is on the side that cannot be broadcast. This semi join can broadcast it.
        """
        keys_df = batch_df.select(*key)
        return self.read(table, keys_df).join(keys_df, key, "left_semi")

    def last_id(self, table: Table) -> int:
        """Return the highest id that ``table`` has ever contained, so that ids are never reused.

        Each segment is scanned only once, and must be scanned before rows are deleted from it.
        """
        segments = self._parts(table)
        max_id = self.last_ids.get(table.name, 0)
        if uncounted_segments := [
            segment for segment in segments if not segment.is_counted
        ]:
            max_row = (
                self._read(table, uncounted_segments)
                .select("id")
                .dropna()
                .orderBy(F.desc("id"))
                .first()
            )
            self.last_ids[table.name] = max_id = max(
                max_id, max_row.id if max_row else 0
            )
            self.parts[table.name] = [
                segment._replace(is_counted=True) for segment in segments
            ]
        return max_id

    def _parts(self, table: Table) -> list[TableSegment]:
        return self.parts.get(table.name, [])

    def _parts_near(self, table: Table, keys_df: DataFrame) -> list[TableSegment]:
        ranges = self.ranges(table)
        partitions = ranges.folders
        if ranges.is_cut and table.ranges.is_in(keys_df.columns):
            partitions = ranges.holding(keys_df)
        elif (
            ranges.is_cut and table.index and table.index.ranges.is_in(keys_df.columns)
        ):
            join_keys = [
                name for name in table.index.columns if name in keys_df.columns
            ]
            partitions = ranges.last | ranges.holding(
                self.rows_for(table.index, keys_df, join_keys)
            )
        return _split_segments_by_range(self._parts(table), partitions)[0]

    def _read(self, table: Table, parts: Sequence[TableSegment]) -> DataFrame:
        """Read and union the given segments.

        Different layouts cannot share a scan. The store's range-partitioned segments share one,
        and its unpartitioned segments share another.
        """
        ranged_segments = []
        unpartitioned_paths = []
        scans = []
        for segment in parts:
            if segment.is_ranged:
                ranged_segments.append(segment)
            elif segment.is_adopted:
                scans.append(read_files(self.spark, table, segment.path))
            elif segment.partitions:
                scans.append(
                    read_files(self.spark, table, *segment.paths, base=segment.path)
                )
            else:
                unpartitioned_paths.append(segment.path)
        if ranged_segments:
            paths = (path for segment in ranged_segments for path in segment.paths)
            base_path = ranged_segments[0].path.rpartition("/")[0]
            scans.append(read_files(self.spark, table, *paths, base=base_path))
        if unpartitioned_paths or not scans:
            scans.append(read_files(self.spark, table, *unpartitioned_paths))
        return reduce(DataFrame.union, scans)


class Transaction(Version):
    """The uncommitted next version of a store.

    Reads see the transaction's earlier writes, and ``base`` is the version it started from.
    Different tables may be written from different threads.
    """

    def __init__(self, base: Version, store: Store, scratch_path: str) -> None:
        super().__init__(base.spark, base.number + 1, base.manifest)
        self.base = base
        self._store = store
        self._scratch = scratch_path

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for reuse across writes. The result is valid until the transaction ends."""
        path = f"{self._scratch}/{uuid.uuid4().hex}"
        df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to ``table`` and return the written rows."""
        return self._write(table, df, self._parts(table), self.ranges(table))

    def replace(self, table: Table, df: DataFrame, rows_per_file: int = 0) -> DataFrame:
        """Overwrite ``table`` with ``df`` and return the written rows.

        With ``rows_per_file``, each partition is written as the fewest files within that limit.
        """
        if table.stamps:
            self.clear(table.stamps)
        return self._lay_out(table, df, rows_per_file)

    def clear(self, table: Table) -> None:
        """Truncate ``table`` in this version."""
        self.parts[table.name] = []

    def revise(
        self,
        table: Table,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite only the partitions of ``table`` that contain any key in ``keys_df``.

        ``transform`` receives all rows of those partitions, without ``stamps`` applied, and returns
        their replacement. Any ids it adds must be newly allocated. Keys that do not determine a
        partition on their own, such as ids without a board, are looked up first. A table that is
        not range-partitioned, such as an adopted one, is rewritten in full.
        """
        segments = self._parts(table)
        ranges = self.ranges(table)
        if not all(segment.is_ranged for segment in segments):
            self._lay_out(table, transform(self._read(table, segments)))
            return
        if segments and not set(table.address) <= set(keys_df.columns):
            keys_df = self._read(table, self._parts_near(table, keys_df)).join(
                keys_df, keys_df.columns, "semi"
            )
        affected_segments, retained_segments = _split_segments_by_range(
            segments, ranges.holding(keys_df) if segments else set()
        )
        self._write(
            table,
            transform(self._read(table, affected_segments)),
            retained_segments,
            ranges,
            is_indexed=True,
        )

    def exchange(
        self, table: Table, keys_df: DataFrame, new_df: DataFrame | None
    ) -> None:
        """Delete the rows that match ``keys_df`` on all its columns and insert ``new_df``, in one write."""

        def delete_and_insert(existing_df: DataFrame) -> DataFrame:
            remaining_df = existing_df.join(keys_df, keys_df.columns, "left_anti")
            return (
                remaining_df
                if new_df is None
                else remaining_df.unionByName(new_df[table.columns])
            )

        write_tasks = [lambda: self.revise(table, keys_df, delete_and_insert)]
        if table.stamps and self.has(table.stamps):
            write_tasks.append(lambda: self.exchange(table.stamps, keys_df, None))
        run_concurrently(self.spark, *write_tasks)

    def delete(self, table: Table, keys_df: DataFrame) -> None:
        """Delete the rows that match ``keys_df`` on all its columns."""
        if "id" in table.fields:
            self.last_id(table)
        self.exchange(table, keys_df, None)

    def fold(
        self,
        table: Table,
        df: DataFrame,
        agg_funcs: Mapping[str, Callable[[str], Column]],
    ) -> None:
        """Merge partial aggregates, one row per key, into a table of running aggregates.

        ``agg_funcs`` maps each value column to its aggregate function. All other columns form the
        grouping key.
        """
        if not self.has(table):
            self.append(table, df)
            return
        key_columns = [name for name in table.columns if name not in agg_funcs]
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        new_df = self.stage(df.select(*table.columns))
        self.revise(
            table,
            new_df.select(*key_columns),
            lambda existing_df: existing_df.union(new_df)
            .groupBy(*key_columns)
            .agg(*agg_exprs),
        )

    def _lay_out(
        self, table: Table, df: DataFrame, rows_per_file: int = 0
    ) -> DataFrame:
        """Rewrite the whole table, recomputing range boundaries from its existing rows."""
        existing_segments = self._parts(table)
        ranges = RangePartitioner(table)
        if (
            table.ranges
            and (total_bytes := sum(self._sizes(existing_segments).values()))
            > self._store.range_bytes
        ):
            ranges = self._cut(
                ranges, self._read(table, existing_segments), total_bytes
            )
        if table.index:
            self.clear(table.index)
        return self._write(table, df, [], ranges, rows_per_file=rows_per_file)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        retained_segments: list[TableSegment],
        ranges: RangePartitioner,
        *,
        is_indexed: bool = False,
        rows_per_file: int = 0,
    ) -> DataFrame:
        # Use a partition-style directory name so that all writes can be read in one scan.
        path = f"{self._store.folder}/{table.name}/write={self.number:08d}-{uuid.uuid4().hex[:12]}"
        cast_exprs = (
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in table.fields.items()
        )
        df = df.selectExpr(*cast_exprs)
        partition_columns = get_partition_columns(table)
        if partition_columns:
            df = ranges.placed(df)
            if rows_per_file:
                df = df.repartition(*partition_columns)
            elif ranges.is_cut:
                # Without rebalancing, every task could write a small file to every partition.
                df = df.hint("rebalance", *partition_columns)
        if table.sort_by:
            df = df.sortWithinPartitions(*partition_columns, *table.sort_by)
        writer = df.write.options(
            maxRecordsPerFile=rows_per_file, **_NO_SUCCESS_MARKER_OPTIONS
        )
        writer.partitionBy(*partition_columns).parquet(path)

        if not partition_columns:
            self.parts[table.name] = [*retained_segments, TableSegment(path)]
            return self._read(table, [TableSegment(path)])
        partitions = Folder(self.spark, path).matches(
            "/".join(f"{name}=*" for name in partition_columns)
        )
        new_segments = (
            [TableSegment(path, partitions, is_ranged=True)] if partitions else []
        )
        self.parts[table.name] = [*retained_segments, *new_segments]
        if table.index and not is_indexed:
            if segments_to_index := _split_segments_by_range(
                new_segments, self.ranges(table).last
            )[1]:
                self.append(table.index, self._read(table, segments_to_index))
        self._keep_small(table, set(partitions))
        return self._read(table, new_segments)

    def _keep_small(self, table: Table, names: Set[str]) -> None:
        """Split the oversized partitions among ``names`` and compact the fragmented ones."""
        segments = self._parts(table)
        old_ranges = self.ranges(table)
        ranged_segments = [segment for segment in segments if segment.is_ranged]
        candidate_segments = _split_segments_by_range(ranged_segments, names)[0]
        sizes = self._sizes(candidate_segments)
        write_counts = Counter(
            name for segment in candidate_segments for name in segment.partitions
        )
        oversized_partitions = {
            name for name, size in sizes.items() if size > self._store.range_bytes
        }
        partitions_to_rewrite = {
            name for name, count in write_counts.items() if count > WRITES_PER_RANGE
        }
        new_ranges = old_ranges
        if oversized_partitions:
            oversized_df = self._read(
                table,
                _split_segments_by_range(candidate_segments, oversized_partitions)[0],
            )
            new_ranges = self._cut(
                old_ranges,
                oversized_df,
                sum(sizes[name] for name in oversized_partitions),
            )
        # A partition whose rows all have the same key cannot be split.
        if new_ranges.folders != old_ranges.folders:
            partitions_to_rewrite |= oversized_partitions
        if partitions_to_rewrite:
            affected_segments, retained_segments = _split_segments_by_range(
                ranged_segments, partitions_to_rewrite
            )
            retained_segments += [
                segment for segment in segments if not segment.is_ranged
            ]
            is_indexed = partitions_to_rewrite.isdisjoint(old_ranges.last)
            self._write(
                table,
                self._read(table, affected_segments),
                retained_segments,
                new_ranges,
                is_indexed=is_indexed,
            )

    def _cut(
        self, ranges: RangePartitioner, df: DataFrame, size: int
    ) -> RangePartitioner:
        """Split ranges to about half of ``range_bytes``, leaving room to grow before the next split."""
        return ranges.cut(df, 2 * size / self._store.range_bytes)

    def _sizes(self, parts: Sequence[TableSegment]) -> Counter[str]:
        """Return the size in bytes of each partition, summed over the given segments."""
        sizes = Counter()
        for segment in parts:
            folder = Folder(self.spark, segment.path)
            sizes.update(
                {name: folder.size(name) for name in segment.partitions or ["."]}
            )
        return sizes


class Store:
    """A directory of versioned tables. A directory with no versions is an empty store.

    ``range_bytes`` limits how much data a single-row update rewrites. It may differ between jobs.
    """

    def __init__(
        self, spark: SparkSession, folder: str, range_bytes: int = TARGET_RANGE_BYTES
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder).path
        self.range_bytes = range_bytes
        self._versions = Folder(spark, f"{self.folder}/versions")

    @classmethod
    def adopt(
        cls,
        spark: SparkSession,
        folder: str,
        tables_folder: str,
        range_bytes: int = TARGET_RANGE_BYTES,
    ) -> Store:
        """Create a store from the six existing core tables, which are read in place and never modified.

        Each table may be a single file, a directory of files or a partitioned directory.
        """
        store = cls(spark, folder, range_bytes)
        source_path = Folder(spark, tables_folder).path
        segments_by_table = {
            table.name: [{"path": table_path(source_path, table), "is_adopted": True}]
            for table in CORE_TABLES
        }
        store._publish(Version(spark, 1, {"parts": segments_by_table}))
        return store

    def version(self, number: int) -> Version:
        """Return a committed version, which later commits never change. Version 0 is empty."""
        if not number:
            return Version(self.spark, 0, {"parts": {}})
        return Version(
            self.spark,
            number,
            json.loads(self._versions.read_text(_version_file_name(number))),
        )

    def current(self) -> Version:
        """Return the latest committed version."""
        latest_file = self._versions.last_name("[0-9]*.json")
        return self.version(
            int(latest_file.removesuffix(".json")) if latest_file else 0
        )

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` at the latest version."""
        return self.current().read(table)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Yield a transaction for the next version and commit it if the block succeeds."""
        with Folder.temporary(self.spark, "draft") as scratch_folder:
            txn = Transaction(self.current(), self, scratch_folder.path)
            yield txn
            self._publish(txn)

    def _publish(self, version: Version) -> None:
        self._versions.create_text(
            _version_file_name(version.number), json.dumps(version.manifest)
        )


def _split_segments_by_range(
    parts: Sequence[TableSegment], names: Set[str]
) -> tuple[list[TableSegment], list[TableSegment]]:
    """Split segments into those that may contain rows of the named partitions, and the rest."""
    matched = [segment for segment in parts if not segment.is_ranged]
    unmatched = []
    for segment in parts:
        for target, should_match in ((matched, True), (unmatched, False)):
            partitions = [
                name
                for name in segment.partitions or ()
                if (name in names) == should_match
            ]
            if segment.is_ranged and partitions:
                target.append(segment._replace(partitions=partitions))
    return matched, unmatched


def _version_file_name(number: int) -> str:
    return f"{number:08d}.json"
