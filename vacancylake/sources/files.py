"""File system helpers for publishing and checkpointing on any file system Spark can write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from vacancylake.runtime import new_scratch_path


class Folder:
    """A directory on a Hadoop-compatible file system, identified by its full URI. May not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(self._root).toString()

    def is_file(self) -> bool:
        """Return whether the path points to a single file."""
        return (
            self._system.exists(self._root)
            and self._system.getFileStatus(self._root).isFile()
        )

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self._system.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._root)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last name, in sort order, that matches a glob, without fetching the others."""
        matches = self._system.globStatus(self._hadoop_path(self._root, pattern))
        return matches[-1].getPath().getName() if matches else None

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob such as 'year=*/month=*'."""
        statuses = self._system.globStatus(self._hadoop_path(self._root, pattern)) or ()
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def size(self, name: str = ".") -> int:
        """Return the total size in bytes of the directory, or of one of its entries."""
        return self._system.getContentSummary(
            self._hadoop_path(self._root, name)
        ).getLength()

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in the directory."""
        return self._system.exists(self._hadoop_path(self._root, name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._system.open(self._hadoop_path(self._root, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file. See ``create``."""
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path(self._root, f"_pending-{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(content)
        if self.has(name) or not self._system.rename(
            temp_path, self._hadoop_path(self._root, name)
        ):
            raise FileExistsError(f"{self.path}/{name}")

    @staticmethod
    @contextmanager
    def temporary(spark: SparkSession, purpose: str) -> Iterator[Folder]:
        """Yield a temporary directory in shared scratch space and delete it on exit."""
        folder = OwnedFolder(spark, new_scratch_path(spark, purpose))
        try:
            yield folder
        finally:
            folder.remove()


class OwnedFolder(Folder):
    """A directory that did not exist before this run. Only these directories can be deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self._system.exists(self._root):
            raise FileExistsError(self.path)

    def remove(self) -> None:
        self._system.delete(self._root, True)


class IterationCheckpointer:
    """Checkpoints an iterative job to scratch space, retaining only the next iteration's input."""

    def __init__(self, purpose: str) -> None:
        self._purpose = purpose
        self._folders: list[OwnedFolder] = []

    def stage(self, df: DataFrame, bucket_by: str | None = None) -> DataFrame:
        """Materialize ``df`` and read it back. The result is valid until the iteration finishes.

        With ``bucket_by``, a later aggregation on that column needs no shuffle. Each task writes
        one file per non-empty bucket, so bucketing is best for tasks that output only a few rows.
        """
        spark = df.sparkSession
        self._folders.append(OwnedFolder(spark, new_scratch_path(spark, self._purpose)))
        if bucket_by:
            return _materialize_bucketed(df, bucket_by, self._folders[-1].path)
        df.write.parquet(self._folders[-1].path)
        return spark.read.schema(df.schema).parquet(self._folders[-1].path)

    def finish(self, df: DataFrame, bucket_by: str | None = None) -> DataFrame:
        """Checkpoint the result of an iteration and delete all earlier checkpoints."""
        checkpoint_df = self.stage(df, bucket_by)
        while len(self._folders) > 1:
            self._folders.pop(0).remove()
        return checkpoint_df


def _materialize_bucketed(df: DataFrame, bucket_column: str, path: str) -> DataFrame:
    """Write ``df`` in buckets that match a shuffle on ``bucket_column``, and read it back.

    Spark only gets bucketing metadata from the catalog, so the files are registered as a table
    until the scan has been created.
    """
    spark = df.sparkSession
    table_name = f"vacancylake_scratch_{uuid.uuid4().hex}"
    limit_conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    num_buckets = min(int(spark.conf.get(conf_key)) for conf_key in limit_conf_keys)
    # By default a bucketed write allocates sort memory, even in a task that writes a single row.
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_max_writers = int(spark.conf.get(max_writers_key))
    spark.conf.set(max_writers_key, max(original_max_writers, 1))
    try:
        df.write.bucketBy(num_buckets, bucket_column).saveAsTable(
            table_name, "parquet", path=path
        )
        return spark.table(table_name)
    finally:
        spark.conf.set(max_writers_key, original_max_writers)
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
