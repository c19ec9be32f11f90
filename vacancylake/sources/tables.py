"""Batch and streaming readers that apply declared schemas to tables and the landing zone."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vacancylake.schemas import (
    ATTACHMENT_TEXT,
    DETAIL_PAYLOADS,
    LISTING_PAYLOADS,
    Table,
)
from vacancylake.sources.files import Folder

# A callable that loads a table as a DataFrame, such as ``Store.read``.
TableReader = Callable[[Table], DataFrame]

# A malformed body comes from the job board and is quarantined. A malformed landing row indicates
# a fetch worker error, so it fails the job.
_STRICT_READ_OPTIONS = {"mode": "FAILFAST"}


def table_path(folder: str, table: Table) -> str:
    """Return the path of ``table`` under ``folder``. It may be a single file or a directory."""
    return f"{folder.rstrip('/')}/{table.name}.parquet"


def read_files(
    spark: SparkSession, table: Table, *paths: str, base: str | None = None
) -> DataFrame:
    """Read ``table`` from files or directories, or return an empty DataFrame if none are given.

    ``base`` is the base path for partition discovery when reading a subset of partitions.
    """
    if paths:
        reader = spark.read.schema(table.ddl).options(
            **({"basePath": base} if base else {})
        )
        return reader.parquet(*paths).selectExpr(*table.columns)
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in table.fields.items()
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``table`` from a directory of tables."""
    return read_files(spark, table, table_path(folder, table))


def read_stream(
    spark: SparkSession,
    table: Table,
    path: str,
    max_files_per_trigger: int,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream ``table`` from files arriving at ``path``, which may be a directory or a single file."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files_per_trigger, **_STRICT_READ_OPTIONS
    )
    if Folder(spark, path).is_file():
        # The file stream source requires a directory unless the path is a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.load(path, file_format, table.ddl)


@dataclass(frozen=True)
class Landing:
    """The directories where fetch workers write listing pages, ads and OCR text from images.

    ``file_format`` is 'parquet' or 'json' (JSON Lines).
    """

    listings: str
    details: str
    attachments: str
    file_format: str = "parquet"

    @classmethod
    def under(cls, folder: str) -> Landing:
        """Create a landing zone from the three landing tables under ``folder``."""
        tables = (LISTING_PAYLOADS, DETAIL_PAYLOADS, ATTACHMENT_TEXT)
        return cls(*(table_path(folder, table) for table in tables))

    def read_listings(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(
            self.listings,
            self.file_format,
            LISTING_PAYLOADS.ddl,
            **_STRICT_READ_OPTIONS,
        )

    def read_details(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(
            self.details, self.file_format, DETAIL_PAYLOADS.ddl, **_STRICT_READ_OPTIONS
        )

    def read_attachments(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(
            self.attachments,
            self.file_format,
            ATTACHMENT_TEXT.ddl,
            **_STRICT_READ_OPTIONS,
        )

    def stream_listings(
        self, spark: SparkSession, max_files_per_trigger: int
    ) -> DataFrame:
        return read_stream(
            spark,
            LISTING_PAYLOADS,
            self.listings,
            max_files_per_trigger,
            self.file_format,
        )

    def stream_details(
        self, spark: SparkSession, max_files_per_trigger: int
    ) -> DataFrame:
        return read_stream(
            spark,
            DETAIL_PAYLOADS,
            self.details,
            max_files_per_trigger,
            self.file_format,
        )
