"""Queries that compact or dump and restore a store, then return all rows of its core tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacancylake.functions.ads import flatten_summary
from vacancylake.jobs import dumps, upkeep
from vacancylake.plans import inputs
from vacancylake.runtime import new_scratch_path
from vacancylake.schemas import (
    CITIES,
    CORE_TABLES,
    COUNTRIES,
    EMPLOYERS,
    SOURCES,
    VACANCIES,
    Table,
)
from vacancylake.sources.ranges import get_partition_columns

_NAME_COLUMNS = {
    SOURCES: "website",
    EMPLOYERS: "title",
    COUNTRIES: "country_code",
    CITIES: "city_name",
}
_AD_KEY_COLUMNS = ["web_source", "vacancy_web_id", "last_checked"]
_EXCLUDED_COLUMNS = ["id", "summarized_description", "content_seq"]


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the six core tables into sorted files and return each row with its file position."""
    store = inputs.create_seeded_store(spark, data_dir)
    upkeep.compact_tables(store, *CORE_TABLES)
    version = store.current()
    position_columns = ["folder", "file_no", "file_bytes", "row_no"]
    return _union_tables(
        (
            _to_common_schema(
                table,
                _with_file_positions(version.read(table), table),
                *position_columns,
            )
            if version.has(table)
            else _to_common_schema(table, version.read(table))
        )
        for table in CORE_TABLES
    )


def dump_and_restore_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the store to CSV, restore the dump into an empty store, and return all restored rows."""
    dump_dir = new_scratch_path(spark, "dump")
    restored_store = inputs.create_empty_store(spark)
    dumps.dump_store(inputs.create_seeded_store(spark, data_dir).current(), dump_dir)
    dumps.restore_store(restored_store, dump_dir)
    reader = restored_store.current().read
    return _union_tables(
        _to_common_schema(table, reader(table)) for table in CORE_TABLES
    )


def _with_file_positions(df: DataFrame, table: Table) -> DataFrame:
    partition_depth = len(get_partition_columns(table))
    with_metadata_df = df.select(
        "*",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("file_bytes"),
        (F.col("_metadata.row_index") + 1).alias("row_no"),
    )
    files_df = with_metadata_df.select("file").distinct()
    file_info_df = files_df.withColumns(
        {
            "folder": F.array_join(
                F.slice(F.split("file", "/"), -partition_depth - 1, partition_depth),
                "/",
            ),
            "file_no": F.row_number().over(Window.orderBy("file")).cast("long"),
        }
    )
    return with_metadata_df.join(file_info_df, "file")


def _to_common_schema(table: Table, df: DataFrame, *extra_columns: str) -> DataFrame:
    """Project a table's rows onto the column names used to union the six core tables."""
    if table is VACANCIES:
        content_columns = [
            name
            for name in table.columns
            if name not in (*_AD_KEY_COLUMNS, *_EXCLUDED_COLUMNS)
        ]
        has_summary = F.isnotnull("summarized_description").alias("has_summary")
        value_columns = [
            *_AD_KEY_COLUMNS,
            *content_columns,
            has_summary,
            *flatten_summary(),
        ]
    else:
        value_columns = [name for name in table.columns if name != "id"]
    projected_df = df.select(
        F.lit(table.name).alias("table_name"), "id", *extra_columns, *value_columns
    )
    return (
        projected_df.withColumnRenamed(_NAME_COLUMNS[table], "name")
        if table in _NAME_COLUMNS
        else projected_df
    )


def _union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
