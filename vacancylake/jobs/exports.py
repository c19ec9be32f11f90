"""Export store data as plain files for consumers outside Spark."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.ads import is_live
from vacancylake.operators.dimensions import DIMENSIONS, with_dimension_names
from vacancylake.operators.ranking import with_row_number_by_id
from vacancylake.operators.search import Search, filter_vacancies
from vacancylake.schemas import FACT_COLUMNS, SOURCES, SUMMARY_TYPE, VACANCIES
from vacancylake.sources.editions import publish_snapshot
from vacancylake.sources.tables import TableReader

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def publish_parquet(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Publish ``df`` as the current Parquet snapshot in ``folder``, and read it back."""
    spark = df.sparkSession
    write = df.write.partitionBy(*partition_by).parquet
    published = publish_snapshot(
        spark, folder, write, spark.read.schema(df.schema).parquet
    )
    return published.select(*df.columns)


def export_search(
    read: TableReader, criteria: Search, now: datetime, folder: str
) -> DataFrame:
    """Publish matching ads with dimension ids resolved to names, numbered by ascending ``db_id``."""
    matches = filter_vacancies(read(VACANCIES), read(SOURCES), criteria, now)
    numbered = with_row_number_by_id(matches, ["web_source"], "id", "result_no")
    results = with_dimension_names(numbered, read).select(
        F.col("id").alias("db_id"),
        "result_no",
        "vacancy_web_id",
        is_live(now).alias("is_live"),
        *FACT_COLUMNS,
    )
    return publish_parquet(results, folder)


def get_dimension_names(read: TableReader) -> DataFrame:
    """Return ``(dimension, id, name)`` for all employers, countries and cities."""
    dimension_dfs = (
        read(dim.table).select(
            F.lit(dim.id_column).alias("dimension"),
            "id",
            F.col(dim.stored_name).alias("name"),
        )
        for dim in DIMENSIONS
    )
    return reduce(DataFrame.union, dimension_dfs)


def export_dimensions(read: TableReader, now: datetime, folder: str) -> DataFrame:
    """Publish an id-to-name lookup per dimension, ordered by id, with ad counts for each name."""
    ad_counts = (
        read(VACANCIES)
        .unpivot("expires", [dim.id_column for dim in DIMENSIONS], "dimension", "id")
        .groupBy("dimension", "id")
        .agg(F.count("*").alias("ads"), F.count_if(is_live(now)).alias("live_ads"))
    )
    lookups = (
        with_row_number_by_id(get_dimension_names(read), ["dimension"], "id", "list_no")
        .join(ad_counts, ["dimension", "id"], "left")
        .fillna(0, ["ads", "live_ads"])
        .withColumnRenamed("id", "db_id")
    )
    return publish_parquet(lookups.orderBy("dimension", "db_id"), folder, "dimension")


def summary_json(summary: Column | str) -> Column:
    """Serialize a summary as JSON with all seven keys, or return null if the summary is null."""
    return F.to_json(summary, _KEEP_NULLS_OPTIONS)


def export_summaries(vacancies: DataFrame, folder: str) -> DataFrame:
    """Publish one JSON line ``{vacancy_id, summarized_description}`` per ad, and read them back."""
    spark = vacancies.sparkSession
    documents = vacancies.select(
        F.col("id").alias("vacancy_id"), "summarized_description"
    )
    write = documents.write.options(encoding="UTF-8", **_KEEP_NULLS_OPTIONS).json
    reader = spark.read.schema(
        f"vacancy_id bigint, summarized_description {SUMMARY_TYPE}"
    )
    return publish_snapshot(
        spark, folder, write, reader.option("mode", "FAILFAST").json
    )
