"""Helpers that load inputs for the built-in queries from a directory of tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake.operators.dimensions import with_dimension_names
from vacancylake.runtime import new_scratch_path, repartition_small_scan
from vacancylake.schemas import (
    DETAIL_PAYLOADS,
    LISTING_PAYLOADS,
    TAXONOMY_FILES,
    VACANCIES,
    Table,
)
from vacancylake.sources.store import Store, Version
from vacancylake.sources.tables import TableReader, read_table
from vacancylake.sources.taxonomy import Taxonomy

# Fixed as-of timestamp for the built-in queries. The underlying jobs accept any timestamp.
NOW = datetime(2024, 2, 1)


def make_table_reader(spark: SparkSession, data_dir: str) -> TableReader:
    """Return a function that reads tables from ``data_dir``."""
    return partial(read_table, spark, data_dir)


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listing payloads, repartitioning small inputs for parallel parsing."""
    return repartition_small_scan(read_table(spark, data_dir, LISTING_PAYLOADS), "seq")


def details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the detail payloads, repartitioning small inputs for parallel parsing."""
    return repartition_small_scan(read_table(spark, data_dir, DETAIL_PAYLOADS), "seq")


def vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vacancies table."""
    return read_table(spark, data_dir, VACANCIES)


def read_vacancy_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vacancies table, repartitioning small inputs for parallel text processing."""
    return repartition_small_scan(vacancies(spark, data_dir), "id")


def taxonomy(spark: SparkSession, data_dir: str, revisions_ago: int = 0) -> Taxonomy:
    """Load the current taxonomy, or an earlier revision if ``revisions_ago`` is positive."""
    return Taxonomy.from_revisions(
        read_table(spark, data_dir, TAXONOMY_FILES), revisions_ago
    )


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in scratch space."""
    return Store(spark, new_scratch_path(spark, "store"))


def create_seeded_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store in scratch space, seeded with the tables in ``data_dir``."""
    return Store.adopt(spark, new_scratch_path(spark, "store"), data_dir)


def named_vacancies(store: Store) -> DataFrame:
    """Return the store's current vacancies, enriched with names from the dimension tables."""
    version = store.current()
    return with_dimension_names(version.read(VACANCIES), version.read)


def is_new(baseline: Version, table: Table) -> Column:
    """Return a boolean column that flags ids assigned after the ``baseline`` version."""
    max_id = baseline.read(table).agg(F.max("id")).scalar()
    return F.coalesce(F.col("id") > max_id, F.lit(True)).alias("is_new")
