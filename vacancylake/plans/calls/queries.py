"""Queries that apply logged calls to a scratch store and return the resulting table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake.functions.ads import summary
from vacancylake.jobs import calls
from vacancylake.jobs.changes import publish_changes
from vacancylake.jobs.exports import get_dimension_names
from vacancylake.jobs.serving import CALL_OUTCOMES, serve_calls
from vacancylake.operators.dimensions import DIMENSIONS
from vacancylake.operators.freshness import scan_due_at, scan_is_due
from vacancylake.plans import inputs
from vacancylake.runtime import new_scratch_path
from vacancylake.schemas import (
    FACT_COLUMNS,
    QUEUE,
    SOURCES,
    STORE_CALLS,
    STORE_KEY,
    VACANCIES,
)
from vacancylake.sources.store import Store, Version
from vacancylake.sources.tables import read_table

# The call log covers the two days after the store's snapshot.
END_OF_LOG = inputs.NOW.replace(day=3)

# Quantiles of ``seq`` at which the call log is split into batches.
BATCH_SPLIT_FRACTIONS = [1 / 3, 2 / 3]


def _run_job(
    job: Callable[[Store, DataFrame], object], spark: SparkSession, data_dir: str
) -> tuple[Store, Version]:
    """Run ``job`` on a seeded store, and return the store and its version from before the job."""
    store = inputs.create_seeded_store(spark, data_dir)
    before = store.current()
    job(store, read_table(spark, data_dir, STORE_CALLS))
    return store, before


def mark_source_scanning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the scan status calls, and report which boards are due for a scan or have crashed."""
    store, _ = _run_job(calls.mark_source_scanning, spark, data_dir)
    due_columns = scan_due_at().alias("due_at"), scan_is_due(END_OF_LOG).alias("is_due")
    return store.read(SOURCES).select(
        "id", "website", "scanning", "status_updated", *due_columns
    )


def maintain_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the dequeue and enqueue calls, and return the full queue."""
    store, before = _run_job(calls.maintain_queue, spark, data_dir)
    return store.read(QUEUE).select(
        *STORE_KEY, "id", "last_checked", inputs.is_new(before, QUEUE)
    )


def upsert_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new names into the dimension tables, and return every name with its call count."""
    store, before = _run_job(calls.upsert_dimensions, spark, data_dir)
    call_counts = (
        calls.filter_by_kind(read_table(spark, data_dir, STORE_CALLS), "add", "update")
        .select(
            "seq", *(F.col(dim.name_column).alias(dim.id_column) for dim in DIMENSIONS)
        )
        .distinct()
        .unpivot("seq", None, "dimension", "name")
        .groupBy("dimension", "name")
        .count()
    )
    existing_names = get_dimension_names(before.read).withColumnRenamed("id", "old_id")
    return (
        get_dimension_names(store.current().read)
        .join(existing_names, ["dimension", "name"], "left")
        .join(call_counts, ["dimension", "name"], "left")
        .withColumns({"is_new": F.isnull("old_id"), "calls": F.zeroifnull("count")})
        .drop("old_id", "count")
    )


def insert_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the add calls, and return all ads."""
    store, before = _run_job(calls.insert_vacancies, spark, data_dir)
    is_new = inputs.is_new(before, VACANCIES)
    return inputs.named_vacancies(store).select(
        *STORE_KEY, "id", is_new, "last_checked", *FACT_COLUMNS
    )


def update_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the update calls, and return all ads."""
    store, _ = _run_job(calls.update_vacancies, spark, data_dir)
    return inputs.named_vacancies(store).select(
        "id",
        F.isnotnull("content_seq").alias("was_updated"),
        "last_checked",
        *FACT_COLUMNS,
        "description",
        summary("year_exp").alias("year_exp"),
    )


def delete_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete calls, and return the remaining ads."""
    store, _ = _run_job(calls.delete_vacancies, spark, data_dir)
    return store.read(VACANCIES).select(
        "id", *STORE_KEY, "title", "employer", "last_checked"
    )


def merge_store_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adds, updates and deletes as if in time order, and return each ad with its origin."""
    store, before = _run_job(calls.merge_calls, spark, data_dir)
    old_ids = before.read(VACANCIES).select(*STORE_KEY, F.col("id").alias("old_id"))
    origin = (
        F.when(F.isnull("old_id"), "added")
        .when(F.col("old_id") != F.col("id"), "readded")
        .when(F.isnotnull("content_seq"), "updated")
        .otherwise("stored")
    )
    merged = inputs.named_vacancies(store).join(old_ids, STORE_KEY, "left")
    return merged.select(
        *STORE_KEY, "id", origin.alias("origin"), "last_checked", *FACT_COLUMNS
    )


def serve_store_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all calls in three batches, and return each outcome with its target's final state."""
    store = inputs.create_seeded_store(spark, data_dir)
    call_log = read_table(spark, data_dir, STORE_CALLS)
    snapshot = store.current()
    batch_ends = call_log.approxQuantile("seq", BATCH_SPLIT_FRACTIONS, 0.01)
    batch_no = sum(
        ((F.col("seq") > int(end)).cast("int") for end in batch_ends), F.lit(0)
    )
    for i in range(len(batch_ends) + 1):
        serve_calls(store, call_log.where(batch_no == i), ids_as_of=snapshot)

    read = store.current().read
    has_web_id = F.isnotnull("vacancy_web_id")
    ads = inputs.named_vacancies(store)[
        [*STORE_KEY, "id", "last_checked", *FACT_COLUMNS, "description"]
    ]
    return (
        read(CALL_OUTCOMES)
        .drop("id")
        .join(read(SOURCES).withColumnRenamed("id", "web_source"), "web_source", "left")
        .join(
            read(QUEUE).select(*STORE_KEY, F.col("id").alias("queue_id")),
            STORE_KEY,
            "left",
        )
        .join(ads, STORE_KEY, "left")
        .select(
            "seq",
            "call_kind",
            "outcome",
            *STORE_KEY,
            "scanning",
            "status_updated",
            F.when(has_web_id, F.isnotnull("id")).alias("is_stored"),
            F.when(has_web_id, F.isnotnull("queue_id")).alias("is_queued"),
            *ads.drop(*STORE_KEY).columns,
        )
    )


def store_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a change feed of the adds, updates and deletes for downstream replicas."""
    store, before = _run_job(calls.merge_calls, spark, data_dir)
    feed = publish_changes(before, store.current(), new_scratch_path(spark, "changes"))
    return feed.drop("summarized_description")
