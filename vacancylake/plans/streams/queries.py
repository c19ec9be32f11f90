"""Queries that each stream landed files into an isolated store and return its final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake.operators.keys import with_board_key
from vacancylake.plans import inputs
from vacancylake.schemas import (
    BOARD_KEY,
    FACT_COLUMNS,
    QUEUE,
    SAVED_SEARCHES,
    SOURCES,
    STORE_CALLS,
    STORE_KEY,
    VACANCIES,
)
from vacancylake.sources.store import Store, Version
from vacancylake.sources.tables import Landing, read_table, table_path
from vacancylake.streaming import ingest, market, monitoring


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both payload streams into the store and return the status of every known ad."""
    store = inputs.create_seeded_store(spark, data_dir)
    baseline = store.current()
    taxonomy = inputs.taxonomy(spark, data_dir)
    ingest.stream_ingest(store, Landing.under(data_dir), taxonomy).awaitTermination()
    return get_ad_statuses(baseline, store)


def get_ad_statuses(baseline: Version, store: Store) -> DataFrame:
    """Return every stored or queued ad with its status relative to the ``baseline`` version."""
    status = (
        F.when(F.isnull("id"), "queued")
        .when(inputs.is_new(baseline, VACANCIES), "inserted")
        .when(F.isnotnull("content_seq"), "refreshed")
        .otherwise("unchanged")
    )
    queued_df = (
        store.read(QUEUE)
        .select(*STORE_KEY)
        .join(store.read(VACANCIES), STORE_KEY, "anti")
    )
    all_ads_df = inputs.named_vacancies(store).unionByName(
        queued_df, allowMissingColumns=True
    )
    return with_board_key(all_ads_df, store.read(SOURCES)).select(
        *BOARD_KEY, status.alias("state"), "last_checked", *FACT_COLUMNS
    )


def stream_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue new ads from incoming listing pages and return when and how often each was seen."""
    store = inputs.create_seeded_store(spark, data_dir)
    ingest.stream_discover(store, Landing.under(data_dir)).awaitTermination()
    return store.read(ingest.DISCOVERED_ADS)


def stream_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode incoming payloads into postings and quarantined records, and return both."""
    store = inputs.create_empty_store(spark)
    ingest.stream_normalize(store, Landing.under(data_dir)).awaitTermination()
    return ingest.normalized_fetches(store)


def stream_apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply possibly out-of-order update and delete calls and return the remaining ads."""
    store = inputs.create_seeded_store(spark, data_dir)
    ingest.stream_apply_updates(
        store, table_path(data_dir, STORE_CALLS)
    ).awaitTermination()
    return inputs.named_vacancies(store).select("id", "last_checked", *FACT_COLUMNS)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fetch failures per board and hour, and flag outages."""
    store = inputs.create_empty_store(spark)
    monitoring.stream_fetch_health(store, Landing.under(data_dir)).awaitTermination()
    return monitoring.fetch_health(store)


def stream_fetch_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scan-to-fetch lag per listed ad and scan, including ads that were not fetched."""
    store = inputs.create_empty_store(spark)
    monitoring.stream_fetch_lag(store, Landing.under(data_dir)).awaitTermination()
    return monitoring.fetch_lag(store)


def stream_retry_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the fetch retries of each ad."""
    store = inputs.create_empty_store(spark)
    monitoring.stream_retry_sessions(store, Landing.under(data_dir)).awaitTermination()
    return monitoring.retry_sessions(store)


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per saved search and newly added ad that matches it."""
    store = inputs.create_seeded_store(spark, data_dir)
    calls_path = table_path(data_dir, STORE_CALLS)
    searches_df = read_table(spark, data_dir, SAVED_SEARCHES)
    market.stream_search_alerts(store, calls_path, searches_df).awaitTermination()
    return market.search_alerts(store)


def stream_skill_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new ads per skill over a seven-day sliding window."""
    store = inputs.create_empty_store(spark)
    market.stream_skill_trends(
        store, table_path(data_dir, VACANCIES)
    ).awaitTermination()
    return store.read(market.SKILL_TRENDS)
