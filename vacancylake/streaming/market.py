"""Streaming jobs that compute saved-search alerts and skill trends from new ads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vacancylake.functions.ads import skills
from vacancylake.jobs.calls import CALL_ORDER, filter_by_kind
from vacancylake.operators.dimensions import DIMENSIONS, with_dimension_ids
from vacancylake.operators.keys import with_store_key
from vacancylake.operators.search import UNKNOWN_ID, match_saved_searches
from vacancylake.schemas import (
    BOARD_KEY,
    SOURCES,
    STORE_CALLS,
    STORE_KEY,
    VACANCIES,
    Table,
    hash_range_key,
)
from vacancylake.sources.store import Transaction, Store
from vacancylake.sources.tables import read_stream
from vacancylake.streaming.runner import AVAILABLE_NOW, Pace, start_stream

SEARCH_ALERTS = Table(
    "search_alerts",
    {
        "search_id": "bigint",
        "website": "string",
        "web_id": "string",
        "first_call": "struct<called_at: timestamp_ntz, seq: bigint, title: string>",
    },
    ranges=hash_range_key("web_id"),
)
SKILL_TRENDS = Table(
    "skill_trends",
    {
        "window_start": "timestamp_ntz",
        "skill": "string",
        "window_end": "timestamp_ntz",
        "ads": "bigint",
        "remote_ads": "bigint",
    },
)
TABLES = (SEARCH_ALERTS, SKILL_TRENDS)


def stream_search_alerts(
    store: Store, calls: str, searches: DataFrame, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Match add calls for ads not yet stored against all saved searches, for ``search_alerts``.

    Each call is evaluated as of its ``called_at`` time. A name missing from its dimension table
    resolves to ``UNKNOWN_ID``, which is not in any saved search's ID list.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        ads = txn.stage(with_store_key(batch, txn.read(SOURCES)))
        new_ads = ads.join(
            txn.rows_for(VACANCIES, ads, STORE_KEY), STORE_KEY, "left_anti"
        )
        id_columns = {
            dimension.id_column: F.coalesce(
                dimension.id_column,
                F.when(F.isnotnull(dimension.name_column), UNKNOWN_ID),
            )
            for dimension in DIMENSIONS
        }
        resolved = with_dimension_ids(new_ads, txn.read).withColumns(id_columns)
        alerts = (
            match_saved_searches(resolved, searches, F.col("called_at"))
            .groupBy("search_id", *BOARD_KEY)
            .agg(F.min(F.struct(*CALL_ORDER, "title")).alias("first_call"))
        )
        txn.fold(SEARCH_ALERTS, alerts, {"first_call": F.min})

    stream = read_stream(store.spark, STORE_CALLS, calls, pace.files_per_batch)
    add_calls = filter_by_kind(stream, "add").dropna(subset="web_id")
    return start_stream(
        add_calls.drop("description", "summarized_description"),
        store,
        "alerts",
        process_batch,
        pace,
    )


def search_alerts(store: Store) -> DataFrame:
    """Return one alert per saved search and matching ad, from the earliest matching call."""
    return store.read(SEARCH_ALERTS).select(
        "search_id",
        *BOARD_KEY,
        F.col("first_call.seq").alias("call_seq"),
        F.col("first_call.called_at").alias("alerted_at"),
        "first_call.title",
    )


def stream_skill_trends(
    store: Store, vacancies: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Count new ads per skill in ``skill_trends``, over seven-day windows that slide daily at midnight.

    This stream uses Spark's state store. Its state is one row per window and skill, regardless of
    the number of ads.
    """
    ads = read_stream(store.spark, VACANCIES, vacancies, pace.files_per_batch)
    counts = (
        ads.select("published", "remote", F.explode(skills()).alias("skill"))
        .groupBy(F.window("published", "7 days", "1 day"), "skill")
        .agg(F.count("*").alias("ads"), F.count_if("remote").alias("remote_ads"))
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        updated_counts = txn.stage(batch.select(*SKILL_TRENDS.columns))
        txn.exchange(
            SKILL_TRENDS, updated_counts.select("window_start", "skill"), updated_counts
        )

    return start_stream(
        counts, store, "skill_trends", process_batch, pace, output_mode="update"
    )
