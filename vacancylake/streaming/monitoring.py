"""Streaming jobs that monitor the health of the fetch workers and job boards."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vacancylake.functions.fields import fetch_succeeded
from vacancylake.functions.time import (
    hour_start,
    timestamp_literal,
    time_slot_index,
    seconds_between,
)
from vacancylake.runtime import run_concurrently
from vacancylake.schemas import BOARD_KEY, Table, hash_range_key, time_range_key
from vacancylake.sources.listings import decode_pages, sightings
from vacancylake.sources.store import Transaction, Store
from vacancylake.sources.tables import Landing
from vacancylake.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    dedup_log_table,
    deduplicate_batch,
    start_stream,
)

# An hourly window raises an alarm if it has at least this many fetches and more than half failed.
ALARM_MIN_FETCHES = 2

# Maximum gap between consecutive fetches of an ad within one retry session.
SESSION_GAP = timedelta(hours=3)

# A fetch is attributed to a listing scan if it occurs within this interval after the scan starts.
MAX_FETCH_LAG = timedelta(hours=72)

_COUNT_COLUMNS = ("fetches", "no_response", "client_errors", "server_errors")
HOURLY_FETCHES = Table(
    "hourly_fetches",
    {
        "website": "string",
        "hour_start": "timestamp_ntz",
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    },
)
_HOURLY_DEDUP_LOG = dedup_log_table("hourly_fetches_counted")

FETCH_SESSIONS = Table(
    "fetch_sessions",
    {
        "website": "string",
        "web_id": "string",
        "started_at": "timestamp_ntz",
        "last_fetch": "struct<fetched_at: timestamp_ntz, seq: bigint, http_status: int>",
        "fetches": "bigint",
        "http_failures": "bigint",
    },
    ranges=hash_range_key("web_id"),
)
_SESSIONS_DEDUP_LOG = dedup_log_table("fetch_sessions_counted")

SCAN_FETCHES = Table(
    "scan_fetches",
    {
        "website": "string",
        "web_id": "string",
        "scan_started": "timestamp_ntz",
        "attempts": "bigint",
        "first_ok_at": "timestamp_ntz",
    },
    sort_by=("scan_started",),
    ranges=time_range_key("scan_started"),
)
_FETCH_LOG = Table(
    "scan_fetches_log",
    {
        "seq": "bigint",
        "website": "string",
        "web_id": "string",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
    },
    sort_by=("fetched_at",),
)
TABLES = (
    HOURLY_FETCHES,
    _HOURLY_DEDUP_LOG,
    FETCH_SESSIONS,
    _SESSIONS_DEDUP_LOG,
    SCAN_FETCHES,
    _FETCH_LOG,
)

_LISTING_EVENT_KEY = [*BOARD_KEY, "scan_started"]


def _read_fetch_stream(store: Store, landing: Landing, pace: Pace) -> DataFrame:
    """Stream fetch metadata from the landing zone. Column pruning avoids reading response bodies."""
    stream = landing.stream_details(store.spark, pace.files_per_batch)
    return stream.select(*_FETCH_LOG.columns)


def stream_fetch_health(
    store: Store, landing: Landing, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Count each board's fetches and failures per clock hour, for ``fetch_health``."""
    return start_stream(
        _read_fetch_stream(store, landing, pace),
        store,
        "fetch_health",
        _update_hourly_counts,
        pace,
    )


def _update_hourly_counts(draft: Transaction, batch: DataFrame) -> None:
    fetches = deduplicate_batch(draft, batch, _HOURLY_DEDUP_LOG)
    status = F.col("http_status")
    counts = fetches.groupBy(
        "website", hour_start(F.col("fetched_at")).alias("hour_start")
    ).agg(
        F.count("*").alias("fetches"),
        F.count_if(status.isNull()).alias("no_response"),
        F.count_if(status.between(400, 499)).alias("client_errors"),
        F.count_if(status >= 500).alias("server_errors"),
    )
    run_concurrently(
        draft.spark,
        lambda: draft.fold(
            HOURLY_FETCHES, counts, dict.fromkeys(_COUNT_COLUMNS, F.sum)
        ),
        lambda: draft.append(_HOURLY_DEDUP_LOG, fetches),
    )


def fetch_health(store: Store) -> DataFrame:
    """Return hourly fetch counts per board, with the failure rate and an ``alarm`` flag for outages."""
    fetches = F.col("fetches")
    failures = F.col("no_response") + F.col("client_errors") + F.col("server_errors")
    alarm = (fetches >= ALARM_MIN_FETCHES) & (failures * 2 > fetches)
    return store.read(HOURLY_FETCHES).withColumns(
        {"failure_share": failures / fetches, "alarm": alarm}
    )


def stream_retry_sessions(
    store: Store, landing: Landing, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Sessionize each ad's fetches, for ``retry_sessions``. A late fetch may merge two sessions."""
    return start_stream(
        _read_fetch_stream(store, landing, pace),
        store,
        "sessions",
        _update_sessions,
        pace,
    )


def _update_sessions(draft: Transaction, batch: DataFrame) -> None:
    fetches = deduplicate_batch(draft, batch, _SESSIONS_DEDUP_LOG)
    # Fetches in the same SESSION_GAP-sized time slot always share a session. Pre-aggregating them
    # leaves at most one row per ad and slot, however often the ad was fetched.
    partial_sessions = (
        fetches.groupBy(*BOARD_KEY, time_slot_index(F.col("fetched_at"), SESSION_GAP))
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max(F.struct("fetched_at", "seq", "http_status")).alias("last_fetch"),
            F.count("*").alias("fetches"),
            F.count_if(~fetch_succeeded(F.col("http_status"))).alias("http_failures"),
        )
        .select(*FETCH_SESSIONS.columns)
    )
    ad_keys = fetches.select(*BOARD_KEY).distinct()
    run_concurrently(
        draft.spark,
        lambda: draft.revise(
            FETCH_SESSIONS,
            ad_keys,
            lambda existing: _merge_sessions(existing.union(partial_sessions)),
        ),
        lambda: draft.append(_SESSIONS_DEDUP_LOG, fetches),
    )


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each ad's sessions that overlap or are at most ``SESSION_GAP`` apart."""
    ad_window = Window.partitionBy(*BOARD_KEY).orderBy("started_at", "last_fetch")
    preceding_window = ad_window.rowsBetween(Window.unboundedPreceding, -1)
    session_cutoff = F.max("last_fetch.fetched_at").over(preceding_window) + SESSION_GAP
    return (
        sessions.withColumn("is_new", F.col("started_at") > session_cutoff)
        .withColumn("session_no", F.count_if("is_new").over(ad_window))
        .groupBy(*BOARD_KEY, "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_fetch").alias("last_fetch"),
            F.sum("fetches").alias("fetches"),
            F.sum("http_failures").alias("http_failures"),
        )
    )


def retry_sessions(store: Store) -> DataFrame:
    """Return sessions with more than one fetch, including those still open."""
    sessions_with_retries = store.read(FETCH_SESSIONS).where(F.col("fetches") > 1)
    return sessions_with_retries.select(
        *BOARD_KEY,
        "started_at",
        F.col("last_fetch.fetched_at").alias("ended_at"),
        "fetches",
        "http_failures",
        F.col("last_fetch.http_status").alias("last_status"),
    )


def stream_fetch_lag(
    store: Store, landing: Landing, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Match every listed ad with the fetches that followed its scan, for ``fetch_lag``."""
    pages = decode_pages(landing.stream_listings(store.spark, pace.files_per_batch))
    events = _read_fetch_stream(store, landing, pace).unionByName(
        sightings(pages).select(*_LISTING_EVENT_KEY), allowMissingColumns=True
    )
    return start_stream(events, store, "fetch_lag", _match_fetches, pace)


def _match_fetches(draft: Transaction, batch: DataFrame) -> None:
    """Incrementally join listing events to fetches and update the attempt counts.

    New fetches are joined to all listing events, and previous fetches only to new listing events,
    so each pair is counted once.
    """
    events = draft.stage(batch.distinct())
    fetches = events.where(F.isnotnull("seq")).select(*_FETCH_LOG.columns)
    listings = events.where(F.isnull("seq")).select(*_LISTING_EVENT_KEY)
    if draft.has(SCAN_FETCHES):
        prev_fetches, prev_listings = _read_history_window(draft, events)
        fetches = draft.stage(fetches.join(prev_fetches, "seq", "left_anti"))
        listings = draft.stage(
            listings.join(prev_listings, _LISTING_EVENT_KEY, "left_anti")
        )
        matches = _join_listings_to_fetches(
            listings.union(prev_listings), fetches
        ).union(_join_listings_to_fetches(listings, prev_fetches))
    else:
        matches = _join_listings_to_fetches(listings, fetches)
    succeeded_at = F.when(fetch_succeeded(F.col("http_status")), F.col("fetched_at"))
    counts = (
        matches.unionByName(listings, allowMissingColumns=True)
        .groupBy(*_LISTING_EVENT_KEY)
        .agg(
            F.count("fetched_at").alias("attempts"),
            F.min(succeeded_at).alias("first_ok_at"),
        )
    )
    run_concurrently(
        draft.spark,
        lambda: draft.fold(
            SCAN_FETCHES, counts, {"attempts": F.sum, "first_ok_at": F.min}
        ),
        lambda: draft.append(_FETCH_LOG, fetches),
    )


def _read_history_window(
    draft: Transaction, events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Read stored fetches and listing events within ``MAX_FETCH_LAG`` of the time range of ``events``."""
    event_time = F.coalesce("fetched_at", "scan_started")
    min_time, max_time = events.agg(F.min(event_time), F.max(event_time)).first()

    def filter_to_window(df: DataFrame, column: str) -> DataFrame:
        if min_time is None:
            return df.limit(0)
        bounds = (
            timestamp_literal(min_time) - MAX_FETCH_LAG,
            timestamp_literal(max_time) + MAX_FETCH_LAG,
        )
        return df.where(F.col(column).between(*bounds))

    prev_listings = draft.read(SCAN_FETCHES).select(*_LISTING_EVENT_KEY)
    return filter_to_window(draft.read(_FETCH_LOG), "fetched_at"), filter_to_window(
        prev_listings, "scan_started"
    )


def _join_listings_to_fetches(listings: DataFrame, fetches: DataFrame) -> DataFrame:
    """Join each listing event to its ad's fetches within ``MAX_FETCH_LAG`` after the scan starts.

    The range join is binned by time slot, so a fetch is compared only with scans whose interval
    overlaps its slot. This also reduces skew by spreading a frequently fetched ad across tasks.
    """
    start = F.col("scan_started")
    fetched_at = F.col("fetched_at")
    end = start + MAX_FETCH_LAG
    slots = F.sequence(
        time_slot_index(start, MAX_FETCH_LAG), time_slot_index(end, MAX_FETCH_LAG)
    )
    return (
        fetches.withColumn("slot", time_slot_index(fetched_at, MAX_FETCH_LAG))
        .join(listings.withColumn("slot", F.explode(slots)), [*BOARD_KEY, "slot"])
        .where((fetched_at >= start) & (fetched_at < end))
        .select(*_LISTING_EVENT_KEY, "fetched_at", "http_status")
    )


def fetch_lag(store: Store) -> DataFrame:
    """Return the number of fetch attempts and the lag to the first success, per ad and scan."""
    lag = seconds_between(F.col("scan_started"), F.col("first_ok_at"))
    return store.read(SCAN_FETCHES).withColumn("lag_seconds", lag)
