"""Streaming jobs that keep the store's core tables up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vacancylake.jobs.arrivals import apply_arrivals, union_arrivals
from vacancylake.jobs.calls import get_deleted_ids, get_latest_updates, filter_by_kind
from vacancylake.jobs.landed import open_ocr_log
from vacancylake.jobs.writes import VacancyChanges, apply_vacancy_changes
from vacancylake.operators.freshness import to_queue_rows
from vacancylake.operators.keys import with_store_key
from vacancylake.runtime import run_concurrently, repartition_small_scan
from vacancylake.schemas import (
    BOARD_KEY,
    FACT_FIELDS,
    QUARANTINE,
    QUEUE,
    SOURCES,
    STORE_CALLS,
    STORE_KEY,
    VACANCIES,
    Table,
    hash_range_key,
)
from vacancylake.sources.details import accepted, decode_details, rejected
from vacancylake.sources.listings import decode_pages, sightings
from vacancylake.sources.store import Transaction, Store
from vacancylake.sources.tables import Landing, read_stream
from vacancylake.sources.taxonomy import Taxonomy
from vacancylake.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    dedup_log_table,
    deduplicate_batch,
    start_stream,
)

POSTINGS = Table(
    "postings",
    {
        "seq": "bigint",
        "website": "string",
        "web_id": "string",
        "fetched_at": "timestamp_ntz",
        **FACT_FIELDS,
    },
)
DISCOVERED_ADS = Table(
    "discovered_ads",
    {
        "web_source": "bigint",
        "vacancy_web_id": "string",
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
        "pages": "bigint",
    },
    ranges=hash_range_key(*STORE_KEY),
)
_PAGES_DEDUP_LOG = dedup_log_table("discovered_ads_pages")
TABLES = (POSTINGS, DISCOVERED_ADS, _PAGES_DEDUP_LOG)


def stream_ingest(
    store: Store, landing: Landing, taxonomy: Taxonomy, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Update vacancies, dimensions and the queue from listing and detail payloads."""
    taxonomy.check()
    spark = store.spark
    listings = landing.stream_listings(spark, pace.files_per_batch)
    details = landing.stream_details(spark, pace.files_per_batch)

    def process_batch(draft: Transaction, batch: DataFrame) -> None:
        ocr_log = open_ocr_log(draft.base, landing)
        run_concurrently(
            spark,
            lambda: apply_arrivals(draft, batch, ocr_log.newest, taxonomy),
            lambda: ocr_log.catch_up(draft),
        )

    return start_stream(
        union_arrivals(listings, details), store, "ingest", process_batch, pace
    )


def stream_discover(
    store: Store, landing: Landing, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Enqueue each newly listed ad once and count its listing events in ``discovered_ads``."""
    stream = landing.stream_listings(store.spark, pace.files_per_batch)
    return start_stream(stream, store, "discover", _discover_ads, pace)


def _discover_ads(draft: Transaction, batch: DataFrame) -> None:
    decoded = decode_pages(repartition_small_scan(batch, "seq")).withColumn(
        "web_ids", F.array_distinct("web_ids")
    )
    pages = deduplicate_batch(draft, decoded, _PAGES_DEDUP_LOG)
    listed_ads = draft.stage(
        with_store_key(sightings(pages), draft.read(SOURCES))
        .groupBy(*STORE_KEY)
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("pages"),
        )
    )
    discovered, stored, queued = (
        draft.rows_for(table, listed_ads, STORE_KEY).select(*STORE_KEY)
        for table in (DISCOVERED_ADS, VACANCIES, QUEUE)
    )
    new_ads = draft.stage(
        listed_ads.join(discovered.union(stored).union(queued), STORE_KEY, "left_anti")
    )
    upserts = new_ads.unionByName(listed_ads.join(discovered, STORE_KEY, "left_semi"))
    aggregations = {"first_seen": F.min, "last_seen": F.max, "pages": F.sum}
    run_concurrently(
        draft.spark,
        lambda: draft.fold(DISCOVERED_ADS, upserts, aggregations),
        lambda: draft.append(QUEUE, to_queue_rows(new_ads, draft.last_id(QUEUE))),
        lambda: draft.append(_PAGES_DEDUP_LOG, pages),
    )


def stream_normalize(
    store: Store, landing: Landing, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each fetch once: to ``postings`` if valid, else to ``quarantine`` with its raw body."""
    stream = landing.stream_details(store.spark, pace.files_per_batch)
    return start_stream(stream, store, "normalize", _normalize_batch, pace)


def _normalize_batch(draft: Transaction, batch: DataFrame) -> None:
    decoded = decode_details(repartition_small_scan(batch, "seq")).select(
        *{**POSTINGS.fields, **QUARANTINE.fields}
    )
    fetches = deduplicate_batch(draft, decoded, POSTINGS, QUARANTINE)
    run_concurrently(
        draft.spark,
        lambda: draft.append(POSTINGS, accepted(fetches)),
        lambda: draft.append(QUARANTINE, rejected(fetches)),
    )


def normalized_fetches(store: Store) -> DataFrame:
    """Return all processed fetches, with parsed fields if accepted or a reason if rejected."""
    snapshot = store.current()
    all_fetches = snapshot.read(POSTINGS).unionByName(
        snapshot.read(QUARANTINE), allowMissingColumns=True
    )
    return all_fetches.select("seq", *BOARD_KEY, "fetched_at", "reason", *FACT_FIELDS)


def stream_apply_updates(
    store: Store, calls: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Apply update and delete calls that may arrive out of order.

    An update is skipped if a later one has already been applied to the ad. Updates never restore
    a deleted ad.
    """
    stream = read_stream(store.spark, STORE_CALLS, calls, pace.files_per_batch)
    return start_stream(
        filter_by_kind(stream, "update", "delete"),
        store,
        "updates",
        _apply_updates,
        pace,
    )


def _apply_updates(draft: Transaction, batch: DataFrame) -> None:
    calls = draft.stage(batch)
    deletes = get_deleted_ids(calls)
    applied_version = F.struct("last_checked", F.col("content_seq").alias("seq")).alias(
        "applied"
    )
    stored = draft.rows_for(
        VACANCIES, calls.withColumnRenamed("vacancy_id", "id"), ["id"]
    )
    overwrites = (
        get_latest_updates(calls)
        .join(deletes, "id", "left_anti")
        .join(stored.select("id", *STORE_KEY, applied_version), "id")
        .where(
            F.isnull("applied.seq")
            | (F.struct("last_checked", "seq") > F.col("applied"))
        )
    )
    dimension_names = filter_by_kind(calls, "update")
    apply_vacancy_changes(
        draft, VacancyChanges(dimension_names, None, draft.stage(overwrites), deletes)
    )
