"""Register job boards and discover the ads they list."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.time import timestamp_literal
from vacancylake.jobs.landed import (
    collect_file_keys,
    filter_by_files,
    list_landed_files,
)
from vacancylake.jobs.writes import enqueue, append_new_errors
from vacancylake.operators.freshness import (
    build_new_sources,
    scan_is_due,
    apply_scan_status,
)
from vacancylake.operators.keys import with_store_key
from vacancylake.policy import DEFAULT_POLICY, IT_CATEGORY, SchedulingPolicy
from vacancylake.runtime import run_concurrently, repartition_small_scan
from vacancylake.schemas import SEQ_RANGE_KEY, SOURCES, Table
from vacancylake.sources.listings import decode_distinct_pages, sightings
from vacancylake.sources.store import Transaction, Store
from vacancylake.sources.tables import Landing

UNREADABLE_PAGES = Table(
    "unreadable_pages",
    {
        "seq": "bigint",
        "website": "string",
        "scan_started": "timestamp_ntz",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
    },
    ranges=SEQ_RANGE_KEY,
)
# Every listing page processed by a scan, with the ad ids it lists.
SCANNED_PAGES = Table(
    "scanned_pages",
    {**UNREADABLE_PAGES.fields, "web_ids": "array<string>"},
    ranges=SEQ_RANGE_KEY,
)
# One row per landed listing file, with the websites that still have unprocessed pages in it.
LISTING_FILES = Table("listing_files", {"file": "bigint", "waiting": "array<string>"})
TABLES = (UNREADABLE_PAGES, SCANNED_PAGES, LISTING_FILES)


def get_landed_boards(store: Store, landing: Landing) -> DataFrame:
    """Return the distinct ``(website, feed)`` pairs of all landed payloads, even failed ones."""
    listings = landing.read_listings(store.spark)
    details = landing.read_details(store.spark)
    return (
        listings.select("website", "feed")
        .union(details.select("website", "feed"))
        .distinct()
    )


def register(
    txn: Transaction, websites: DataFrame, policy: SchedulingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add a source for each unknown ``website``, and return the new sources."""
    new_sources = build_new_sources(
        websites, txn.read(SOURCES), txn.last_id(SOURCES), policy
    )
    return txn.append(SOURCES, new_sources)


def register_sources(
    store: Store, landing: Landing, policy: SchedulingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Register every board found in the landing zone, and return the new sources."""
    with store.change() as txn:
        return register(txn, get_landed_boards(store, landing), policy)


def discover(
    txn: Transaction,
    sources: DataFrame,
    landing: Landing,
    now: datetime,
    category: int = IT_CATEGORY,
) -> DataFrame:
    """Enqueue new ads listed by ``sources`` that are due for a scan, and return the new rows.

    Each page is processed exactly once, by the first scan after it lands in which its source is
    due. Only new files and files with pending pages for a due source are read, and no page is
    decoded twice.

    A due source is marked idle as of ``now`` even if none of its pages was readable, so a broken
    board is not retried until its next scheduled scan. Such pages are logged to
    ``unreadable_pages``.
    """
    spark = txn.spark
    all_sources = txn.read(SOURCES)
    due_sources = sources.where(scan_is_due(now))
    idle_sources = due_sources.withColumns(
        {"scanning": F.lit(False), "status_updated": timestamp_literal(now)}
    )
    # Safe to collect: there is only one website per board.
    due_websites = F.lit([source.website for source in due_sources.collect()]).cast(
        "array<string>"
    )
    is_due = F.array_contains(due_websites, F.col("website"))
    files = list_landed_files(spark, landing.listings).join(
        txn.read(LISTING_FILES), "file", "left"
    )
    listings, new_files, due_files = landing.read_listings(spark), None, None
    if txn.has(LISTING_FILES):
        new_files = collect_file_keys(files.where(F.isnull("waiting")))
        due_files = new_files + collect_file_keys(
            files.where(F.arrays_overlap("waiting", due_websites))
        )

    def record_pending_pages() -> None:
        not_due_by_file = (
            filter_by_files(listings, new_files).where(~is_due).groupBy("file")
        )
        file_status = files.join(
            not_due_by_file.agg(F.collect_set("website").alias("undue")), "file", "left"
        )
        pending_websites = F.coalesce(
            F.array_except("waiting", due_websites), "undue", F.array()
        )
        txn.replace(LISTING_FILES, file_status.withColumn("waiting", pending_websites))

    queued, *_ = run_concurrently(
        spark,
        lambda: _process_new_pages(
            txn,
            filter_by_files(listings, due_files).where(is_due),
            all_sources,
            category,
        ),
        record_pending_pages,
        lambda: txn.replace(SOURCES, apply_scan_status(all_sources, idle_sources)),
    )
    return queued


def _process_new_pages(
    txn: Transaction, listings: DataFrame, sources: DataFrame, category: int
) -> DataFrame:
    """Decode and store unprocessed listing pages, and enqueue their new ads."""
    if txn.has(SCANNED_PAGES):
        # Stage the processed keys so Spark knows they are few and avoids shuffling page bodies.
        processed_keys = txn.stage(
            txn.rows_for(SCANNED_PAGES, listings, ["seq"]).select("seq")
        )
        listings = listings.join(processed_keys, "seq", "left_anti")
    pages = txn.append(
        SCANNED_PAGES,
        decode_distinct_pages(repartition_small_scan(listings, "seq"), category),
    )
    queued, _ = run_concurrently(
        txn.spark,
        lambda: enqueue(txn, with_store_key(sightings(pages), sources)),
        lambda: append_new_errors(
            txn, UNREADABLE_PAGES, pages.where(F.isnull("web_ids"))
        ),
    )
    return queued


def discover_listings(
    store: Store, landing: Landing, now: datetime, category: int = IT_CATEGORY
) -> DataFrame:
    """Run ``discover`` for all boards and commit the result."""
    with store.change() as txn:
        return discover(txn, txn.read(SOURCES), landing, now, category)
