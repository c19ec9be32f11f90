"""Crawl scheduling: which boards, queued ids and stored ads are due, and in what order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.time import timestamp_literal, try_add_seconds
from vacancylake.operators.keys import with_new_ids
from vacancylake.operators.ranking import top_n_per_key
from vacancylake.policy import DEFAULT_POLICY, NEVER_CHECKED, SchedulingPolicy
from vacancylake.schemas import STORE_KEY


def scan_due_at() -> Column:
    """Return when a source's rescan interval ends or, if a scan is running, when it times out."""
    is_scanning = F.col("scanning")
    wait_seconds = F.when(is_scanning, F.col("scanning_seconds")).when(
        ~is_scanning, F.col("rescan_seconds")
    )
    return try_add_seconds(F.col("status_updated"), wait_seconds)


def scan_is_due(now: datetime) -> Column:
    """Return whether a source is due for a listing scan; false if its state is unknown."""
    return F.coalesce(scan_due_at() <= timestamp_literal(now), F.lit(False))


def fetch_is_due(now: datetime, policy: SchedulingPolicy = DEFAULT_POLICY) -> Column:
    """Return whether a queued id is available to claim."""
    return F.col("last_checked") <= timestamp_literal(now - policy.claim_duration)


def refresh_is_due(now: datetime, policy: SchedulingPolicy = DEFAULT_POLICY) -> Column:
    """Return whether a stored ad is stale and not yet past its expiry grace period."""
    expires = F.col("expires")
    may_be_open = expires.isNull() | (
        expires >= timestamp_literal(now - policy.expiry_grace)
    )
    return (
        F.col("last_checked") <= timestamp_literal(now - policy.refresh_after)
    ) & may_be_open


def claim(due_rows: DataFrame, batch_size: int | None = None) -> DataFrame:
    """Select the ``batch_size`` least recently checked due queue rows or vacancies per source.

    If ``batch_size`` is None, all rows are claimed. Order is then irrelevant, so ``claim_rank``
    is null.
    """
    candidates = due_rows.select(
        "id", *STORE_KEY, F.col("last_checked").alias("previous_checked")
    )
    if batch_size is None:
        return candidates.withColumn("claim_rank", F.lit(None).cast("int"))
    return top_n_per_key(
        candidates, ["web_source"], ["previous_checked", "id"], batch_size, "claim_rank"
    )


def update_last_checked(
    df: DataFrame, ids: DataFrame, checked_at: datetime
) -> DataFrame:
    """Set ``last_checked`` to ``checked_at`` for the given ``ids``, which must be distinct."""
    updates = ids.select("id", timestamp_literal(checked_at).alias("stamp"))
    return (
        df.join(updates, "id", "left")
        .withColumn("last_checked", F.coalesce("stamp", "last_checked"))
        .drop("stamp")
    )


def to_queue_rows(ads: DataFrame, last_id: int) -> DataFrame:
    """Build an unclaimed queue row for each ad. ``ads`` must already be deduplicated."""
    queue_rows = with_new_ids(ads.select(*STORE_KEY), STORE_KEY, last_id)
    return queue_rows.withColumn("last_checked", timestamp_literal(NEVER_CHECKED))


def build_new_queue_rows(
    seen_ads: DataFrame, vacancies: DataFrame, queue: DataFrame, last_id: int
) -> DataFrame:
    """Build a queue row for each seen ad that is neither stored nor queued."""
    new_ads = (
        seen_ads.select(*STORE_KEY)
        .distinct()
        .join(vacancies, STORE_KEY, "left_anti")
        .join(queue, STORE_KEY, "left_anti")
    )
    return to_queue_rows(new_ads, last_id)


def build_new_sources(
    websites: DataFrame,
    sources: DataFrame,
    last_id: int,
    policy: SchedulingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Build a never-scanned source row for each unregistered ``website``."""
    new_websites = (
        websites.select("website").distinct().join(sources, "website", "left_anti")
    )
    return with_new_ids(new_websites, ["website"], last_id).withColumns(
        {
            "scanning": F.lit(False),
            "status_updated": timestamp_literal(NEVER_CHECKED),
            "rescan_seconds": F.lit(int(policy.rescan_after.total_seconds())),
            "scanning_seconds": F.lit(int(policy.scan_timeout.total_seconds())),
        }
    )


def apply_scan_status(sources: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply ``(website, scanning, status_updated)`` updates, at most one per source."""
    status = F.struct("scanning", "status_updated")
    return (
        sources.join(updates.select("website", status.alias("mark")), "website", "left")
        .withColumn("mark", F.coalesce("mark", status))
        .select("id", "website", "mark.*", "rescan_seconds", "scanning_seconds")
    )
