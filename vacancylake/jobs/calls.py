"""Bulk-apply a log of worker write calls to the store.

Each job filters the log for the call kinds it handles. Duplicate deliveries are applied once.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.jobs.writes import (
    VacancyChanges,
    apply_vacancy_changes,
    enqueue,
    grow_dimension,
    append_new_errors,
)
from vacancylake.operators.dimensions import DIMENSIONS
from vacancylake.operators.freshness import apply_scan_status
from vacancylake.operators.keys import boards, with_store_key
from vacancylake.operators.ranking import first_row_per_key, last_row_per_key
from vacancylake.runtime import run_concurrently
from vacancylake.schemas import (
    BOARD_KEY,
    SEQ_RANGE_KEY,
    CONTENT_COLUMNS,
    QUEUE,
    SOURCES,
    STORE_KEY,
    VACANCIES,
    Table,
)
from vacancylake.sources.store import Transaction, Store

CALL_ORDER = ["called_at", "seq"]

# ``reason`` is unknown_website or no_web_id.
REJECTED_CALLS = Table(
    "rejected_calls",
    {
        "seq": "bigint",
        "called_at": "timestamp_ntz",
        "call_kind": "string",
        "website": "string",
        "web_id": "string",
        "reason": "string",
    },
    ranges=SEQ_RANGE_KEY,
)


def filter_by_kind(calls: DataFrame, *kinds: str) -> DataFrame:
    """Return the calls whose ``call_kind`` is one of ``kinds``."""
    return calls.where(F.col("call_kind").isin(*kinds))


def get_latest_updates(calls: DataFrame) -> DataFrame:
    """Return the latest update per vacancy ``id``, with the call time as ``last_checked``."""
    updates = (
        filter_by_kind(calls, "update")
        .withColumnRenamed("vacancy_id", "id")
        .dropna(subset="id")
    )
    latest = last_row_per_key(
        updates.select("id", *CALL_ORDER, *CONTENT_COLUMNS), ["id"], CALL_ORDER
    )
    return latest.withColumnRenamed("called_at", "last_checked")


def get_deleted_ids(calls: DataFrame) -> DataFrame:
    """Return the distinct vacancy ids targeted by delete calls."""
    return _get_target_ids(calls, "delete").distinct()


def _get_target_ids(calls: DataFrame, kind: str) -> DataFrame:
    return filter_by_kind(calls, kind).select(F.col("vacancy_id").alias("id")).dropna()


def _resolve_call_keys(txn: Transaction, calls: DataFrame) -> DataFrame:
    """Return the calls that reference an ad on a registered board, with the store key added."""
    return with_store_key(calls.dropna(subset="web_id"), txn.read(SOURCES))


def _log_unresolved_calls(txn: Transaction, calls: DataFrame) -> None:
    reason = F.when(F.isnull("web_source"), "unknown_website").when(
        F.isnull("web_id"), "no_web_id"
    )
    calls_with_reason = calls.join(
        boards(txn.read(SOURCES)), "website", "left"
    ).withColumn("reason", reason)
    rejected_calls = (
        calls_with_reason.dropna(subset="reason")
        .select(*REJECTED_CALLS.columns)
        .distinct()
    )
    append_new_errors(txn, REJECTED_CALLS, rejected_calls)


def _deduplicate_adds(adds: DataFrame) -> DataFrame:
    postings = adds.select(*BOARD_KEY, *STORE_KEY, *CALL_ORDER, *CONTENT_COLUMNS)
    earliest = first_row_per_key(postings, BOARD_KEY, CALL_ORDER)
    return earliest.withColumnRenamed("called_at", "last_checked")


def mark_source_scanning(store: Store, calls: DataFrame) -> None:
    """Set each board's scan status from its latest scan_start or scan_end call."""
    scan_calls = filter_by_kind(calls, "scan_start", "scan_end").select(
        "website", "call_kind", *CALL_ORDER
    )
    latest_status = last_row_per_key(scan_calls, ["website"], CALL_ORDER).withColumns(
        {
            "scanning": F.col("call_kind") == "scan_start",
            "status_updated": F.col("called_at"),
        }
    )
    with store.change() as txn:
        txn.replace(SOURCES, apply_scan_status(txn.read(SOURCES), latest_status))


def maintain_queue(store: Store, calls: DataFrame) -> DataFrame:
    """Apply all dequeue calls and then all enqueue calls, and return the new queue rows."""
    dequeued_ids = (
        filter_by_kind(calls, "dequeue")
        .select(F.col("queue_id").alias("id"))
        .dropna()
        .distinct()
    )
    enqueue_calls = filter_by_kind(calls, "enqueue")
    with store.change() as txn:
        run_concurrently(
            store.spark,
            lambda: txn.delete(QUEUE, dequeued_ids),
            lambda: _log_unresolved_calls(txn, enqueue_calls),
        )
        return enqueue(txn, _resolve_call_keys(txn, enqueue_calls))


def upsert_dimensions(store: Store, calls: DataFrame) -> None:
    """Insert new employer, country and city names from all add and update calls."""
    upsert_calls = filter_by_kind(calls, "add", "update")
    with store.change() as txn:
        run_concurrently(
            store.spark,
            *(partial(grow_dimension, txn, dim, upsert_calls) for dim in DIMENSIONS),
        )


def insert_vacancies(store: Store, calls: DataFrame) -> None:
    """Insert each new ad from its earliest add call. Existing ads are left unchanged."""
    add_calls = filter_by_kind(calls, "add")
    with store.change() as txn:
        adds = _resolve_call_keys(txn, add_calls)
        stored = txn.read(VACANCIES, near=adds.select(*STORE_KEY))
        inserts = _deduplicate_adds(adds).join(stored, STORE_KEY, "left_anti")
        run_concurrently(
            store.spark,
            lambda: apply_vacancy_changes(
                txn, VacancyChanges(names=adds, inserts=inserts)
            ),
            lambda: _log_unresolved_calls(txn, add_calls),
        )


def update_vacancies(store: Store, calls: DataFrame) -> None:
    """Overwrite each stored ad with its latest update call, including null values."""
    with store.change() as txn:
        stored = txn.read(VACANCIES, near=_get_target_ids(calls, "update"))
        overwrites = get_latest_updates(calls).join(
            stored.select("id", *STORE_KEY), "id"
        )
        changes = VacancyChanges(
            filter_by_kind(calls, "update"), overwrites=txn.stage(overwrites)
        )
        apply_vacancy_changes(txn, changes)


def delete_vacancies(store: Store, calls: DataFrame) -> None:
    """Delete the ads targeted by delete calls. Dimension rows are retained.

    Each id's board is looked up first, so other boards' partitions are not rewritten.
    """
    with store.change() as txn:
        txn.delete(VACANCIES, get_deleted_ids(calls))


def merge_calls(store: Store, calls: DataFrame) -> None:
    """Merge adds, updates and deletes as if they were applied sequentially in time order.

    No replay is needed, because updates and deletes only reference ids that predate the log. An
    ad's first delete is therefore final, its latest update applies only if it is never deleted,
    and the first add made while the ad does not exist is inserted.
    """
    add_calls = filter_by_kind(calls, "add")
    with store.change() as txn:
        stored = txn.read(VACANCIES).select("id", *STORE_KEY)
        deletions = txn.stage(
            filter_by_kind(calls, "delete")
            .groupBy(F.col("vacancy_id").alias("id"))
            .agg(F.min(F.struct(*CALL_ORDER)).alias("deleted"))
            .join(stored, "id")
        )
        retained = stored.join(deletions, "id", "left_anti")
        adds = _resolve_call_keys(txn, add_calls)
        eligible_adds = adds.join(deletions.drop("id"), STORE_KEY, "left").where(
            F.isnull("deleted") | (F.struct(*CALL_ORDER) > F.col("deleted"))
        )
        changes = VacancyChanges(
            names=adds.select(*CONTENT_COLUMNS).union(
                filter_by_kind(calls, "update").select(*CONTENT_COLUMNS)
            ),
            inserts=_deduplicate_adds(eligible_adds).join(
                retained, STORE_KEY, "left_anti"
            ),
            overwrites=get_latest_updates(calls).join(retained, "id"),
            deletes=deletions,
        )
        run_concurrently(
            store.spark,
            lambda: apply_vacancy_changes(txn, changes),
            lambda: _log_unresolved_calls(txn, add_calls),
        )
