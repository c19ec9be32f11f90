"""Apply workers' calls of all kinds in arrival order and record the outcome of each.

A batch is equivalent to running its calls sequentially, but needs no replay. Within a batch, an ad
is deleted from and inserted into the vacancies table at most once each, and likewise for the queue.
Four sequence numbers per ad therefore determine its state at any point, and each is a simple
``min`` aggregate. A hot key that receives most of the calls costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.jobs.calls import filter_by_kind
from vacancylake.jobs.writes import VacancyChanges, apply_vacancy_changes
from vacancylake.operators.freshness import to_queue_rows, apply_scan_status
from vacancylake.operators.keys import boards
from vacancylake.operators.ranking import last_row_per_key
from vacancylake.runtime import run_concurrently
from vacancylake.schemas import (
    ID_RANGE_KEY,
    SEQ_RANGE_KEY,
    CONTENT_COLUMNS,
    QUEUE,
    SOURCES,
    STORE_KEY,
    VACANCIES,
    Table,
)
from vacancylake.sources.store import Transaction, Store, Version

# One row per processed call. ``outcome`` is applied, ignored or no_target, and ``id`` identifies
# the vacancy or queue row that the call referenced, if any.
CALL_OUTCOMES = Table(
    "call_outcomes",
    {
        "seq": "bigint",
        "called_at": "timestamp_ntz",
        "call_kind": "string",
        "outcome": "string",
        "web_source": "bigint",
        "vacancy_web_id": "string",
        "id": "bigint",
    },
    ranges=SEQ_RANGE_KEY,
)
# Tombstones for vacancies and queue rows deleted by calls, used to resolve late-arriving calls.
REMOVED_ROWS = Table(
    "removed_rows",
    {
        "table_name": "string",
        "id": "bigint",
        "web_source": "bigint",
        "vacancy_web_id": "string",
    },
    ranges=ID_RANGE_KEY,
)
TABLES = (CALL_OUTCOMES, REMOVED_ROWS)

_SCAN_CALL_KINDS = ("scan_start", "scan_end")


def serve_calls(
    store: Store, calls: DataFrame, ids_as_of: Version | None = None
) -> DataFrame:
    """Apply a batch of calls as if sequentially in ``seq`` order, and return the new outcomes.

    Updates, deletes and dequeues reference a row by id. If ``ids_as_of`` (the version the workers
    read) is given, ids assigned after it do not resolve. Adds and enqueues reference an ad on a
    registered board, and scan events reference a board. An unresolved call has no target. A call is
    ignored if its row is already deleted, if it adds a stored ad, or if it enqueues a stored or
    queued ad.

    All tables and the outcomes are committed atomically, and previously processed calls are
    skipped. Only the partitions that match the batch's keys are read and rewritten.
    """
    with store.change() as txn:
        processed = txn.rows_for(CALL_OUTCOMES, calls, ["seq"])
        new_calls = txn.stage(
            calls.join(processed, "seq", "left_anti").dropDuplicates(["seq"])
        )
        resolved = txn.stage(
            _with_targets(txn, new_calls.drop(*CONTENT_COLUMNS), ids_as_of)
        )
        outcomes = txn.append(CALL_OUTCOMES, _with_outcomes(txn, resolved))
        applied = outcomes.where(F.col("outcome") == "applied")
        tombstones = filter_by_kind(applied, "delete", "dequeue").withColumn(
            "table_name", _target_table_name()
        )
        run_concurrently(
            store.spark,
            lambda: _write_vacancies(txn, applied, new_calls),
            lambda: _write_queue(txn, applied),
            lambda: _write_sources(txn, new_calls),
            lambda: txn.append(REMOVED_ROWS, tombstones),
        )
        return outcomes


def _is_call_kind(*kinds: str) -> Column:
    return F.col("call_kind").isin(*kinds)


def _target_table_name() -> Column:
    return F.when(_is_call_kind("update", "delete"), VACANCIES.name).when(
        _is_call_kind("dequeue"), QUEUE.name
    )


def _with_targets(
    txn: Transaction, calls: DataFrame, ids_as_of: Version | None
) -> DataFrame:
    """Resolve each call's target to its store key, its ``id`` if any, and an ``is_removed`` flag."""
    target_id = F.when(_is_call_kind("dequeue"), F.col("queue_id")).otherwise(
        F.col("vacancy_id")
    )
    calls = calls.withColumns({"table_name": _target_table_name(), "id": target_id})
    targets_row = F.isnotnull("table_name") & F.isnotnull("id")
    by_id = calls.where(targets_row)
    row_key = ["table_name", "id"]

    targets = txn.rows_for(REMOVED_ROWS, by_id, row_key).withColumn(
        "is_removed", F.lit(True)
    )
    for table in (VACANCIES, QUEUE):
        existing = txn.rows_for(
            table, by_id.where(F.col("table_name") == table.name), ["id"]
        )
        if ids_as_of is not None:
            existing = existing.where(F.col("id") <= ids_as_of.last_id(table))
        targets = targets.union(
            existing.select(F.lit(table.name), "id", *STORE_KEY, F.lit(False))
        )

    targets_ad = _is_call_kind("add", "enqueue") & F.isnotnull("web_id")
    by_website = calls.where(~targets_row).join(
        boards(txn.read(SOURCES)), "website", "left"
    )
    by_website = by_website.withColumns(
        {
            "web_source": F.when(
                targets_ad | _is_call_kind(*_SCAN_CALL_KINDS), F.col("web_source")
            ),
            "vacancy_web_id": F.when(
                targets_ad & F.isnotnull("web_source"), F.col("web_id")
            ),
            "is_removed": F.lit(False),
        }
    )
    resolved_id = F.when(targets_row & F.isnotnull("web_source"), F.col("id")).alias(
        "id"
    )
    resolved = by_id.join(targets, row_key, "left").unionByName(by_website)
    return resolved.select(
        "seq", "called_at", "call_kind", *STORE_KEY, resolved_id, "is_removed"
    )


def _with_outcomes(txn: Transaction, calls: DataFrame) -> DataFrame:
    """Add ``outcome`` to resolved calls, based on each ad's first state-changing call of each kind."""
    seq = F.col("seq")
    insert_calls = filter_by_kind(calls, "add", "enqueue")

    def is_after(seq_col: str) -> Column:
        return (seq > F.col(seq_col)).eqNullSafe(True)

    def first_seq(kind: str) -> Column:
        return F.min(F.when(_is_call_kind(kind), seq)).alias(f"{kind}_seq")

    events = calls.where(~F.col("is_removed")).select(*STORE_KEY, "call_kind", "seq")
    for table, state in ((VACANCIES, "was_stored"), (QUEUE, "was_queued")):
        existing = txn.rows_for(table, insert_calls, STORE_KEY)
        events = events.union(existing.select(*STORE_KEY, F.lit(state), F.lit(None)))
    state_flags = (
        F.bool_or(_is_call_kind(state)).alias(state)
        for state in ("was_stored", "was_queued")
    )
    ads = txn.stage(
        events.groupBy(*STORE_KEY).agg(
            *state_flags, first_seq("delete"), first_seq("dequeue")
        )
    )

    is_still_stored = F.col("was_stored") & ~is_after("delete_seq")
    is_still_queued = F.col("was_queued") & ~is_after("dequeue_seq")
    conflicts = {
        "add": is_still_stored,
        "enqueue": is_still_stored | is_after("add_seq") | is_still_queued,
    }
    for kind, has_conflict in conflicts.items():
        eligible = filter_by_kind(calls, kind).join(ads, STORE_KEY).where(~has_conflict)
        ads = txn.stage(
            ads.join(
                eligible.groupBy(*STORE_KEY).agg(first_seq(kind)), STORE_KEY, "left"
            )
        )

    is_applied = (
        _is_call_kind(*_SCAN_CALL_KINDS)
        | (_is_call_kind("update") & ~F.col("is_removed") & ~is_after("delete_seq"))
        | seq.isin(
            *(F.col(f"{kind}_seq") for kind in ("delete", "dequeue", *conflicts))
        )
    )
    outcome = F.when(F.isnull("web_source"), "no_target").when(is_applied, "applied")
    return calls.join(ads, STORE_KEY, "left").withColumn(
        "outcome", outcome.otherwise("ignored")
    )


def _write_vacancies(txn: Transaction, applied: DataFrame, calls: DataFrame) -> None:
    content = calls.select(
        "seq", F.col("called_at").alias("last_checked"), *CONTENT_COLUMNS
    )
    by_id = filter_by_kind(applied, "update", "delete").select(
        "id", *STORE_KEY, "seq", "call_kind"
    )
    latest_updates = filter_by_kind(last_row_per_key(by_id, ["id"], ["seq"]), "update")
    changes = VacancyChanges(
        names=content.join(
            filter_by_kind(applied, "add", "update"), "seq", "left_semi"
        ),
        inserts=filter_by_kind(applied, "add")
        .select(*STORE_KEY, "seq")
        .join(content, "seq"),
        overwrites=txn.stage(latest_updates.join(content, "seq")),
        deletes=filter_by_kind(applied, "delete"),
    )
    apply_vacancy_changes(txn, changes)


def _write_queue(txn: Transaction, applied: DataFrame) -> None:
    new_rows = to_queue_rows(filter_by_kind(applied, "enqueue"), txn.last_id(QUEUE))
    txn.exchange(
        QUEUE, filter_by_kind(applied, "dequeue").select(*QUEUE.address), new_rows
    )


def _write_sources(txn: Transaction, calls: DataFrame) -> None:
    status_cols = _is_call_kind("scan_start").alias("scanning"), F.col(
        "called_at"
    ).alias("status_updated")
    scan_events = filter_by_kind(calls, *_SCAN_CALL_KINDS).select(
        "website", "seq", *status_cols
    )
    latest_events = last_row_per_key(scan_events, ["website"], ["seq"])
    txn.replace(SOURCES, apply_scan_status(txn.read(SOURCES), latest_events))
