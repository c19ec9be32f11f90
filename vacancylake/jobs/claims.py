"""Claim ads for fetch workers. A claim is a timestamp-based lease that expires if a worker dies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.time import timestamp_literal
from vacancylake.jobs.writes import stamp
from vacancylake.operators.freshness import claim, fetch_is_due, refresh_is_due
from vacancylake.operators.keys import filter_by_board
from vacancylake.policy import CLAIM_BATCH_SIZE, DEFAULT_POLICY, SchedulingPolicy
from vacancylake.schemas import QUEUE, SOURCES, VACANCIES, Table
from vacancylake.sources.store import Store

# ``id`` references the claimed row in ``claimed_table``.
CLAIMS = Table(
    "claims",
    {
        "claimed_table": "string",
        "id": "bigint",
        "web_source": "bigint",
        "vacancy_web_id": "string",
        "claim_rank": "int",
        "previous_checked": "timestamp_ntz",
        "claimed_at": "timestamp_ntz",
    },
)


def claim_pending(
    store: Store,
    now: datetime,
    size: int | None = CLAIM_BATCH_SIZE,
    policy: SchedulingPolicy = DEFAULT_POLICY,
    website: str | None = None,
) -> DataFrame:
    """Claim up to ``size`` due queued ads per board, longest-waiting first, and return the claims.

    If ``size`` is None, all due ads are claimed. ``website`` restricts the job to one board.
    """
    return _claim_due_rows(
        store, QUEUE, website, fetch_is_due(now, policy), size, now, checked=now
    )


def claim_stale(
    store: Store,
    now: datetime,
    size: int | None = CLAIM_BATCH_SIZE,
    policy: SchedulingPolicy = DEFAULT_POLICY,
    website: str | None = None,
) -> DataFrame:
    """Claim up to ``size`` stale ads per board, least recently checked first, and return the claims.

    If ``size`` is None, all due ads are claimed. ``website`` restricts the job to one board.
    """
    is_due = refresh_is_due(now, policy)
    return _claim_due_rows(
        store, VACANCIES, website, is_due, size, now, checked=policy.retry_stamp(now)
    )


def _claim_due_rows(
    store: Store,
    table: Table,
    website: str | None,
    is_due: Column,
    size: int | None,
    now: datetime,
    checked: datetime,
) -> DataFrame:
    with store.change() as txn:
        due_rows = filter_by_board(txn.read(table), txn.read(SOURCES), website).where(
            is_due
        )
        claimed_rows = claim(due_rows, size).withColumns(
            {"claimed_table": F.lit(table.name), "claimed_at": timestamp_literal(now)}
        )
        claims = txn.append(CLAIMS, claimed_rows)
        stamp(txn, table, claims, checked)
        return claims
