"""The collection cycle: discover new ads, ingest the queue and refresh stale ads."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.jobs.boards import discover, get_landed_boards
from vacancylake.jobs.loading import load
from vacancylake.operators.freshness import claim, fetch_is_due, refresh_is_due
from vacancylake.operators.keys import boards
from vacancylake.policy import DEFAULT_POLICY, SchedulingPolicy
from vacancylake.runtime import run_concurrently, stage
from vacancylake.schemas import QUEUE, SOURCES, VACANCIES
from vacancylake.sources.store import Store
from vacancylake.sources.tables import Landing
from vacancylake.sources.taxonomy import Taxonomy


@dataclass(frozen=True)
class CycleReport:
    """The boards a cycle processed, as ``(web_source, website)``, and its fetch outcomes."""

    boards: DataFrame
    outcomes: DataFrame


def run_cycle(
    store: Store,
    landing: Landing,
    taxonomy: Taxonomy,
    now: datetime,
    feed: str | None = None,
    policy: SchedulingPolicy = DEFAULT_POLICY,
    website: str | None = None,
) -> CycleReport:
    """Update all boards from their landed payloads, optionally filtered by ``feed`` or ``website``.

    Newly listed ads are stored in the same run. All tables are committed atomically at the end, so
    an interrupted run leaves the store unchanged and a retry writes the same rows and ids.
    """
    with store.change() as txn:
        sources = txn.read(SOURCES)
        if website is not None:
            sources = sources.where(F.col("website") == website)
        if feed is not None:
            feed_boards = get_landed_boards(store, landing).where(F.col("feed") == feed)
            sources = stage(sources.join(feed_boards, "website", "left_semi"), "boards")
        selected_boards = boards(sources)
        run_concurrently(
            store.spark, taxonomy.check, lambda: discover(txn, sources, landing, now)
        )

        # Safe to collect: one id per board. Filtering on literals enables partition pruning.
        is_selected = F.col("web_source").isin(
            [board.web_source for board in selected_boards.collect()]
        )
        queue, vacancies = (
            txn.read(table).where(is_selected) for table in (QUEUE, VACANCIES)
        )
        queued = claim(queue.where(fetch_is_due(now, policy)))
        stale = claim(vacancies.where(refresh_is_due(now, policy)))
        outcomes, _ = run_concurrently(
            store.spark,
            lambda: load(
                txn,
                landing,
                taxonomy,
                now,
                policy,
                queued=queued,
                stale=stale,
                digest=True,
            ),
            lambda: txn.delete(QUEUE, queued.select("web_source", "id")),
        )
        return CycleReport(selected_boards, outcomes)
