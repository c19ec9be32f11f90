"""Load claimed ads from their landed payloads: insert queued ads and refresh stale ones."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.time import timestamp_literal
from vacancylake.jobs.landed import (
    LandedLog,
    open_fetch_log,
    open_ocr_log,
    lookup_landed_rows,
)
from vacancylake.jobs.writes import (
    VacancyChanges,
    apply_vacancy_changes,
    append_new_errors,
)
from vacancylake.operators.freshness import claim, fetch_is_due, refresh_is_due
from vacancylake.operators.keys import filter_by_board, with_board_key
from vacancylake.operators.postings import to_postings
from vacancylake.policy import DEFAULT_POLICY, SchedulingPolicy
from vacancylake.runtime import run_concurrently
from vacancylake.schemas import (
    BOARD_KEY,
    QUARANTINE,
    QUEUE,
    SOURCES,
    STORE_KEY,
    VACANCIES,
    Table,
)
from vacancylake.sources.details import decode_details
from vacancylake.sources.store import Transaction, Store
from vacancylake.sources.tables import Landing
from vacancylake.sources.taxonomy import Taxonomy

# One row per claimed ad. ``id`` is a queue id if ``from_queue`` and a vacancy id otherwise.
# ``outcome`` is inserted, already_stored, refreshed, no_payload or the payload's reject reason.
FETCH_OUTCOMES = Table(
    "fetch_outcomes",
    {
        "from_queue": "boolean",
        "id": "bigint",
        "web_source": "bigint",
        "vacancy_web_id": "string",
        "website": "string",
        "outcome": "string",
        "finished_at": "timestamp_ntz",
    },
)

_CLAIM_KEY = ["from_queue", "id"]


def load(
    txn: Transaction,
    landing: Landing,
    taxonomy: Taxonomy,
    now: datetime,
    policy: SchedulingPolicy = DEFAULT_POLICY,
    *,
    queued: DataFrame | None = None,
    stale: DataFrame | None = None,
    digest: bool = False,
) -> DataFrame:
    """Insert the ``queued`` claims, refresh the ``stale`` ones, and return ``fetch_outcomes``.

    Each ad uses its latest payload, valid or not; for a refresh, the payload must be newer than
    the last check. Failures are quarantined, and a failed refresh becomes due again when its claim
    expires. The queue is not modified.

    Latest payloads are looked up in the store's index and in the files not yet indexed. If
    ``digest`` is set, those files are merged into the index first to avoid scanning them twice.
    Payloads of unclaimed ads are filtered out before any shuffle, and the number of Spark jobs does
    not depend on the number of claims.
    """
    fetch_log = open_fetch_log(txn.base, landing)
    ocr_log = open_ocr_log(txn.base, landing)
    if digest:
        fetch_log, ocr_log = run_concurrently(
            txn.spark, partial(fetch_log.catch_up, txn), partial(ocr_log.catch_up, txn)
        )
    claims = _union_claims(txn, queued, stale)
    latest_fetches = fetch_log.newest(_get_claim_keys(txn, queued, stale))
    attempts = _build_fetch_attempts(
        txn, claims, latest_fetches, fetch_log.scan, ocr_log, taxonomy
    )
    postings = attempts.where(F.isnull("reason")).withColumn(
        "last_checked", timestamp_literal(now)
    )
    failures = attempts.where(F.col("outcome") == F.col("reason"))

    inserts = postings.where(F.col("outcome") == "inserted")
    overwrites = postings.where(F.col("outcome") == "refreshed")
    deferrals = failures.where(~F.col("from_queue")), policy.retry_stamp(now)
    changes = VacancyChanges(
        names=postings,
        inserts=None if queued is None else inserts,
        overwrites=None if stale is None else overwrites,
        deferrals=None if stale is None else deferrals,
    )
    outcomes, *_ = run_concurrently(
        txn.spark,
        lambda: txn.append(
            FETCH_OUTCOMES, attempts.withColumn("finished_at", timestamp_literal(now))
        ),
        lambda: apply_vacancy_changes(txn, changes),
        lambda: append_new_errors(txn, QUARANTINE, failures),
    )
    return outcomes


def _union_claims(
    txn: Transaction, queued: DataFrame | None, stale: DataFrame | None
) -> DataFrame:
    """Union queued and stale claims, adding the board key, ``from_queue`` and ``is_stored``."""
    claim_dfs = []
    if queued is not None:
        stored = txn.rows_for(VACANCIES, queued, STORE_KEY)
        stored = stored.select(*STORE_KEY, F.lit(True).alias("is_stored"))
        claim_dfs.append(
            queued.join(stored, STORE_KEY, "left").withColumn("from_queue", F.lit(True))
        )
    if stale is not None:
        claim_dfs.append(
            stale.withColumns({"is_stored": F.lit(True), "from_queue": F.lit(False)})
        )
    columns = ["from_queue", "id", *STORE_KEY, "previous_checked", "is_stored"]
    claims = reduce(DataFrame.union, (df.select(*columns) for df in claim_dfs))
    return with_board_key(claims, txn.read(SOURCES))


def _get_claim_keys(
    txn: Transaction, queued: DataFrame | None, stale: DataFrame | None
) -> DataFrame:
    """Return the board key of every claim. Reusing ``_union_claims`` would recompute its joins."""
    key_dfs = (df.select(*STORE_KEY) for df in (queued, stale) if df is not None)
    return with_board_key(reduce(DataFrame.union, key_dfs), txn.read(SOURCES)).select(
        *BOARD_KEY
    )


def _build_fetch_attempts(
    txn: Transaction,
    claims: DataFrame,
    latest_fetches: DataFrame,
    fetch_scan: DataFrame,
    ocr_log: LandedLog,
    taxonomy: Taxonomy,
) -> DataFrame:
    """Return each claim with its payload parsed as a posting, any reject ``reason`` and ``outcome``."""
    from_queue = F.col("from_queue")
    latest_fetches = latest_fetches.withColumnsRenamed(
        {"website": "board", "web_id": "ad"}
    )
    join_condition = (
        (F.col("website") == F.col("board"))
        & (F.col("web_id") == F.col("ad"))
        & (from_queue | (F.col("fetched_at") > F.col("previous_checked")))
    )
    joined = txn.stage(
        claims.join(latest_fetches, join_condition, "left").drop("board", "ad")
    )
    bodies = lookup_landed_rows(fetch_scan, joined).select("seq", "feed", "body")
    matched = bodies.join(joined, "seq").dropDuplicates(_CLAIM_KEY)
    payloads = matched.unionByName(
        joined.where(F.isnull("seq")), allowMissingColumns=True
    )
    decoded = txn.stage(decode_details(payloads, with_texts=True))

    success_outcome = F.when(from_queue, "inserted").otherwise("refreshed")
    already_stored = F.when(from_queue & F.col("is_stored"), "already_stored")
    return txn.stage(
        to_postings(decoded, ocr_log.newest(decoded), taxonomy, _CLAIM_KEY)
        .withColumn(
            "reason", F.when(F.isnull("seq"), "no_payload").otherwise(F.col("reason"))
        )
        .withColumn("outcome", F.coalesce(already_stored, "reason", success_outcome))
    )


def ingest_pending(
    store: Store,
    landing: Landing,
    taxonomy: Taxonomy,
    now: datetime,
    size: int | None = None,
    policy: SchedulingPolicy = DEFAULT_POLICY,
    website: str | None = None,
) -> DataFrame:
    """Ingest all queued ads that are due, or ``size`` per board, and return the outcomes.

    Failed ads are dequeued too, and are re-enqueued by the next listing scan that includes them.
    If ``website`` is given, only that board is processed.
    """
    with store.change() as txn:
        queue = filter_by_board(txn.read(QUEUE), txn.read(SOURCES), website)
        queued = claim(queue.where(fetch_is_due(now, policy)), size)
        outcomes, _ = run_concurrently(
            store.spark,
            lambda: load(txn, landing, taxonomy, now, policy, queued=queued),
            lambda: txn.delete(QUEUE, queued.select("web_source", "id")),
        )
        return outcomes


def refresh_stale(
    store: Store,
    landing: Landing,
    taxonomy: Taxonomy,
    now: datetime,
    size: int | None = None,
    policy: SchedulingPolicy = DEFAULT_POLICY,
    website: str | None = None,
) -> DataFrame:
    """Refresh all stale ads, or ``size`` per board, and return the outcomes.

    The store indexes each ad's latest fetch, so the next run aggregates only newly landed files.
    If ``website`` is given, only that board's ads are processed.
    """
    with store.change() as txn:
        vacancies = filter_by_board(txn.read(VACANCIES), txn.read(SOURCES), website)
        stale = claim(vacancies.where(refresh_is_due(now, policy)), size)
        return load(txn, landing, taxonomy, now, policy, stale=stale, digest=True)


def insert_claimed(
    store: Store, claims: DataFrame, landing: Landing, taxonomy: Taxonomy, now: datetime
) -> DataFrame:
    """Insert the ads from an earlier ``claim_pending`` once a worker has fetched them.

    Call ``dequeue`` afterwards. If the worker fails in between, its claims expire and the next
    worker finds the ads already stored.
    """
    with store.change() as txn:
        return load(txn, landing, taxonomy, now, queued=claims)


def refresh_claimed(
    store: Store, claims: DataFrame, landing: Landing, taxonomy: Taxonomy, now: datetime
) -> DataFrame:
    """Overwrite the ads from an earlier ``claim_stale`` once a worker has refetched them."""
    with store.change() as txn:
        # Ads deleted since they were claimed must not be reinserted.
        stored = txn.read(VACANCIES, near=claims.select(*VACANCIES.address))
        return load(
            txn, landing, taxonomy, now, stale=claims.join(stored, "id", "left_semi")
        )


def dequeue(store: Store, claims: DataFrame) -> None:
    """Delete queue rows by ``id``, rewriting only the partitions that contain them."""
    with store.change() as txn:
        txn.delete(QUEUE, claims.select("id"))
