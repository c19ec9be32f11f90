"""Ingest payloads on arrival, without scheduling or claims.

The resulting store is independent of batch boundaries and batch order, so the same logic serves
both as the streaming micro-batch handler and for bootstrapping a store from a full archive.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.jobs.boards import register
from vacancylake.jobs.integrity import check_integrity
from vacancylake.jobs.writes import (
    VacancyChanges,
    apply_vacancy_changes,
    append_new_errors,
)
from vacancylake.operators.freshness import to_queue_rows
from vacancylake.operators.keys import boards
from vacancylake.operators.postings import FETCH_ORDER, readings_for, to_postings
from vacancylake.runtime import run_concurrently, repartition_small_scan
from vacancylake.schemas import (
    BOARD_KEY,
    CONTENT_COLUMNS,
    CONTENT_FIELDS,
    FACT_COLUMNS,
    QUARANTINE,
    QUEUE,
    SOURCES,
    STORE_KEY,
    VACANCIES,
    Table,
    hash_range_key,
)
from vacancylake.sources.details import TEXT_COLUMNS, decode_details, rejected
from vacancylake.sources.listings import decode_pages, sightings
from vacancylake.sources.store import Transaction, Store
from vacancylake.sources.tables import Landing
from vacancylake.sources.taxonomy import Taxonomy

# The latest valid posting of each ad that was fetched before it appeared in any listing.
UNLISTED_POSTINGS = Table(
    "unlisted_postings",
    {
        "website": "string",
        "web_id": "string",
        "fetched_at": "timestamp_ntz",
        "seq": "bigint",
        **CONTENT_FIELDS,
    },
    ranges=hash_range_key(*BOARD_KEY),
)


def union_arrivals(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Union listings and details (batch or streaming); ``fetch`` is null for listing rows."""
    fetch = F.struct(
        *FETCH_ORDER, "http_status", "reason", "body", *FACT_COLUMNS, *TEXT_COLUMNS
    )
    fetched = decode_details(details, with_texts=True).select(
        *BOARD_KEY, fetch.alias("fetch")
    )
    listed = sightings(decode_pages(listings)).select(*BOARD_KEY)
    return fetched.unionByName(listed, allowMissingColumns=True)


def apply_arrivals(
    txn: Transaction,
    batch: DataFrame,
    get_ocr_texts: Callable[[DataFrame], DataFrame],
    taxonomy: Taxonomy,
) -> None:
    """Apply a batch of ``union_arrivals`` rows to the store.

    A known ad (stored, queued or listed by a registered board) is upserted from its latest valid
    payload, or queued until one arrives. The payload of an unknown ad is buffered until the ad
    appears in a listing. Store reads are pruned to the partitions that match the batch's keys.
    ``get_ocr_texts`` looks up the OCR text for the given ads.
    """
    ads = txn.stage(_deduplicate_arrivals(batch))
    postings = txn.stage(
        to_postings(ads, get_ocr_texts(ads), taxonomy, [*BOARD_KEY, "seq"])
    )
    planned_actions = txn.stage(_plan_actions(txn, postings.where(F.isnull("reason"))))

    def filter_by_action(*actions: str) -> DataFrame:
        return planned_actions.where(F.col("action").isin(*actions))

    def update_queue() -> None:
        new_queue_rows = to_queue_rows(filter_by_action("queue"), txn.last_id(QUEUE))
        completed_keys = filter_by_action("insert", "refresh").select(*STORE_KEY)
        txn.exchange(QUEUE, completed_keys, new_queue_rows)

    changes = VacancyChanges(
        filter_by_action("insert", "refresh"),
        filter_by_action("insert"),
        overwrites=filter_by_action("refresh"),
    )
    run_concurrently(
        txn.spark,
        lambda: apply_vacancy_changes(txn, changes),
        update_queue,
        lambda: txn.exchange(
            UNLISTED_POSTINGS,
            planned_actions.select(*BOARD_KEY),
            filter_by_action("hold"),
        ),
        lambda: append_new_errors(txn, QUARANTINE, rejected(postings)),
    )


def _deduplicate_arrivals(batch: DataFrame) -> DataFrame:
    """Return distinct rejected fetches, plus each ad's latest valid fetch and ``is_listed``."""
    reject_seq = F.when(F.isnotnull("fetch.reason"), F.col("fetch.seq"))
    return (
        batch.groupBy(*BOARD_KEY, reject_seq)
        .agg(
            F.bool_or(F.isnull("fetch")).alias("is_listed"),
            F.max("fetch").alias("fetch"),
        )
        .select(*BOARD_KEY, "is_listed", "fetch.*")
    )


def _plan_actions(txn: Transaction, postings: DataFrame) -> DataFrame:
    """Return each ad that requires a write, with its latest posting and the ``action`` to take."""
    posting = F.when(F.isnotnull("seq"), F.struct(*FETCH_ORDER, *CONTENT_COLUMNS))
    ads = postings.join(boards(txn.read(SOURCES)), "website", "left")
    ads = ads.withColumn("vacancy_web_id", F.col("web_id"))
    unlisted = txn.rows_for(UNLISTED_POSTINGS, postings, BOARD_KEY)
    # Filter by web id only, so the batch remains a plain scan whose size Spark knows.
    web_ids = postings.withColumnRenamed("web_id", "vacancy_web_id")
    stored, queued = (
        txn.rows_for(t, web_ids, ["vacancy_web_id"]) for t in (VACANCIES, QUEUE)
    )
    return (
        ads.join(unlisted.select(*BOARD_KEY, posting.alias("held")), BOARD_KEY, "left")
        .withColumn("posting", F.greatest(posting, "held"))
        .select(*BOARD_KEY, *STORE_KEY, "is_listed", "posting.*")
        .join(
            stored.select(*STORE_KEY, "id", "last_checked", "content_seq"),
            STORE_KEY,
            "left",
        )
        .join(
            queued.select(*STORE_KEY, F.col("id").alias("queue_id")), STORE_KEY, "left"
        )
        .withColumns({"action": _action_expr(), "last_checked": F.col("fetched_at")})
        .where(F.isnotnull("action"))
        .drop("is_listed", "content_seq", "queue_id")
    )


def _action_expr() -> Column:
    has_posting = F.isnotnull("seq")
    is_queued = F.isnotnull("queue_id")
    is_known = is_queued | (F.col("is_listed") & F.isnotnull("web_source"))
    fetched_at = F.col("fetched_at")
    last_checked = F.col("last_checked")
    is_newer = (
        last_checked.isNull()
        | (fetched_at > last_checked)
        | ((fetched_at == last_checked) & (F.col("seq") > F.col("content_seq")))
    )
    return (
        F.when(F.isnotnull("id"), F.when(has_posting & is_newer, "refresh"))
        .when(has_posting, F.when(is_known, "insert").otherwise("hold"))
        .when(is_known & ~is_queued, "queue")
    )


def bootstrap_store(store: Store, archive: Landing, taxonomy: Taxonomy) -> None:
    """Populate an empty store from a payload archive, for an initial load or disaster recovery.

    Every board with a listing page is registered as a source. The transaction commits only if the
    integrity checks pass.
    """
    if store.current().number:
        raise ValueError(f"{store.folder} already holds a store")
    spark = store.spark
    listings = archive.read_listings(spark)
    details = archive.read_details(spark)
    attachments = archive.read_attachments(spark)
    with store.change() as txn:
        run_concurrently(spark, taxonomy.check, lambda: register(txn, listings))
        arrivals = union_arrivals(
            repartition_small_scan(listings, "seq"),
            repartition_small_scan(details, "seq"),
        )
        apply_arrivals(
            txn, arrivals, partial(readings_for, attachments=attachments), taxonomy
        )
        check_integrity(txn)
