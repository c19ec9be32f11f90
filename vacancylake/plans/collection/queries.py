"""Queries that run a collection job on a scratch store and report on its output."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake.functions.ads import flatten_summary, summary
from vacancylake.functions.time import timestamp_literal
from vacancylake.jobs import arrivals, claims, landed, loading
from vacancylake.jobs import boards as board_jobs
from vacancylake.jobs.backfill import backfill_image_texts
from vacancylake.jobs.cycle import CycleReport, run_cycle
from vacancylake.jobs.integrity import check_integrity
from vacancylake.operators.keys import boards, with_board_key
from vacancylake.plans import inputs
from vacancylake.plans.inputs import NOW
from vacancylake.schemas import (
    BOARD_KEY,
    FACT_COLUMNS,
    QUEUE,
    SOURCES,
    STORE_KEY,
    VACANCIES,
)
from vacancylake.sources.bodies import FLAT_FEED, NESTED_FEED
from vacancylake.sources.store import Store
from vacancylake.sources.tables import Landing

SERVED_BOARD = "alder-jobs.example"


def nested_board_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full cycle for the nested-feed boards, and return their ads with each outcome."""
    return _run_board_cycle(spark, data_dir, NESTED_FEED)


def flat_board_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full cycle for the flat-feed boards, and return their ads with each outcome."""
    return _run_board_cycle(spark, data_dir, FLAT_FEED)


def _run_board_cycle(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    store = inputs.create_seeded_store(spark, data_dir)
    report = run_cycle(
        store, Landing.under(data_dir), inputs.taxonomy(spark, data_dir), NOW, feed
    )
    return (
        inputs.named_vacancies(store)
        .join(report.boards, "web_source")
        .join(_get_cycle_outcomes(report), STORE_KEY, "left")
        .select(
            "website", F.col("vacancy_web_id").alias("web_id"), *_post_cycle_columns()
        )
    )


def single_board_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a board while another worker has claims on it, and return all ads and queue rows."""
    store = inputs.create_seeded_store(spark, data_dir)
    taxonomy = inputs.taxonomy(spark, data_dir)
    claims.claim_pending(store, NOW, website=SERVED_BOARD)
    claims.claim_stale(store, NOW, website=SERVED_BOARD)
    report = run_cycle(
        store, Landing.under(data_dir), taxonomy, NOW, website=SERVED_BOARD
    )

    reserved = store.read(claims.CLAIMS).select(
        F.col("claimed_table").alias("table_name"),
        *STORE_KEY,
        F.lit("reserved").alias("outcome"),
    )
    changed = _get_cycle_outcomes(report).withColumn(
        "table_name", F.lit(VACANCIES.name)
    )
    queue = store.read(QUEUE).withColumn("table_name", F.lit(QUEUE.name))
    return (
        inputs.named_vacancies(store)
        .withColumn("table_name", F.lit(VACANCIES.name))
        .unionByName(queue, allowMissingColumns=True)
        .join(reserved.unionByName(changed), ["table_name", *STORE_KEY], "left")
        .select("table_name", *STORE_KEY, *_post_cycle_columns())
    )


def _get_cycle_outcomes(report: CycleReport) -> DataFrame:
    """Return the ``outcome`` of each ad that a cycle changed: inserted, refreshed or deferred."""
    outcome = F.col("outcome")
    changes = report.outcomes.where(~F.col("from_queue") | (outcome == "inserted"))
    cycle_outcome = F.when(outcome.isin("inserted", "refreshed"), outcome).otherwise(
        "deferred"
    )
    return changes.select(*STORE_KEY, cycle_outcome.alias("outcome"))


def _post_cycle_columns() -> list[Column | str]:
    outcome = F.coalesce("outcome", F.lit("untouched")).alias("outcome")
    return [
        "id",
        outcome,
        "last_checked",
        *FACT_COLUMNS,
        *flatten_summary("programming_languages"),
    ]


def discover_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue new ads listed by the boards that are due for a scan, and return the full queue."""
    store = inputs.create_seeded_store(spark, data_dir)
    before = store.current()
    board_jobs.discover_listings(store, Landing.under(data_dir), NOW)
    return store.read(QUEUE).select(
        *STORE_KEY, "id", "last_checked", inputs.is_new(before, QUEUE)
    )


def ingest_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all due queue rows, and return each one's outcome with the inserted ad, if any."""
    store = inputs.create_seeded_store(spark, data_dir)
    taxonomy = inputs.taxonomy(spark, data_dir)
    outcomes = loading.ingest_pending(store, Landing.under(data_dir), taxonomy, NOW)
    ingested = inputs.named_vacancies(store).where(
        F.col("last_checked") == timestamp_literal(NOW)
    )
    return (
        outcomes.withColumnRenamed("id", "queue_id")
        .join(
            ingested.withColumn("outcome", F.lit("inserted")),
            [*STORE_KEY, "outcome"],
            "left",
        )
        .select(
            "queue_id",
            "website",
            F.col("vacancy_web_id").alias("web_id"),
            "outcome",
            "last_checked",
            *FACT_COLUMNS,
            "description",
            *flatten_summary("programming_languages"),
        )
    )


def refresh_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every stale ad, and return each one's current state and outcome."""
    store = inputs.create_seeded_store(spark, data_dir)
    taxonomy = inputs.taxonomy(spark, data_dir)
    outcomes = loading.refresh_stale(store, Landing.under(data_dir), taxonomy, NOW)
    content_columns = [
        *FACT_COLUMNS,
        "description",
        *flatten_summary("programming_languages"),
    ]
    claimed = inputs.named_vacancies(store).join(outcomes.select("id", "outcome"), "id")
    return claimed.select("id", "outcome", "last_checked", *content_columns)


def fetch_worker_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one worker iteration: claim and process twenty queued and twenty stale ads per board."""
    store = inputs.create_seeded_store(spark, data_dir)
    taxonomy = inputs.taxonomy(spark, data_dir)
    landing = Landing.under(data_dir)
    queued = claims.claim_pending(store, NOW)
    stale = claims.claim_stale(store, NOW)
    loading.insert_claimed(store, queued, landing, taxonomy, NOW)
    loading.dequeue(store, queued)
    loading.refresh_claimed(store, stale, landing, taxonomy, NOW)

    version = store.current()
    queue = with_board_key(version.read(QUEUE), version.read(SOURCES))
    return (
        join_outcomes_with_ads(store, version.read(loading.FETCH_OUTCOMES))
        .drop("id")
        .join(
            queue.select(*BOARD_KEY, F.lit(True).alias("is_queued")), BOARD_KEY, "left"
        )
        .fillna({"is_queued": False})
    )


def join_outcomes_with_ads(store: Store, outcomes: DataFrame) -> DataFrame:
    """Left-join ``fetch_outcomes`` rows to the current state of their ads in the store."""
    stage = F.when(F.col("from_queue"), "ingest").otherwise("refresh").alias("stage")
    content_columns = [
        *FACT_COLUMNS,
        "description",
        *flatten_summary("programming_languages"),
    ]
    return (
        outcomes.drop("id")
        .join(inputs.named_vacancies(store), STORE_KEY, "left")
        .withColumnRenamed("vacancy_web_id", "web_id")
        .select(*BOARD_KEY, stage, "outcome", "id", "last_checked", *content_columns)
    )


def newest_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the latest-fetches table from landed payloads, and return each ad's latest fetch."""
    store = inputs.create_empty_store(spark)
    with store.change() as transaction:
        landed.open_fetch_log(transaction.base, Landing.under(data_dir)).catch_up(
            transaction
        )
    return (
        store.read(landed.LATEST_FETCHES.table)
        .select(*BOARD_KEY, "newest.*")
        .drop("file")
    )


def backfill_attachment_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving image text into the stored ads, and return all ads."""
    store = inputs.create_seeded_store(spark, data_dir)
    taxonomy = inputs.taxonomy(spark, data_dir)
    outcomes = backfill_image_texts(store, Landing.under(data_dir), taxonomy)
    ads = store.read(VACANCIES).join(
        outcomes.select("id", "file_id", "outcome"), "id", "left"
    )
    return ads.select(
        F.col("id").alias("vacancy_id"),
        "file_id",
        F.coalesce("outcome", F.lit("no_image")).alias("outcome"),
        "last_checked",
        "title",
        "description",
        *flatten_summary(),
    )


def resume_interrupted_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover from a worker that stored its ads but stopped before dequeuing them.

    A second worker resumes from the persisted store once the claims have expired. The result
    shows, for each original queue row, that no ad was lost or duplicated.
    """
    landing = Landing.under(data_dir)
    taxonomy = inputs.taxonomy(spark, data_dir)
    interrupted_store = inputs.create_seeded_store(spark, data_dir)
    before = interrupted_store.current()
    loading.insert_claimed(
        interrupted_store,
        claims.claim_pending(interrupted_store, NOW, None),
        landing,
        taxonomy,
        NOW,
    )

    store = Store(spark, interrupted_store.folder)
    resumed_at = NOW + timedelta(hours=2)
    claimed = claims.claim_pending(store, resumed_at, None)
    loading.insert_claimed(store, claimed, landing, taxonomy, resumed_at)
    loading.dequeue(store, claimed)
    after = store.current()
    check_integrity(after, inherited_from=before)

    claim_counts = after.read(claims.CLAIMS).groupBy("id").count()
    still_queued = after.read(QUEUE).select("id", F.lit(True).alias("queued"))
    run_no = F.when(F.col("finished_at") == timestamp_literal(NOW), 1).otherwise(2)
    inserted = after.read(loading.FETCH_OUTCOMES).where(F.col("outcome") == "inserted")
    stored_counts = (
        after.read(VACANCIES)
        .join(before.read(QUEUE), STORE_KEY, "left_semi")
        .groupBy(*STORE_KEY)
        .agg(F.count("*").alias("copies"), F.max("last_checked").alias("last_checked"))
    )
    return (
        before.read(QUEUE)
        .drop("last_checked")
        .join(claim_counts, "id", "left")
        .join(still_queued, "id", "left")
        .join(inserted.select("id", run_no.alias("inserted_in_run")), "id", "left")
        .join(stored_counts, STORE_KEY, "left")
        .select(
            F.col("id").alias("queue_id"),
            *STORE_KEY,
            F.zeroifnull("count").cast("int").alias("times_claimed"),
            F.isnotnull("queued").alias("still_queued"),
            F.zeroifnull("copies").alias("stored_copies"),
            "inserted_in_run",
            "last_checked",
        )
    )


def bootstrap_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a store from the landed payloads alone, and return summary counts per board."""
    store = inputs.create_empty_store(spark)
    arrivals.bootstrap_store(
        store, Landing.under(data_dir), inputs.taxonomy(spark, data_dir)
    )
    version = store.current()
    queue_counts = (
        version.read(QUEUE).groupBy("web_source").agg(F.count("*").alias("queued_ads"))
    )
    vacancy_stats = (
        version.read(VACANCIES)
        .groupBy("web_source")
        .agg(
            F.count("*").alias("stored_ads"),
            F.count_distinct("employer").alias("employers"),
            F.count_distinct("country").alias("countries"),
            F.count_distinct("city").alias("cities"),
            F.count_if("remote").alias("remote_ads"),
            F.count_if(F.size(summary("programming_languages")) > 0).alias(
                "tagged_ads"
            ),
            F.max("published").alias("latest_published"),
        )
    )
    return (
        boards(version.read(SOURCES))
        .join(queue_counts, "web_source", "left")
        .join(vacancy_stats, "web_source", "left")
        .drop("web_source")
        .fillna(0)
    )


def register_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register every board seen in the landed payloads, and return all sources."""
    store = inputs.create_seeded_store(spark, data_dir)
    before = store.current()
    board_jobs.register_sources(store, Landing.under(data_dir))
    state_columns = ["scanning", "status_updated", "rescan_seconds", "scanning_seconds"]
    return store.read(SOURCES).select(
        "website", "id", *state_columns, inputs.is_new(before, SOURCES)
    )


def claim_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim queued ads for two workers at the same timestamp, showing the claims are disjoint."""
    store = inputs.create_seeded_store(spark, data_dir)
    first_claim, second_claim = (
        claims.claim_pending(store, NOW).withColumn("claim_no", F.lit(claim_no))
        for claim_no in (1, 2)
    )
    claimed = first_claim.union(second_claim).join(
        store.read(QUEUE).select("id", "last_checked"), "id"
    )
    return claimed.select(
        F.col("id").alias("db_id"),
        *STORE_KEY,
        "claim_no",
        "previous_checked",
        "last_checked",
    )


def claim_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim each board's stalest ads for a refresh, and return them with their new timestamps."""
    store = inputs.create_seeded_store(spark, data_dir)
    claimed = claims.claim_stale(store, NOW)
    return claimed.join(
        store.read(VACANCIES).select("id", "last_checked"), "id"
    ).select(
        F.col("id").alias("db_id"),
        *STORE_KEY,
        "claim_rank",
        "previous_checked",
        "last_checked",
    )
