"""Collection funnel: whether each listed ad was stored, queued or dropped during ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancylake.operators.keys import boards
from vacancylake.operators.postings import FETCH_ORDER
from vacancylake.schemas import BOARD_KEY, QUEUE, SOURCES, STORE_KEY, VACANCIES
from vacancylake.sources.details import decode_details
from vacancylake.sources.listings import decode_pages, sightings
from vacancylake.sources.tables import TableReader


def collection_funnel(
    read: TableReader, listings: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Return the ad count, share, fetch count and earliest listing time per board and outcome.

    The outcome (``fate``) is the first match among unregistered, stored, queued, no_payload, the
    reject reason of the latest payload, and not_loaded. Each input is deduplicated to one row per
    ad before it is joined.
    """
    listed_ads = sightings(decode_pages(listings)).groupBy(*BOARD_KEY)
    listed_ads = listed_ads.agg(F.min("scan_started").alias("first_listed"))
    fetch_stats = (
        decode_details(payloads)
        .select(*BOARD_KEY, *FETCH_ORDER, "reason")
        .distinct()
        .groupBy(*BOARD_KEY)
        .agg(
            F.count("*").alias("fetches"),
            F.max(F.struct(*FETCH_ORDER, "reason")).alias("newest"),
        )
    )
    stored_keys, queued_keys = (
        read(table).select(*STORE_KEY, F.lit(outcome).alias(outcome)).distinct()
        for table, outcome in ((VACANCIES, "stored"), (QUEUE, "queued"))
    )
    outcome = F.coalesce(
        F.when(F.isnull("web_source"), "unregistered"),
        "stored",
        "queued",
        F.when(F.isnull("newest"), "no_payload"),
        "newest.reason",
        F.lit("not_loaded"),
    )
    return (
        listed_ads.join(fetch_stats, BOARD_KEY, "left")
        .join(boards(read(SOURCES)), "website", "left")
        .withColumn("vacancy_web_id", F.col("web_id"))
        .join(stored_keys, STORE_KEY, "left")
        .join(queued_keys, STORE_KEY, "left")
        .groupBy("website", outcome.alias("fate"))
        .agg(
            F.count("*").alias("ads"),
            (
                F.count("*") / F.sum(F.count("*")).over(Window.partitionBy("website"))
            ).alias("share"),
            F.zeroifnull(F.sum("fetches")).alias("fetches"),
            F.min("first_listed").alias("first_listed"),
        )
    )
