"""Ad churn and delisting, derived from successive listing scans.

Sightings are deduplicated to one per ad and scan before any window function, so a window partition
never has more rows than its board has scans, even if an ad is pinned to many pages.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancylake.functions.ads import is_live
from vacancylake.operators.keys import with_board_key
from vacancylake.runtime import stage
from vacancylake.schemas import BOARD_KEY
from vacancylake.sources.listings import decode_pages, sightings

SCAN_KEY = ["website", "scan_started"]


def _get_listed_ads(pages: DataFrame) -> DataFrame:
    return sightings(pages).select(*BOARD_KEY, "scan_started").distinct()


def _get_complete_scans(pages: DataFrame) -> DataFrame:
    """Return the scans with no unreadable pages. Only these can confirm an ad was not listed."""
    scan_status = pages.groupBy(*SCAN_KEY).agg(
        F.bool_and(F.isnotnull("web_ids")).alias("is_complete")
    )
    return scan_status.where("is_complete").select(*SCAN_KEY)


def scan_churn(listings: DataFrame) -> DataFrame:
    """Return each scan's completeness and counts of ads added and removed since the prior scan."""
    pages = stage(decode_pages(listings), "pages")
    scan_stats = (
        pages.select(
            "seq",
            *SCAN_KEY,
            F.array_size(F.array_compact("web_ids")).alias("sightings"),
        )
        .distinct()
        .groupBy(*SCAN_KEY)
        .agg(
            F.count("*").alias("pages"),
            F.count_if(F.isnull("sightings")).alias("unreadable_pages"),
            F.sum("sightings").alias("sightings"),
        )
    )
    ad_window = Window.partitionBy(*BOARD_KEY).orderBy("scan_started")
    board_window = Window.partitionBy("website").orderBy("scan_started")
    ad_counts_by_last_seen = (
        _get_listed_ads(pages)
        .withColumn("last_seen", F.lag("scan_started").over(ad_window))
        .groupBy(*SCAN_KEY, "last_seen")
        .count()
    )
    retained_count = F.when(
        F.col("last_seen") == F.col("previous_scan"), F.col("count")
    )
    return (
        scan_stats.withColumn("previous_scan", F.lag("scan_started").over(board_window))
        .join(ad_counts_by_last_seen, SCAN_KEY, "left")
        .groupBy(*scan_stats.columns)
        .agg(F.sum("count").alias("ads"), F.sum(retained_count).alias("stayed"))
        .fillna(0)
        .select(
            *SCAN_KEY,
            "pages",
            "unreadable_pages",
            "ads",
            (F.col("sightings") - F.col("ads")).alias("repeated_sightings"),
            (F.col("ads") - F.col("stayed")).alias("appeared"),
            (F.lag("ads", default=0).over(board_window) - F.col("stayed")).alias(
                "vanished"
            ),
        )
    )


def listing_spells(listings: DataFrame) -> DataFrame:
    """Return each run of consecutive complete scans that listed an ad (gaps and islands).

    ``ended_at`` is the first complete scan after the run, if there is one.
    """
    pages = stage(decode_pages(listings), "pages")
    board_window = Window.partitionBy("website").orderBy("scan_started")
    complete_scans = _get_complete_scans(pages).withColumns(
        {
            "scan_no": F.row_number().over(board_window),
            "next_scan": F.lead("scan_started").over(board_window),
        }
    )
    ad_window = Window.partitionBy(*BOARD_KEY)
    return (
        _get_listed_ads(pages)
        .join(complete_scans, SCAN_KEY)
        .withColumn(
            "missed",
            F.col("scan_no") - F.row_number().over(ad_window.orderBy("scan_no")),
        )
        .groupBy(*BOARD_KEY, "missed")
        .agg(
            F.min("scan_started").alias("first_scan"),
            F.max("scan_started").alias("last_scan"),
            F.count("*").alias("scans"),
            F.max_by("next_scan", "scan_no").alias("ended_at"),
        )
        .select(
            *BOARD_KEY,
            F.row_number().over(ad_window.orderBy("missed")).alias("spell_no"),
            "first_scan",
            "last_scan",
            "scans",
            "ended_at",
        )
    )


def delisted_vacancies(
    vacancies: DataFrame, sources: DataFrame, listings: DataFrame, now: datetime
) -> DataFrame:
    """Find live ads published by their board's latest complete scan but not listed in or since."""
    pages = stage(decode_pages(listings), "pages")
    latest_scan = F.max("scan_started")
    latest_complete_scans = (
        _get_complete_scans(pages)
        .groupBy("website")
        .agg(latest_scan.alias("checked_scan"))
    )
    last_listed = (
        sightings(pages).groupBy(*BOARD_KEY).agg(latest_scan.alias("last_listed"))
    )
    return (
        with_board_key(vacancies.where(is_live(now)), sources)
        .join(last_listed, BOARD_KEY, "left")
        .join(latest_complete_scans, "website")
        .where(F.col("published") <= F.col("checked_scan"))
        .where(F.isnull("last_listed") | (F.col("last_listed") < F.col("checked_scan")))
        .select(
            F.col("id").alias("vacancy_id"),
            "website",
            "vacancy_web_id",
            "checked_scan",
            "last_listed",
        )
    )
