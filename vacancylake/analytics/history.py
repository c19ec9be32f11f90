"""Ad change history, rebuilt from fetched payloads because the store keeps only current state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.operators.checksums import digest
from vacancylake.operators.postings import (
    FETCH_ORDER,
    described_ads,
    group_fetches_into_runs,
)
from vacancylake.operators.timelines import as_of_join, even_slots
from vacancylake.schemas import BOARD_KEY, FACT_COLUMNS
from vacancylake.sources.details import decode_valid_ads
from vacancylake.sources.listings import decode_pages, sightings


def vacancy_history(payloads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of each ad.

    A version is a run of consecutive valid fetches that match on all ten fact columns, and is valid
    until the next one starts. A change to the description alone does not create a new version.
    """
    return group_fetches_into_runs(
        payloads, decode_valid_ads(payloads), F.struct(*FACT_COLUMNS)
    ).select(
        *BOARD_KEY,
        F.col("run_no").cast("int").alias("version_no"),
        F.col("first.fetched_at").alias("valid_from"),
        F.col("next.fetched_at").alias("valid_to"),
        F.col("length").alias("fetches"),
        "value.*",
    )


def salary_revisions(payloads: DataFrame) -> DataFrame:
    """Return how often, and by what ratio, each employer raised or cut an ad's maximum salary.

    Adding a salary, removing it or changing its pay period does not count as a revision.
    """
    pay_cols = ["salary_max", "is_hourly_rate"]
    runs = group_fetches_into_runs(
        payloads,
        decode_valid_ads(payloads),
        F.struct(*pay_cols),
        [*pay_cols, "employer_name"],
    )
    old_pay = F.col("value.salary_max")
    new_pay = F.col("next.salary_max")
    is_same_period = F.col("value.is_hourly_rate").eqNullSafe(
        F.col("next.is_hourly_rate")
    )
    return (
        runs.where(
            (old_pay > 0)
            & (new_pay > 0)
            & is_same_period
            & F.isnotnull("next.employer_name")
        )
        .groupBy("next.employer_name")
        .agg(
            F.count_distinct(*BOARD_KEY).alias("revised_ads"),
            F.count_if(new_pay > old_pay).alias("raises"),
            F.count_if(new_pay < old_pay).alias("cuts"),
            F.avg(new_pay / old_pay).alias("mean_ratio"),
            F.max(new_pay / old_pay).alias("max_ratio"),
        )
    )


def refresh_yield(payloads: DataFrame, attachments: DataFrame) -> DataFrame:
    """Return the share of refetches that changed an ad, by board and days since the last fetch.

    A change is any difference in the fact columns or description. The result shows which boards
    could be refreshed less often and which go stale too quickly. Each fetch's content is hashed
    first, so only the digest goes through the sort.
    """
    ads_with_descriptions = described_ads(payloads, attachments)
    fetches = ads_with_descriptions.withColumn(
        "content", digest(*FACT_COLUMNS, "description")
    )
    # Grouping by seq makes each fetch its own run, which pairs it with the next fetch.
    fetch_pairs = group_fetches_into_runs(
        payloads, fetches, F.col("seq"), ["content"]
    ).dropna(subset="next")
    interval_days = F.extract(
        F.lit("DAY"), F.col("next.fetched_at") - F.col("first.fetched_at")
    )
    return (
        fetch_pairs.groupBy("website", interval_days.alias("days_waited"))
        .agg(
            F.count("*").alias("refetches"),
            F.count_if(F.col("next.content") != F.col("first.content")).alias(
                "changed"
            ),
        )
        .withColumn("change_share", F.col("changed") / F.col("refetches"))
    )


def sightings_as_of(listings: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return each ad in each scan with its title, salary and expiry as of the scan's start."""
    listed_ads = sightings(decode_pages(listings))
    snapshots = decode_valid_ads(payloads).select(
        *BOARD_KEY, *FETCH_ORDER, "title", "salary_max", "expires"
    )
    time_bucket = even_slots(payloads.select(F.col("fetched_at").alias("scan_started")))
    return as_of_join(
        listed_ads, snapshots, BOARD_KEY, "scan_started", FETCH_ORDER, time_bucket
    ).select(
        *BOARD_KEY,
        "scan_started",
        F.col("match.seq").alias("payload_seq"),
        "match.fetched_at",
        "match.title",
        "match.salary_max",
        "match.expires",
    )
