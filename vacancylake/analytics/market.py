"""Job market aggregates by employer, location, board and day."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancylake.functions.ads import (
    ALL,
    is_live,
    monthly_pay,
    coalesce_unknown,
    skills,
)
from vacancylake.operators.dimensions import (
    CITY,
    COUNTRY,
    EMPLOYER,
    with_dimension_names,
)
from vacancylake.operators.keys import boards
from vacancylake.operators.ranking import (
    exact_quantiles,
    top_items_per_key,
    top_n_per_key,
    value_counts,
)
from vacancylake.schemas import EMPLOYERS, SOURCES, VACANCIES
from vacancylake.sources.tables import TableReader


def top_employers_by_city(
    read: TableReader, now: datetime, count: int = 5
) -> DataFrame:
    """Return the employers with the most live ads in each city, and their share of its ads."""
    live_ad_counts = (
        read(VACANCIES)
        .where(is_live(now))
        .groupBy("city", "employer")
        .agg(F.count("*").alias("live_ads"))
        .join(EMPLOYER.lookup(read), "employer")
    )
    city_totals = live_ad_counts.groupBy("city").agg(
        F.sum("live_ads").alias("city_ads")
    )
    return (
        top_n_per_key(live_ad_counts, ["city"], [F.desc("live_ads"), "employer"], count)
        .join(city_totals, "city")
        .join(CITY.lookup(read), "city")
        .select(
            F.col("city").alias("city_id"),
            "rank_no",
            "city_name",
            F.col("employer").alias("employer_id"),
            "employer_name",
            "live_ads",
            (F.col("live_ads") / F.col("city_ads")).alias("city_share"),
        )
    )


def employer_profiles(read: TableReader, now: datetime) -> DataFrame:
    """Return ad and board counts, median pay and the top three skills for each employer.

    Employers without ads are included.
    """
    vacancies = read(VACANCIES).dropna(subset="employer")
    ad_stats = vacancies.groupBy("employer").agg(
        F.count("*").alias("ads"),
        F.count_if(is_live(now)).alias("live_ads"),
        F.count_distinct("web_source").alias("boards"),
        F.min("published").alias("first_published"),
        F.max("published").alias("last_published"),
        F.avg(F.col("remote").cast("int")).alias("remote_share"),
    )
    pay_counts = value_counts(vacancies, ["employer"], monthly_pay())
    medians = exact_quantiles(pay_counts, ["employer"], {"median_pay": 0.5}).drop(
        "size", "mean"
    )
    employer_skills = vacancies.select("employer", F.explode(skills()).alias("skill"))
    top_skills = top_items_per_key(
        employer_skills.groupBy("employer", "skill").count(), "employer", "skill", 3
    )
    return (
        read(EMPLOYERS)
        .select(F.col("id").alias("employer"))
        .join(ad_stats, "employer", "left")
        .join(medians, "employer", "left")
        .join(top_skills, "employer", "left")
        .fillna({"ads": 0, "live_ads": 0, "boards": 0, "top_items": ""})
        .withColumnsRenamed({"employer": "employer_id", "top_items": "top_skills"})
    )


def market_cube(read: TableReader) -> DataFrame:
    """Build a cube of ads, employers and mean pay by board, country, quarter and remote flag."""
    published_date = F.col("published").cast("date")
    dimensions = {
        "website": F.col("website"),
        "country_code": F.col("country_code"),
        "published_quarter": F.concat(
            F.year(published_date), F.lit("-Q"), F.quarter(published_date)
        ),
        "remote": F.col("remote"),
    }
    # Pre-aggregate per employer, because the cube expands each row into 16 grouping sets.
    employer_totals = (
        with_dimension_names(read(VACANCIES), read, [COUNTRY])
        .join(boards(read(SOURCES)), "web_source", "left")
        .withColumn("pay", monthly_pay())
        .groupBy(
            *(
                coalesce_unknown(value).alias(name)
                for name, value in dimensions.items()
            ),
            "employer",
        )
        .agg(
            F.count("*").alias("ads"),
            F.count("pay").alias("paid"),
            F.sum("pay").alias("pay"),
        )
    )
    return (
        employer_totals.cube(*dimensions)
        .agg(
            F.sum("ads").alias("ads"),
            F.count_distinct("employer").alias("employers"),
            F.sum("paid").alias("paid_ads"),
            F.try_divide(F.sum("pay"), F.sum("paid")).alias("mean_pay"),
        )
        .fillna(ALL, list(dimensions))
    )


def open_vacancies_daily(vacancies: DataFrame, last_day: date) -> DataFrame:
    """Count the open ads on each board for every day up to ``last_day``.

    The count is a running sum of open and close events, so the cost per ad is independent of its
    lifetime and the window functions process one row per board and day.
    """
    daily_events = (
        vacancies.where(F.col("expires") >= F.col("published"))
        .unpivot("web_source", ["published", "expires"], "event", "moment")
        .groupBy("web_source", F.col("moment").cast("date").alias("calendar_day"))
        .agg(
            F.count_if(F.col("event") == "published").alias("opened"),
            F.count_if(F.col("event") == "expires").alias("closed"),
        )
        .where(F.col("calendar_day") <= last_day)
    )
    board_window = Window.partitionBy("web_source").orderBy("calendar_day")
    gap_end = F.coalesce(
        F.date_sub(F.lead("calendar_day").over(board_window), 1), F.lit(last_day)
    )
    is_event_day = F.col("days_since") == 0
    gap_filled = (
        daily_events.withColumn("days", F.sequence("calendar_day", gap_end))
        .select("web_source", "opened", "closed", F.posexplode("days"))
        .withColumnsRenamed({"pos": "days_since", "col": "calendar_day"})
        .withColumns(
            {
                name: F.when(is_event_day, F.col(name)).otherwise(0)
                for name in ("opened", "closed")
            }
        )
    )
    # An ad still counts as open on the day it closes.
    open_ads = F.sum(F.col("opened") - F.col("closed")).over(board_window) + F.col(
        "closed"
    )
    return (
        gap_filled.withColumn("open_ads", open_ads)
        .withColumn(
            "mean_open_7_days", F.avg("open_ads").over(board_window.rowsBetween(-6, 0))
        )
        .select(
            "web_source",
            "calendar_day",
            "open_ads",
            "opened",
            "closed",
            "mean_open_7_days",
        )
    )
