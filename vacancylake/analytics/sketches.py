"""Approximate aggregates for dashboards, computed from fixed-size, mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.ads import ALL, monthly_pay, coalesce_unknown
from vacancylake.functions.text import title_key
from vacancylake.functions.time import month_start
from vacancylake.operators.dimensions import COUNTRY, with_dimension_names
from vacancylake.schemas import BOARD_KEY, VACANCIES
from vacancylake.sources.listings import decode_distinct_pages, sightings
from vacancylake.sources.tables import TableReader

# 2**15 registers give a HyperLogLog sketch a standard error of about 0.6%.
_HLL_BITS = 15

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

# With this many counters, the error in a title's count is at most 0.04% of all ads.
_TITLE_COUNTERS = 10_000


def weekly_listing_sketches(listings: DataFrame) -> DataFrame:
    """Return the exact sighting count and a mergeable HLL sketch of ads per board and week."""
    week_start = F.trunc(F.col("scan_started").cast("date"), "week").cast("string")
    return (
        sightings(decode_distinct_pages(listings))
        .groupBy("website", week_start.alias("week_start"))
        .agg(
            F.count("*").alias("sightings"),
            F.hll_sketch_agg(F.xxhash64(*BOARD_KEY), _HLL_BITS).alias("sketch"),
        )
    )


def listed_ad_totals(sketches: DataFrame) -> DataFrame:
    """Merge ``weekly_listing_sketches`` to estimate distinct ads per board, week and overall."""
    return (
        sketches.cube("website", "week_start")
        .agg(
            F.sum("sightings").alias("sightings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_ads"),
        )
        .fillna(ALL, ["website", "week_start"])
    )


def approx_salary_quantiles(read: TableReader) -> DataFrame:
    """Estimate percentiles of monthly pay for each month, per country and across all countries."""
    percentiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    salaries = with_dimension_names(read(VACANCIES), read, [COUNTRY]).select(
        coalesce_unknown(F.col("country_code")).alias("country_code"),
        month_start(F.col("published")).alias("month_start"),
        monthly_pay().alias("pay"),
    )
    group_cols = ["country_code", "month_start"]
    quantiles = F.percentile_approx(
        "pay", list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return (
        salaries.dropna()
        .groupingSets([group_cols, ["month_start"]], *group_cols)
        .agg(F.count("*").alias("ads"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.get("quantiles", index) for index, name in enumerate(percentiles)}
        )
        .drop("quantiles")
        .fillna(ALL, "country_code")
    )


def approx_top_titles(vacancies: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find titles with an estimated share of at least ``min_share``, without shuffling the rest."""
    title_keys = vacancies.select(
        F.nullif(title_key(F.col("title")), F.lit("")).alias("title_key")
    )
    max_titles = min(2 * math.ceil(1 / min_share), _TITLE_COUNTERS)
    top_k = F.expr(f"approx_top_k(title_key, {max_titles}, {_TITLE_COUNTERS})")
    return (
        title_keys.agg(top_k.alias("top"), F.count("title_key").alias("total_ads"))
        .select(F.inline("top").alias("title_key", "estimated_ads"), "total_ads")
        .dropna(subset="title_key")
        .where(F.col("estimated_ads") >= F.col("total_ads") * min_share)
    )


def approx_board_overlap(vacancies: DataFrame) -> DataFrame:
    """Estimate the union and intersection of employers per board pair from per-board sketches."""
    sketches = (
        vacancies.dropna(subset="employer")
        .groupBy("web_source")
        .agg(F.hll_sketch_agg("employer", _HLL_BITS).alias("sketch"))
    )
    board_pairs = (
        sketches.agg(F.sort_array(F.collect_list("web_source")).alias("boards"))
        .select("boards", F.posexplode("boards").alias("index", "source_b"))
        .select(
            F.explode(F.slice("boards", 1, F.col("index"))).alias("source_a"),
            "source_b",
        )
    )

    def estimate_cardinality(sketch: Column | str) -> Column:
        return F.hll_sketch_estimate(sketch)

    union_size = F.col("in_either")
    intersection_size = F.least(
        F.greatest(
            estimate_cardinality("a") + estimate_cardinality("b") - union_size, F.lit(0)
        ),
        union_size,
    )
    return (
        board_pairs.join(sketches.toDF("source_a", "a"), "source_a")
        .join(sketches.toDF("source_b", "b"), "source_b")
        .withColumn("in_either", estimate_cardinality(F.hll_union("a", "b")))
        .select("source_a", "source_b", "in_either", intersection_size.alias("in_both"))
    )
