"""Salary statistics and outlier detection. All medians and quartiles in this module are exact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.ads import monthly_pay, skills, has_valid_salary, summary
from vacancylake.operators.ranking import exact_quantiles, value_counts
from vacancylake.runtime import stage


def experience_band(years: Column) -> Column:
    """Bucket years of experience into unstated, junior (under 3), middle (under 6) or senior."""
    return (
        F.when(years.isNull() | (years <= 0), "unstated")
        .when(years < 3, "junior")
        .when(years < 6, "middle")
        .otherwise("senior")
    )


def salary_by_skill(vacancies: DataFrame) -> DataFrame:
    """Compute the mean and quartiles of monthly pay for each skill and experience band."""
    group_cols = ["skill", "experience_band"]
    skill_pay = vacancies.select(
        F.explode(skills()).alias("skill"),
        experience_band(summary("year_exp")).alias("experience_band"),
        monthly_pay().alias("pay"),
    )
    pay_counts = value_counts(skill_pay, group_cols, F.col("pay"))
    quartiles = exact_quantiles(
        pay_counts, group_cols, {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    )
    return quartiles.withColumnsRenamed({"size": "ads", "mean": "mean_pay"})


def salary_outliers(
    vacancies: DataFrame, factor: float = 5, min_peers: int = 10
) -> DataFrame:
    """Find ads whose salary is more than ``factor`` times above or below their peer group median.

    A peer group shares a board and a pay period, so this detects hourly or yearly pay entered as
    monthly. ``deviation`` is the distance from the median in units of the group's median absolute
    deviation (MAD).
    """
    salary = F.col("salary_max")
    median = F.col("peer_median")
    # Wrap the key in a struct so that rows with a null pay period still match in joins.
    ads = vacancies.where(has_valid_salary()).withColumn(
        "peers", F.struct("web_source", "is_hourly_rate")
    )
    salary_counts = stage(value_counts(ads, ["peers"], salary), "salary-counts")
    medians = stage(
        exact_quantiles(salary_counts, ["peers"], {"peer_median": 0.5}).where(
            F.col("size") >= min_peers
        ),
        "salary-medians",
    )
    abs_deviations = (
        salary_counts.join(medians, "peers")
        .groupBy("peers", "peer_median", F.abs(F.col("value") - median).alias("value"))
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    peer_mads = exact_quantiles(
        abs_deviations, ["peers", "peer_median"], {"peer_mad": 0.5}
    )
    direction = F.when(salary > median * factor, "high").when(
        salary * factor < median, "low"
    )
    return (
        ads.join(medians.select("peers", "peer_median"), "peers")
        .withColumn("direction", direction)
        .dropna(subset="direction")
        .join(
            peer_mads.where(F.col("peer_mad") > 0).select("peers", "peer_mad"), "peers"
        )
        .select(
            F.col("id").alias("vacancy_id"),
            "web_source",
            "salary_max",
            "peer_median",
            "peer_mad",
            ((salary - median) / F.col("peer_mad")).alias("deviation"),
            "direction",
        )
    )
