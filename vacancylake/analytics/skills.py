"""Skill demand, co-occurrence and frequent itemsets.

Skills are taxonomy labels, so the cardinality of any grouping or pairing by skill is bounded by
the size of the taxonomy rather than the number of ads.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancylake.functions.ads import skills
from vacancylake.functions.time import month_start
from vacancylake.runtime import pushdown_barrier, stage


def get_ads_with_skills(vacancies: DataFrame) -> DataFrame:
    """Return the ads that have at least one skill, with a ``skills`` array column added."""
    return vacancies.withColumn("skills", pushdown_barrier(skills())).where(
        F.size("skills") > 0
    )


def compute_skill_shares(vacancies: DataFrame, period: str) -> DataFrame:
    """Compute ``ads`` and ``share`` per skill and ``period``. A null skill marks the total row."""
    skills_with_total = F.concat(skills(), F.array(F.lit(None)))
    return (
        vacancies.select(period, F.explode(skills_with_total).alias("skill"))
        .groupBy(period, "skill")
        .agg(F.count("*").alias("ads"))
        .withColumn(
            "share", F.col("ads") / F.max("ads").over(Window.partitionBy(period))
        )
    )


def skill_demand_monthly(vacancies: DataFrame) -> DataFrame:
    """Return each skill's share and rank among a month's new ads.

    Also includes the previous month's ad count and a rolling three-month total.
    """
    ads_with_month = vacancies.dropna(subset="published").withColumn(
        "month_start", month_start(F.col("published"))
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    skill_window = Window.partitionBy("skill").orderBy(month_index)
    rank_window = Window.partitionBy("month_start").orderBy(F.desc("ads"))
    return (
        compute_skill_shares(ads_with_month, "month_start")
        .dropna(subset="skill")
        .withColumn("rank_no", F.rank().over(rank_window))
        .withColumn(
            "previous_ads",
            F.zeroifnull(F.sum("ads").over(skill_window.rangeBetween(-1, -1))),
        )
        .withColumn("ads_3_months", F.sum("ads").over(skill_window.rangeBetween(-2, 0)))
    )


def count_skill_co_occurrences(vacancies: DataFrame) -> DataFrame:
    """Count ads with both ``skill_a`` and ``skill_b`` (``ads``) and with ``skill_a`` (``ads_a``).

    The result includes both orderings of each pair, and each skill paired with itself.
    """
    skill_set_counts = vacancies.groupBy(skills().alias("skills")).count()
    return (
        skill_set_counts.withColumn("skill_a", F.explode_outer("skills"))
        .withColumn("skill_b", F.explode_outer("skills"))
        .dropna(subset="skill_a")
        .groupBy("skill_a", "skill_b")
        .agg(F.sum("count").alias("ads"))
        .withColumn("ads_a", F.max("ads").over(Window.partitionBy("skill_a")))
    )


def skill_pairs(vacancies: DataFrame) -> DataFrame:
    """Compute the co-occurrence count, conditional shares and ``lift`` for each pair of skills."""
    total_ads = get_ads_with_skills(vacancies).agg(F.count("*")).scalar()
    ads, ads_a, ads_b = (
        F.col(name).cast("double") for name in ("ads", "ads_a", "ads_b")
    )
    return (
        count_skill_co_occurrences(vacancies)
        .withColumn("ads_b", F.max("ads").over(Window.partitionBy("skill_b")))
        .where(F.col("skill_a") < F.col("skill_b"))
        .withColumns(
            {
                "share_of_a": ads / ads_a,
                "share_of_b": ads / ads_b,
                "lift": ads * total_ads / (ads_a * ads_b),
            }
        )
        .drop("ads_a", "ads_b")
    )


def frequent_skill_sets(
    vacancies: DataFrame, min_support: Fraction = Fraction(1, 200), min_ads: int = 2
) -> DataFrame:
    """Mine frequent itemsets of two or more skills with FP-growth."""
    baskets = get_ads_with_skills(vacancies).select("skills")
    total_ads = max(baskets.count(), 1)
    min_count = max(min_ads, math.ceil(total_ads * min_support))
    # minSupport is a fraction; subtract 0.5 so floating-point error cannot raise the minimum count.
    fp_growth = FPGrowth(
        itemsCol="skills", minSupport=min((min_count - 0.5) / total_ads, 1.0)
    )
    itemsets = stage(
        fp_growth.fit(baskets)
        .freqItemsets.select(
            F.sort_array("items").alias("items"), F.col("freq").alias("ads")
        )
        .where((F.size("items") >= 2) & (F.col("ads") >= min_count)),
        "frequent-sets",
    )
    immediate_subsets = F.transform("items", lambda item: F.array_remove("items", item))
    non_maximal_sets = itemsets.select(
        F.explode(immediate_subsets).alias("items"), F.lit(True).alias("contained")
    )
    return itemsets.join(non_maximal_sets.distinct(), "items", "left").select(
        F.array_join("items", "|").alias("skills"),
        F.size("items").alias("set_size"),
        "ads",
        (F.col("ads") / total_ads).alias("support"),
        F.isnull("contained").alias("is_maximal"),
    )
