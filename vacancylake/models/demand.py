"""Skill demand models: per-employer recommendations and market-wide forecasts."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.analytics.skills import (
    count_skill_co_occurrences,
    compute_skill_shares,
)
from vacancylake.functions.ads import skills
from vacancylake.functions.time import timestamp_literal
from vacancylake.operators.ranking import top_n_per_key
from vacancylake.runtime import repartition_small_scan, stage

# Scores are summed as integer millionths so that the total is independent of summation order.
_SCORE_SCALE = 1_000_000

# Weight of a skill's overall popularity relative to one ad with a related skill.
_POPULARITY_WEIGHT = 0.01


def recommend_skills(
    vacancies: DataFrame, test_from: datetime, top_n: int = 5
) -> DataFrame:
    """Recommend new skills for each employer and flag those that it later requested.

    Uses item-based collaborative filtering on the ads published before ``test_from``: each skill
    in an employer's ads contributes to the scores of the skills that co-occur with it.
    """
    is_train = F.col("published") < timestamp_literal(test_from)
    ads = vacancies.dropna(subset=["employer", "published"])
    employer_skills = stage(
        ads.select("employer", "published", F.explode(skills()).alias("skill"))
        .groupBy("employer", "skill")
        .agg(F.count_if(is_train).alias("ads"), F.bool_or(~is_train).alias("is_hit")),
        "employer-skills",
    )
    skill_history = repartition_small_scan(employer_skills, "employer").where(
        F.col("ads") > 0
    )
    # Every employer also gets an empty ``cue``, which joins to the popularity score of every skill.
    seed_skills = skill_history.select(
        "employer", F.array("skill").alias("cue"), "ads"
    ).union(skill_history.select("employer", F.array(), F.lit(1)).distinct())
    cooccurrence_scores = stage(
        _compute_skill_cooccurrence(ads.where(is_train)), "skill-votes"
    )
    scores = (
        seed_skills.join(cooccurrence_scores, "cue")
        .groupBy("employer", "skill")
        .agg(
            (F.sum(F.col("ads") * F.col("vote")) / _SCORE_SCALE).alias("score"),
            F.bool_or(F.array_contains("cue", F.col("skill"))).alias("is_own"),
        )
        .where(~F.col("is_own"))
    )
    return (
        top_n_per_key(scores, ["employer"], [F.desc("score"), "skill"], top_n)
        .join(employer_skills, ["employer", "skill"], "left")
        .fillna(False, "is_hit")
        .select(
            F.col("employer").alias("employer_id"),
            "rank_no",
            "skill",
            "score",
            "is_hit",
        )
    )


def _compute_skill_cooccurrence(ads: DataFrame) -> DataFrame:
    """Return ``(cue, skill, vote)``: the scaled share of ads with ``cue`` that have ``skill``."""
    pair_counts = count_skill_co_occurrences(ads)
    conditional_shares = pair_counts.select(
        F.array("skill_a"), "skill_b", F.col("ads") / F.col("ads_a")
    )
    skill_counts = pair_counts.where(F.col("skill_a") == F.col("skill_b"))
    popularity = _POPULARITY_WEIGHT * F.col("ads") / ads.agg(F.count("*")).scalar()
    shares = conditional_shares.union(
        skill_counts.select(F.array(), "skill_b", popularity)
    )
    scaled_share = F.ceil(F.col("share") * _SCORE_SCALE).alias("vote")
    return shares.toDF("cue", "skill", "share").select("cue", "skill", scaled_share)


def forecast_skill_shares(
    vacancies: DataFrame,
    forecast_from: date,
    past_weeks: int = 26,
    future_weeks: int = 4,
) -> DataFrame:
    """Forecast each skill's weekly share of new ads from ``forecast_from`` by linear regression.

    Weeks with no ads are excluded from the fit. A week without the skill has a share of 0, which
    adds nothing to the least-squares sums, so such weeks need no rows.
    """
    start_date = forecast_from - timedelta(weeks=past_weeks)
    start, end = (
        timestamp_literal(datetime.combine(day, time()))
        for day in (start_date, forecast_from)
    )
    published = F.col("published")
    week = F.col("week")
    history = vacancies.where((published >= start) & (published < end)).withColumn(
        "week", F.floor(F.date_diff(published.cast("date"), F.lit(start_date)) / 7)
    )
    weeks = [row.week for row in history.select("week").distinct().collect()]
    mean_week = sum(weeks) / max(len(weeks), 1)
    sum_of_squares = sum((week_index - mean_week) ** 2 for week_index in sorted(weeks))
    trends = (
        compute_skill_shares(history, "week")
        .dropna(subset="skill")
        .groupBy("skill")
        .agg(
            F.try_divide(F.sum("share"), F.lit(len(weeks))).alias("level"),
            F.try_divide(
                F.sum(F.col("share") * (week - mean_week)), F.lit(sum_of_squares)
            ).alias("slope"),
        )
        .dropna(subset="slope")
    )
    predicted_share = F.col("level") + F.col("slope") * (week - mean_week)
    forecast_weeks = F.sequence(F.lit(past_weeks), F.lit(past_weeks + future_weeks - 1))
    return trends.withColumn("week", F.explode(forecast_weeks)).select(
        "skill",
        F.date_add(F.lit(start_date), week * 7).alias("week_start"),
        "slope",
        F.least(F.greatest(predicted_share, F.lit(0.0)), F.lit(1.0)).alias(
            "forecast_share"
        ),
    )
