"""Estimate monthly pay for ads that do not state a salary."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.ads import monthly_pay, skills, summary
from vacancylake.functions.text import clean_text, words
from vacancylake.models.training import (
    repartition_deterministically,
    warn_if_not_converged,
    split_by_time,
    select_training_rows,
    with_features,
)
from vacancylake.runtime import join_skewed_aggregate, stage

# Monthly pay outside this range is treated as a data entry error.
PLAUSIBLE_PAY_RANGE = (200, 20_000)

# L2 penalty that shrinks each coefficient towards zero with roughly the weight of this many ads.
_RIDGE_PENALTY = 1.0

# Shrinkage prior: an employer's mean residual gets half weight at this many training ads.
_EMPLOYER_PRIOR_ADS = 4


def estimate_pay(
    vacancies: DataFrame, test_from: datetime, max_iterations: int = 200
) -> DataFrame:
    """Return ``predicted_pay`` for every ad, training on ads published before ``test_from``.

    Fits a ridge regression of log pay on hashed title word, skill, experience and location
    features, then adds each employer's smoothed mean residual.
    """
    pay = monthly_pay()
    ads = stage(
        vacancies.select(
            F.col("id").alias("vacancy_id"),
            "employer",
            split_by_time(pay.between(*PLAUSIBLE_PAY_RANGE), test_from).alias("split"),
            pay.alias("pay"),
            F.log(pay).alias("log_pay"),
            _feature_tokens().alias("tokens"),
        ),
        "pay-features",
    )
    scored = _with_market_rate(ads, max_iterations)
    residual = F.col("log_pay") - F.col("market_rate")
    employer_premiums = (
        select_training_rows(scored)
        .groupBy("employer")
        .agg((F.sum(residual) / (F.count("*") + _EMPLOYER_PRIOR_ADS)).alias("premium"))
    )
    estimate = F.exp(F.col("market_rate") + F.zeroifnull("premium"))
    min_pay, max_pay = map(F.lit, PLAUSIBLE_PAY_RANGE)
    return join_skewed_aggregate(scored, employer_premiums, "employer", "left").select(
        "vacancy_id",
        "split",
        F.when(F.col("split") != "unlabelled", F.col("pay")).alias("actual_pay"),
        F.round(F.least(F.greatest(estimate, min_pay), max_pay)).alias("predicted_pay"),
    )


def _feature_tokens() -> Column:
    def add_prefix(prefix: str, value: Column | str) -> Column:
        return F.concat_ws(":", F.lit(prefix), value)

    return F.concat(
        F.array_distinct(words(clean_text("title"))),
        F.transform(skills(), lambda skill: add_prefix("skill", skill)),
        F.array(add_prefix("years", summary("year_exp")), add_prefix("city", "city")),
        F.array(add_prefix("country", "country")),
    )


def _with_market_rate(ads: DataFrame, max_iterations: int) -> DataFrame:
    """Add ``market_rate``, the predicted log pay before the employer adjustment."""
    train = select_training_rows(ads)
    train_count, min_log_pay, max_log_pay = train.agg(
        F.count("*"), F.min("log_pay"), F.max("log_pay")
    ).first()
    if min_log_pay == max_log_pay:
        default_log_pay = sum(map(math.log, PLAUSIBLE_PAY_RANGE)) / 2
        return ads.withColumn(
            "market_rate",
            F.lit(default_log_pay if min_log_pay is None else min_log_pay),
        )
    regression = LinearRegression(
        labelCol="log_pay",
        predictionCol="market_rate",
        regParam=_RIDGE_PENALTY / train_count,
        standardization=False,
        solver="l-bfgs",
        maxIter=max_iterations,
        tol=1e-4,
    )
    model = regression.fit(
        with_features(repartition_deterministically(train, train_count, "vacancy_id"))
    )
    warn_if_not_converged(
        "The pay model", model.summary.totalIterations, max_iterations
    )
    return model.transform(with_features(ads))
