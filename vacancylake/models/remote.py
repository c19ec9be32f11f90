"""Classify jobs as remote from the ad text, to impute missing ``remote`` flags."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.ads import cleaned_text
from vacancylake.functions.text import words
from vacancylake.models.training import (
    repartition_deterministically,
    warn_if_not_converged,
    split_by_time,
    select_training_rows,
    with_features,
)
from vacancylake.runtime import stage

# Spurious correlations between a word and the label shrink with the square root of the number of
# ads. The penalty is scaled the same way, which keeps most such words' coefficients at zero.
_REGULARIZATION_STRENGTH = 1.5
_L1_RATIO = 0.7


def classify_remote(
    vacancies: DataFrame, test_from: datetime, max_iterations: int = 100
) -> DataFrame:
    """Return ``remote_probability`` for every ad, training on ads published before ``test_from``.

    The model is a logistic regression with an elastic-net penalty on hashed bag-of-words features.
    """
    ads = stage(
        vacancies.select(
            F.col("id").alias("vacancy_id"),
            split_by_time(F.isnotnull("remote"), test_from).alias("split"),
            "remote",
            F.array_distinct(words(cleaned_text())).alias("tokens"),
        ),
        "ad-words",
    )
    # Round to six decimals to remove floating-point noise from the gradient aggregation order.
    probability = F.round("remote_probability", 6)
    return _with_probability(ads, max_iterations).select(
        "vacancy_id",
        "split",
        "remote",
        probability.alias("remote_probability"),
        (probability >= 0.5).alias("predicted_remote"),
    )


def _with_probability(ads: DataFrame, max_iterations: int) -> DataFrame:
    train = select_training_rows(ads).withColumn(
        "label", F.col("remote").cast("double")
    )
    remote_count, train_count = train.agg(F.count_if("remote"), F.count("*")).first()
    if remote_count in (0, train_count):
        return ads.withColumn(
            "remote_probability", F.lit((remote_count + 1) / (train_count + 2))
        )
    regression = LogisticRegression(
        regParam=_REGULARIZATION_STRENGTH / train_count**0.5,
        elasticNetParam=_L1_RATIO,
        maxIter=max_iterations,
        tol=1e-4,
    )
    model = regression.fit(
        with_features(repartition_deterministically(train, train_count, "vacancy_id"))
    )
    warn_if_not_converged(
        "The remote classifier", model.summary.totalIterations, max_iterations
    )
    scored = model.transform(with_features(ads))
    return scored.withColumn(
        "remote_probability", vector_to_array(F.col("probability"))[1]
    )
