"""Classify pay as monthly or not, for boards that do not report the pay period."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancylake.functions.ads import has_valid_salary
from vacancylake.models.training import split_by_time, select_training_rows
from vacancylake.runtime import stage

_LEVELS_PER_DOUBLING = 4


def classify_pay_period(vacancies: DataFrame, test_from: datetime) -> DataFrame:
    """Return ``predicted_hourly`` for each ad with a salary, training on ads before ``test_from``.

    Hourly pay is far below monthly pay and yearly pay far above, so a shallow decision tree on
    binned log pay finds both thresholds. It is trained on per-bin counts with balanced class
    weights.
    """
    ads = vacancies.where(has_valid_salary()).select(
        F.col("id").alias("vacancy_id"),
        split_by_time(F.isnotnull("is_hourly_rate"), test_from).alias("split"),
        "is_hourly_rate",
        F.round(F.log2("salary_max") * _LEVELS_PER_DOUBLING).alias("level"),
    )
    class_size = F.sum("count").over(Window.partitionBy("label"))
    level_counts = stage(
        select_training_rows(ads)
        .groupBy("level", F.col("is_hourly_rate").cast("double").alias("label"))
        .count()
        .withColumn("weight", F.col("count") / class_size),
        "pay-levels",
    )
    if level_counts.isEmpty():
        scored = ads.withColumn("prediction", F.lit(0.0))
    else:
        features = array_to_vector(F.array("level"))
        classifier = DecisionTreeClassifier(
            weightCol="weight", maxDepth=2, maxBins=256, seed=0
        )
        model = classifier.fit(level_counts.withColumn("features", features))
        scored = model.transform(ads.withColumn("features", features))
    predicted_hourly = (F.col("prediction") == 1).alias("predicted_hourly")
    return scored.select("vacancy_id", "split", "is_hourly_rate", predicted_hourly)
