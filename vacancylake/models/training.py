"""Shared model helpers: time-based train/test split, feature hashing and reproducible training."""

from __future__ import annotations

import warnings
from datetime import datetime

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.time import timestamp_literal

NUM_HASHED_FEATURES = 1 << 16

_ROWS_PER_TASK = 100_000


class ConvergenceWarning(UserWarning):
    """Issued when a solver reaches its iteration limit."""


def split_by_time(is_labelled: Column, test_from: datetime) -> Column:
    """Assign labelled ads to 'train' or 'test' by publication time, and others to 'unlabelled'."""
    published = F.col("published")
    return (
        F.when(is_labelled & (published < timestamp_literal(test_from)), "train")
        .when(is_labelled & published.isNotNull(), "test")
        .otherwise("unlabelled")
    )


def select_training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.where(F.col("split") == "train")


def with_features(df: DataFrame, num_features: int = NUM_HASHED_FEATURES) -> DataFrame:
    """Add ``features``, a binary vector built by hashing the ``tokens`` array."""
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(df)


def repartition_deterministically(df: DataFrame, row_count: int, key: str) -> DataFrame:
    """Repartition and sort based only on the data, so sums and seeded sampling are reproducible."""
    return df.repartition(row_count // _ROWS_PER_TASK + 2, key).sortWithinPartitions(
        key
    )


def warn_if_not_converged(
    model_name: str, iterations: int, max_iterations: int
) -> None:
    """Warn if a solver stopped at its iteration limit rather than at its tolerance."""
    if iterations >= max_iterations:
        message = f"{model_name} had not converged after {max_iterations} iterations."
        warnings.warn(message, ConvergenceWarning, stacklevel=3)
