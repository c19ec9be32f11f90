"""Training utilities for the small models: sampling, cross-validation, optimizer, calibration."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancylake.llm.tasks import sanitized_text
from vacancylake.runtime import stage


def is_in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``crc32(str(doc_id)) % num_folds`` equals ``fold``. A null id gives null."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


@dataclass(frozen=True)
class LabelledSample:
    """Labelled texts. ``weights`` have mean 1 and restore the class distribution of all labels."""

    texts: list[str]
    labels: np.ndarray
    weights: np.ndarray

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)

    def log_odds(self, default: int) -> float:
        """Return the log odds of label 1, smoothed with a pseudo-count for label ``default``."""
        negative_count, positive_count = (
            np.bincount([*self.labels, default], minlength=2) + 0.01
        )
        return float(np.log(positive_count / negative_count))

    def splits(self, num_folds: int) -> Iterator[tuple[LabelledSample, np.ndarray]]:
        """Yield the training sample and the validation mask of each cross-validation fold.

        Folds are assigned by hashing each text's suffix, which keeps most near-duplicates together.
        If holding out a fold would leave a class empty, the full sample is used for training.
        """
        fold_ids = np.array(
            [zlib.crc32(text[-24:].encode()) % num_folds for text in self.texts]
        )
        for fold in np.unique(fold_ids):
            train_mask = fold_ids != fold
            train_sample = LabelledSample(
                list(compress(self.texts, train_mask)),
                self.labels[train_mask],
                self.weights[train_mask],
            )
            yield (train_sample if train_sample.has_both_classes else self), ~train_mask


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> LabelledSample:
    """Collect a stratified sample within ``max_rows`` and ``max_bytes``, half of each per class.

    ``labels`` must have ``doc_id`` and ``label_col``. Labels other than 0 and 1 are ignored, as are
    texts that alone exceed the per-class byte budget. Null texts are treated as empty, and duplicate
    texts are counted once. Sampling is hash-based and does not shuffle the corpus text.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_labels = valid_labels.where("label IN (0, 1)")
    valid_labels = stage(
        valid_labels.distinct().join(docs.select("doc_id").distinct(), "doc_id"),
        "labels",
    )
    class_totals = dict(valid_labels.groupBy("label").count().collect())
    negatives, positives = (
        valid_labels.where(F.col("label") == value)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows // 2)
        for value in (0, 1)
    )
    texts = docs.select("doc_id", F.coalesce(sanitized_text(), F.lit("")).alias("text"))
    sampled = texts.join(F.broadcast(negatives.union(positives)), "doc_id")
    sampled = stage(
        sampled.select("label", F.xxhash64("text").alias("hash"), "text"), "sample"
    )

    cumulative_window = Window.partitionBy("label").orderBy("hash")
    selected_keys = (
        sampled.select("label", "hash", F.octet_length("text").alias("size"))
        .where(F.col("size") <= max_bytes // 2)
        .distinct()
        .orderBy("hash", "label")
        .limit(max_rows)
        .withColumn("size", F.sum("size").over(cumulative_window))
        .where(F.col("size") <= max_bytes // 2)
    )
    table = (
        sampled.join(F.broadcast(selected_keys), ["label", "hash"], "left_semi")
        .distinct()
        .toArrow()
    )
    order = np.lexsort([table["label"], table["hash"]])
    texts, targets = (table[name].to_numpy()[order] for name in ("text", "label"))
    del table
    pa.default_memory_pool().release_unused()

    targets = targets.astype(np.int64)
    sample_counts = np.bincount(targets, minlength=2)
    weights = np.array(
        [class_totals[target] / sample_counts[target] for target in targets]
    )
    return LabelledSample(
        texts.tolist(), targets, weights * len(weights) / max(weights.sum(), 1)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    l2_penalty: np.ndarray | float,
) -> np.ndarray:
    """Fit a weighted, L2-regularized logistic regression and return its coefficients."""
    coefficients = np.zeros(features.shape[1])
    penalty_matrix = np.diag(np.broadcast_to(l2_penalty, coefficients.shape))

    def compute_loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        log_loss = weights @ (np.logaddexp(0, logits) - labels * logits)
        return log_loss + candidate @ penalty_matrix @ candidate / 2

    for _ in range(100):
        probs = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (probs - labels)) + penalty_matrix @ coefficients
        )
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + penalty_matrix
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(coefficients)
        while compute_loss(coefficients - step) > current_loss:
            step /= 2
        coefficients = coefficients - step
        if np.abs(step).max() < 1e-8:
            break
    return coefficients


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._parameters, self._steps = parameters, 0
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        states = zip(
            self._parameters, self._means, self._squares, gradients, strict=True
        )
        for parameter, first_moment, second_moment, gradient in states:
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
