"""Learned space partitioning for neighbour search (Dong, Indyk, Razenshteyn and Wagner 2020).

The k-NN graph of a sample is split into balanced partitions that cut few edges. A small neural
network learns to predict the partitions of a point's neighbours, which generalises to any vector.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from vacancylake.llm.learning import Adam

GRAPH_DEGREE = 10
HIDDEN_UNITS = 128

# Maximum partition size, as a multiple of the mean partition size in the sample.
MAX_IMBALANCE = 1.1

_MIN_PARTITION_ROWS = 24
_REFINEMENT_ITERATIONS = 20
_TRAINING_STEPS = 600
_LEARNING_RATE = 0.003
_TRAINING_BATCH_SIZE = 256
_ROW_BATCH_SIZE = 256
_BUCKETS_PER_NEIGHBOUR = 24
_MAX_INPUT = 1e4


@dataclass(frozen=True)
class Router:
    """A neural network with one hidden layer that scores each partition for a vector."""

    centre: np.ndarray
    scale: float
    weights: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, num_partitions: int, seed: int = 0) -> Router:
        """Fit a router with up to ``num_partitions`` partitions, limited by the sample size."""
        rng = np.random.default_rng(seed)
        dim = sample.shape[1]
        num_partitions = min(num_partitions, get_max_partitions(len(sample)))
        weights = [
            rng.normal(0, dim**-0.5, (dim, HIDDEN_UNITS)).astype(np.float32),
            np.zeros(HIDDEN_UNITS, np.float32),
            np.zeros((HIDDEN_UNITS, num_partitions), np.float32),
            np.zeros(num_partitions, np.float32),
        ]
        if num_partitions == 1:
            return cls(np.zeros(dim), 1.0, weights)

        centre = np.median(sample, axis=0)
        scale = float(np.median(np.abs(sample - centre).mean(axis=1))) or 1.0
        router = cls(centre, scale, weights)
        points = router._inputs(sample)
        knn_graph = find_nearest_rows(points, points, GRAPH_DEGREE + 1)
        router._train(
            points,
            balanced_partition(points, knn_graph, num_partitions, rng)[knn_graph],
            rng,
        )
        return router

    @property
    def parts(self) -> int:
        return len(self.weights[-1])

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return the log odds of each partition relative to the vector's most probable one.

        Close neighbours are routed to different partitions only where these odds are nearly even,
        regardless of how much probability mass the other partitions have.
        """
        logits = self._layers(self._inputs(vectors))[1].astype(np.float64)
        return logits - logits.max(axis=1, keepdims=True)

    def _inputs(self, vectors: np.ndarray) -> np.ndarray:
        return (
            ((vectors - self.centre) / self.scale)
            .clip(-_MAX_INPUT, _MAX_INPUT)
            .astype("f4")
        )

    def _layers(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        hidden = np.maximum(points @ hidden_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias

    def _train(
        self, points: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Fit a softmax to ``targets``, the partition labels of each point and its neighbours."""
        optimizer = Adam(self.weights)
        for _ in range(_TRAINING_STEPS):
            batch_indices = rng.integers(len(points), size=_TRAINING_BATCH_SIZE)
            hidden, logits = self._layers(points[batch_indices])
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            target_probs = (
                _count_labels_per_row(targets[batch_indices], logits.shape[1])
                / targets.shape[1]
            )
            grad_logits = (
                exp_logits / exp_logits.sum(axis=1, keepdims=True) - target_probs
            ).astype("f4") / len(batch_indices)
            grad_hidden = grad_logits @ self.weights[2].T * (hidden > 0)
            gradients = [
                points[batch_indices].T @ grad_hidden,
                grad_hidden.sum(0),
                hidden.T @ grad_logits,
                grad_logits.sum(0),
            ]
            optimizer.step(gradients, _LEARNING_RATE)


def get_max_partitions(sample_rows: int) -> int:
    """Return the maximum number of partitions that a sample of this size supports."""
    return max(sample_rows // _MIN_PARTITION_ROWS, 1)


def find_nearest_rows(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of each query's ``k`` nearest points.

    Per-bucket minima give an upper bound on the k-th distance, so only a few candidates are sorted.
    """
    num_buckets = min(len(points), _BUCKETS_PER_NEIGHBOUR * k)
    half_sq_norms = (points * points).sum(axis=1) / 2
    neighbours = np.empty((len(queries), k), np.int64)
    for start in range(0, len(queries), _ROW_BATCH_SIZE):
        distances = half_sq_norms - queries[start : start + _ROW_BATCH_SIZE] @ points.T
        bucketed = distances[:, : len(points) // num_buckets * num_buckets].reshape(
            len(distances), -1, num_buckets
        )
        upper_bounds = np.partition(bucketed.min(axis=1), k - 1, axis=1)[:, k - 1, None]
        rows, columns = np.divmod(
            np.flatnonzero(distances <= upper_bounds), len(points)
        )
        ranked = columns[np.lexsort((distances[rows, columns], rows))]
        row_starts = rows.searchsorted(np.arange(len(distances)))
        neighbours[start : start + _ROW_BATCH_SIZE] = ranked[
            row_starts[:, None] + np.arange(k)
        ]
    return neighbours


def balanced_partition(
    points: np.ndarray,
    knn_graph: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Assign each point to a size-limited partition, cutting few edges of ``knn_graph``.

    Partitions are initialised with balanced k-means. Label propagation under the same size limit
    then moves each point to the partition that most of its edges connect to.
    """
    capacity = math.ceil(MAX_IMBALANCE * len(points) / num_partitions)
    centroids = points[rng.choice(len(points), num_partitions, replace=False)]
    for _ in range(_REFINEMENT_ITERATIONS // 2):
        labels = _assign_with_capacity(
            points @ centroids.T - (centroids * centroids).sum(axis=1) / 2, capacity
        )
        for label in np.unique(labels):
            centroids[label] = points[labels == label].mean(axis=0)

    best_labels = labels
    for _ in range(_REFINEMENT_ITERATIONS):
        votes = _count_labels_per_row(labels[knn_graph], num_partitions).astype(
            np.float32
        )
        np.add.at(votes, (knn_graph, labels[:, None]), 1)
        # Freeze a random half of the points so that neighbours do not keep swapping labels.
        frozen = np.flatnonzero(rng.random(len(points)) < 0.5)
        votes[frozen, labels[frozen]] = knn_graph.size
        labels = _assign_with_capacity(votes, capacity)
        best_labels = min(
            best_labels,
            labels,
            key=lambda cut: np.count_nonzero(cut[knn_graph] != cut[:, None]),
        )
    return best_labels


def _assign_with_capacity(scores: np.ndarray, capacity: int) -> np.ndarray:
    """Greedily assign each row to its best column with spare capacity, highest scores first."""
    labels = np.full(len(scores), -1)
    remaining_capacity = np.full(scores.shape[1], capacity)
    while len(unassigned := np.flatnonzero(labels < 0)):
        masked_scores = np.where(remaining_capacity > 0, scores[unassigned], -np.inf)
        choices = masked_scores.argmax(axis=1)
        order = np.lexsort((-masked_scores.max(axis=1), choices))
        unassigned = unassigned[order]
        choices = choices[order]
        accepted = (
            np.arange(len(choices)) - choices.searchsorted(choices)
            < remaining_capacity[choices]
        )
        labels[unassigned[accepted]] = choices[accepted]
        remaining_capacity -= np.bincount(
            choices[accepted], minlength=len(remaining_capacity)
        )
    return labels


def _count_labels_per_row(labels: np.ndarray, num_partitions: int) -> np.ndarray:
    """Count the occurrences of each partition label in each row."""
    flat_indices = np.arange(len(labels))[:, None] * num_partitions + labels
    return np.bincount(
        flat_indices.ravel(), minlength=len(labels) * num_partitions
    ).reshape(-1, num_partitions)
