"""PCA whitening of embeddings without materializing the full covariance matrix.

Each partition builds a ``Spectrum`` of its vectors with centred rank-one updates, and the spectra
are merged by a tree reduce using further updates. Rounding error accumulates over that many steps,
so a second pass projects all vectors onto the leading eigenvectors and solves the reduced
eigenproblem from scratch (Rayleigh-Ritz). The vectors are never shuffled, and the driver only
collects a few matrices sized by the embedding dimension.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.llm.spectra import Spectrum
from vacancylake.llm.tasks import tree_reduce_partitions, offsets, distribute_library
from vacancylake.llm.vectors import to_matrix

# Oversampling: the refinement pass uses this many more components than requested.
EXTRA_COMPONENTS = 8

# Components below this fraction of the largest variance are treated as rounding noise.
MIN_VARIANCE_SHARE = 1e-11

# Larger magnitudes could overflow the sums of squares.
MAX_ABS_VALUE = 1e100


@dataclass(frozen=True)
class WhiteningModel:
    """Principal components fitted on ``count`` vectors of the same dimension.

    Attributes:
        components: Unit eigenvectors of the covariance matrix, one per column. The entry with the
            largest magnitude in each is positive.
        variances: The eigenvalues in descending order. The covariance is normalized by ``count``.
        total_variance: The trace of the covariance matrix.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) @ (self.components / np.sqrt(self.variances))


def fit_whitening(vectors: DataFrame, components: int) -> dict[int, WhiteningModel]:
    """Fit up to ``components`` principal components for each distinct ``embedding`` dimension.

    Duplicates and zero vectors are included. A vector is skipped if it is null or empty, or has an
    element that is null, non-finite or exceeds ``MAX_ABS_VALUE`` in magnitude. Zero-variance
    directions are dropped, so identical vectors yield no components. For tied eigenvalues, any
    basis of the eigenspace may be returned. Other columns are ignored, and empty input returns an
    empty dict.
    """
    embeddings = vectors.select("embedding")
    spectra = tree_reduce_partitions(
        embeddings, _compute_spectra, partial(_merge_by_length, Spectrum.merged)
    )
    bases = {
        dim: (
            spectrum.mean,
            np.linalg.qr(spectrum.vectors[:, -components - EXTRA_COMPONENTS :])[0],
        )
        for dim, spectrum in spectra.items()
    }

    def project(dim: int, rows: np.ndarray) -> np.ndarray:
        mean, basis = bases[dim]
        return np.column_stack(
            [(rows - mean) @ basis, np.linalg.norm(rows - mean, axis=1)]
        )

    models = {}
    for dim, moments in _compute_moments(embeddings, project).items():
        mean, basis = bases[dim]
        variances, eigenvectors = np.linalg.eigh(_compute_covariance(moments)[:-1, :-1])
        noise_floor = max(
            MIN_VARIANCE_SHARE * variances[-1], (1e-14 * np.linalg.norm(mean)) ** 2
        )
        top_indices = np.flatnonzero(variances > noise_floor)[::-1][:components]
        axes = basis @ eigenvectors[:, top_indices]
        axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(top_indices))])
        total_variance = moments[-1, -1] / moments[0, 0]
        models[dim] = WhiteningModel(
            spectra[dim].count, mean, axes, variances[top_indices], total_variance
        )
    return models


def whiten(vectors: DataFrame, models: Mapping[int, WhiteningModel]) -> DataFrame:
    """Add ``whitened``: each embedding centred, projected onto the components and scaled to unit variance.

    The result is null for vectors that ``fit_whitening`` skips or whose dimension has no model. All
    rows and columns are preserved, except that an existing ``whitened`` column is overwritten.
    """
    distribute_library(vectors.sparkSession)

    def whiten_batch(embeddings):
        groups = [
            group for group in _iter_valid_vectors(embeddings) if group[0] in models
        ]
        sizes = np.zeros(len(embeddings), np.int64)
        is_null = np.ones(len(embeddings), bool)
        for dim, indices, _ in groups:
            sizes[indices], is_null[indices] = len(models[dim].variances), False
        list_offsets = offsets(sizes)
        values = np.zeros(list_offsets[-1])
        for dim, indices, rows in groups:
            result = models[dim].apply(rows)
            values[list_offsets[indices, None] + np.arange(result.shape[1])] = result
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), values, mask=pa.array(is_null)
        )

    return vectors.withColumn(
        "whitened", F.arrow_udf(whiten_batch, "array<double>")("embedding")
    )


def identity_error(vectors: DataFrame, models: Mapping[int, WhiteningModel]) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix."""
    embeddings = vectors.select("embedding").where(
        F.size("embedding").isin(list(models))
    )
    moments = _compute_moments(embeddings, lambda dim, rows: models[dim].apply(rows))
    errors = (
        _compute_covariance(matrix) - np.eye(len(matrix) - 1)
        for matrix in moments.values()
    )
    return max((float(np.abs(error).max(initial=0)) for error in errors), default=0.0)


def _iter_valid_vectors(
    embeddings: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Group valid vectors by dimension and yield ``(dimension, row indices, matrix)``."""
    dims = pc.list_value_length(embeddings).fill_null(0).to_numpy()
    for dim in np.unique(dims[dims > 0]).tolist():
        indices = np.flatnonzero(dims == dim)
        rows = to_matrix(pa.chunked_array([embeddings.take(indices)]), dim)
        is_valid = (np.abs(rows) <= MAX_ABS_VALUE).all(axis=1)
        if is_valid.any():
            yield dim, indices[is_valid], rows[is_valid]


def _compute_spectra(batches: Iterable[pa.RecordBatch]) -> dict[int, Spectrum]:
    spectra = {}
    for batch in batches:
        for dim, _, rows in _iter_valid_vectors(batch["embedding"]):
            spectra[dim] = spectra.get(dim, Spectrum.empty(dim)).with_rows(rows)
    return spectra


def _compute_moments(
    embeddings: DataFrame, feature_fn: Callable[[int, np.ndarray], np.ndarray]
) -> dict[int, np.ndarray]:
    """For each dimension, sum the outer products of ``[1, *features]`` over all valid vectors."""

    def aggregate_partition(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
        moments = {}
        for batch in batches:
            for dim, _, rows in _iter_valid_vectors(batch["embedding"]):
                values = np.column_stack([np.ones(len(rows)), feature_fn(dim, rows)])
                moments[dim] = moments.get(dim, 0) + values.T @ values
        return moments

    return tree_reduce_partitions(
        embeddings, aggregate_partition, partial(_merge_by_length, operator.add)
    )


def _compute_covariance(moments: np.ndarray) -> np.ndarray:
    """Compute the covariance from the moments of features already centred up to rounding error."""
    means = moments[0, 1:] / moments[0, 0]
    return moments[1:, 1:] / moments[0, 0] - np.outer(means, means)


def _merge_by_length(combine: Callable, left: dict, right: dict) -> dict:
    return (
        left
        | right
        | {key: combine(left[key], right[key]) for key in left.keys() & right}
    )
