"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

Adding ``v vᵀ`` to a matrix with eigenvalues ``d`` moves them to the roots of the secular equation
``1 + Σ z² / (d - λ) = 0``, where ``z`` is ``v`` in the old eigenbasis (Bunch, Nielsen and
Sorensen 1978). Eigenpairs unaffected by the update are deflated first. The new eigenvectors use a
``z`` recomputed from the roots, which keeps them orthogonal (Gu and Eisenstat 1994).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_EPSILON = np.finfo(np.float64).eps

# Bisection alone would converge within this limit. The slowest root usually takes about 12 steps.
_MAX_ITERATIONS = 300


@dataclass(frozen=True)
class Spectrum:
    """The count and mean of a set of vectors, and the eigenpairs of their centered scatter matrix.

    ``values`` holds the eigenvalues in ascending order, and the columns of ``vectors`` are the
    corresponding eigenvectors.
    """

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dim: int) -> Spectrum:
        return cls(0, np.zeros(dim), np.zeros(dim), np.eye(dim))

    def with_rows(self, rows: np.ndarray) -> Spectrum:
        """Return the spectrum after adding one or more row vectors.

        The R factor from a QR decomposition of the centered rows has the same scatter matrix, so
        the number of updates per batch is bounded by the dimension, regardless of the row count.
        """
        mean = rows.mean(axis=0)
        return self._joined(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def merged(self, other: Spectrum) -> Spectrum:
        """Merge with another spectrum, applying one rank-one update for each of its eigenpairs."""
        return self._joined(
            other.count, other.mean, (other.vectors * np.sqrt(other.values)).T
        )

    def _joined(self, count: int, mean: np.ndarray, factors: np.ndarray) -> Spectrum:
        total = self.count + count
        mean_delta = mean - self.mean
        values, vectors = self.values, self.vectors
        for factor in (*factors, mean_delta * math.sqrt(self.count * count / total)):
            values, vectors = rank_one_update(values, vectors, factor)
        return Spectrum(
            total, self.mean + mean_delta * (count / total), values, vectors
        )


def rank_one_update(
    values: np.ndarray, vectors: np.ndarray, update: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenpairs, in ascending order, after adding ``outer(update, update)``."""
    z = update @ vectors
    scale = max(values[-1], z @ z)
    if not scale:
        return values, vectors
    poles = values / scale
    z = z / math.sqrt(scale)
    vectors = vectors.copy()
    active = _deflate(poles, z, vectors)
    values = values.copy()
    if len(active):
        poles, z = poles[active], z[active]
        roots, gaps = solve_secular_equation(poles, z * z)
        pole_diffs = poles - poles[:, None]
        np.fill_diagonal(pole_diffs, -1)
        rotation = np.copysign(np.sqrt((gaps / pole_diffs).prod(axis=0)), z) / gaps
        rotation /= np.linalg.norm(rotation, axis=1, keepdims=True)
        values[active], vectors[:, active] = (
            roots * scale,
            vectors[:, active] @ rotation.T,
        )
    order = values.argsort(kind="stable")
    return values[order], vectors[:, order]


def _deflate(poles: np.ndarray, z: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the indices of eigenpairs with non-negligible ``z``, one per distinct eigenvalue.

    For a repeated eigenvalue, Givens rotations are applied in place to ``vectors`` and ``z`` so
    that only the last eigenvector has a nonzero ``z`` component.
    """
    tolerance = 8 * _EPSILON
    nonzero = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > tolerance)
    ties = np.flatnonzero(np.diff(poles[nonzero]) <= tolerance)
    for tie in ties:
        pair = nonzero[tie : tie + 2]
        norm = math.hypot(*z[pair])
        sine, cosine = z[pair] / norm
        vectors[:, pair] = vectors[:, pair] @ [[cosine, sine], [-sine, cosine]]
        z[pair] = 0, norm
    return np.delete(nonzero, ties)


def solve_secular_equation(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all roots of ``1 + Σ weights / (poles - λ)``, and ``poles - root`` for each.

    Each root is computed as an offset from its nearest pole to avoid cancellation error. Each
    iteration solves an approximation using only the two adjacent poles, falling back to bisection.
    """
    indices = np.arange(len(poles))
    side_masks = (np.tri(len(poles)), 1 - np.tri(len(poles)))
    # The last root exceeds the last pole by less than the sum of the weights.
    widths = np.append(np.diff(poles), 4 * weights.sum())
    midpoint_values = 1 + (
        weights / (poles - poles[:, None] - widths[:, None] / 2)
    ).sum(axis=1)
    use_right_pole = midpoint_values < 0
    origins = poles[indices + use_right_pole]
    shifted_poles = poles - origins[:, None]
    left = -widths * use_right_pole
    right, offsets = left + widths, left + widths / 2
    low = np.minimum(offsets, 0)
    high = np.maximum(offsets, 0)

    for _ in range(_MAX_ITERATIONS):
        gaps = shifted_poles - offsets[:, None]
        terms = weights / gaps
        residuals = 1 + terms.sum(axis=1)
        unconverged = np.abs(residuals) > 8 * _EPSILON * (1 + np.abs(terms).sum(axis=1))
        if not unconverged.any():
            return origins + offsets, gaps
        low = np.where(residuals < 0, offsets, low)
        high = np.where(residuals < 0, high, offsets)

        slopes = terms / gaps
        left_slope, right_slope = (
            np.einsum("ij,ij->i", slopes, mask) for mask in side_masks
        )
        left_gap = left - offsets
        right_gap = right - offsets
        left_weight = left_slope * left_gap**2
        right_weight = right_slope * right_gap**2
        # The root of the approximation solves quadratic * t² - linear * t + constant = 0.
        quadratic = residuals - left_slope * left_gap - right_slope * right_gap
        linear = quadratic * (left + right) + left_weight + right_weight
        constant = left_weight * right + right_weight * left
        sqrt_disc = np.sqrt(np.abs(linear**2 - 4 * quadratic * constant))
        with np.errstate(divide="ignore", invalid="ignore"):
            estimates = np.where(
                linear > 0,
                2 * constant / (linear + sqrt_disc),
                (linear - sqrt_disc) / (2 * quadratic),
            )
        estimates = np.where(
            (low < estimates) & (estimates < high), estimates, (low + high) / 2
        )
        offsets = np.where(unconverged, estimates, offsets)
    raise ArithmeticError("The secular equation did not converge.")
