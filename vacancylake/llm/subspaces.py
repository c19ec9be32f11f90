"""Range joins over low-dimensional blocks of a rotated vector space.

Unit vectors with a cosine similarity of at least ``t`` are within a squared distance of ``2 - 2t``.
If their coordinates are split into blocks, at least one block contributes no more than its
proportional share of that distance. With the blocks arranged in a ring, there is also a starting
block from which every run of consecutive blocks stays within its share (the pigeonring principle,
Qin and Xiao 2018). A pair is a candidate in a block if the first few runs from that block do.

Each block's subspace is partitioned into cells by a k-d tree. A point is replicated to every cell
within half the block's radius, so a pair in range is co-located in the cell containing its midpoint.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

# The number of consecutive blocks over which a candidate must stay within its distance budget.
RUN_BLOCKS = 3

# Rotated coordinates are quantized to bytes with this many steps per standard deviation. Squared
# distances are then exact in float32, so all tasks agree on where a pair is assigned.
_STEPS = 48
_FINE_SCALE = 1 << 24

# A split must reduce a cell's pair count to less than this fraction.
_MAX_SPLIT_COST_RATIO = 0.98
_SPLIT_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)

_LEAF_ROWS = 256
_PROBE_BATCH_SIZE = 2048


class CandidatePairs(NamedTuple):
    """Left and right row indices, with a mask of the combinations that are still candidates."""

    left: np.ndarray
    right: np.ndarray
    mask: np.ndarray

    def where(self, condition: np.ndarray) -> CandidatePairs:
        """Filter the pairs by ``condition`` and drop rows with no remaining candidates."""
        mask = self.mask & condition
        rows = np.flatnonzero(mask.any(axis=1))
        columns = np.flatnonzero(mask.any(axis=0))
        return CandidatePairs(
            self.left[rows], self.right[columns], mask[rows].take(columns, axis=1)
        )

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return the pairwise squared distances between the left and right rows of ``points``."""
        left = points.take(self.left, axis=0)
        right = points.take(self.right, axis=0)
        left_augmented = np.column_stack(
            [left, _squares(left), np.ones(len(left), np.float32)]
        )
        right_augmented = np.column_stack(
            [-2 * right, np.ones(len(right), np.float32), _squares(right)]
        )
        return left_augmented @ right_augmented.T

    def ends(self) -> tuple[np.ndarray, np.ndarray]:
        rows, columns = np.nonzero(self.mask)
        return self.left[rows], self.right[columns]


@dataclass(frozen=True)
class CellTree:
    """A k-d tree whose nodes are half-open boxes ``[low, high)`` and whose leaves are the cells.

    Attributes:
        halves: The index of each node's lower child, or 0 for a leaf. The upper child comes next.
        reach: A point is assigned to every cell within this squared distance.
    """

    low: np.ndarray
    high: np.ndarray
    halves: np.ndarray
    reach: float

    @classmethod
    def fit(cls, sample: np.ndarray, sq_radius: float, cell_rows: float) -> CellTree:
        """Split each node assigned over ``cell_rows`` sample points, if that reduces comparisons.

        Every cell contains at least one sample point, so the sample size bounds the tree size.
        """
        unbounded = np.full(sample.shape[1], np.inf, np.float32)
        low = [-unbounded]
        high = [unbounded]
        children = [0]
        stack = [(0, sample)]
        while stack:
            node, points = stack.pop()
            if len(points) > cell_rows and (
                child_boxes := _find_best_split(
                    points, low[node], high[node], sq_radius
                )
            ):
                children[node] = len(children)
                for child_low, child_high in child_boxes:
                    stack.append(
                        (
                            len(children),
                            points[
                                _squared_distances_to_box(points, child_low, child_high)
                                <= sq_radius
                            ],
                        )
                    )
                    low.append(child_low)
                    high.append(child_high)
                    children.append(0)
        return cls(np.array(low), np.array(high), np.array(children), sq_radius)

    def cells_near(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(cell, row_indices)`` for each cell that has points within ``reach``."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            rows = rows[
                _squared_distances_to_box(points[rows], self.low[node], self.high[node])
                <= self.reach
            ]
            if len(rows) and (lower_child := int(self.halves[node])):
                stack += [(lower_child, rows), (lower_child + 1, rows)]
            elif len(rows):
                yield node, rows

    def meet_in(self, cell: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the left-right point pairs whose midpoint lies in ``cell``."""
        low, high = self.low[cell], self.high[cell]
        inside = np.ones((len(left), len(right)), bool)
        for axis in np.flatnonzero(np.isfinite(low) | np.isfinite(high)):
            sums = left[:, axis, None] + right[:, axis]
            inside &= (2 * low[axis] <= sums) & (sums < 2 * high[axis])
        return inside


@dataclass(frozen=True)
class Subspaces:
    """A random rotation, which spreads differences evenly over the axes, split into blocks.

    Attributes:
        budget: The per-axis share of the maximum squared distance between matching vectors.
    """

    rotation: np.ndarray
    widths: tuple[int, ...]
    budget: int
    trees: tuple[CellTree, ...] = ()

    @classmethod
    def fit(
        cls,
        unit_vectors: np.ndarray,
        min_cosine: float,
        block_width: int,
        cell_rows: float,
    ) -> Subspaces:
        """Fit a tree per block to sampled unit vectors, targeting at most ``cell_rows`` per cell."""
        dim = unit_vectors.shape[1]
        rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(dim, dim)))[0]
        widths = tuple(map(len, np.array_split(range(dim), -(-dim // block_width))))
        # Quantization can move two points apart by at most just over one step per axis.
        budget = math.ceil((_STEPS * math.sqrt(2 - 2 * min_cosine) + 1.01) ** 2)
        subspaces = cls(np.rint(rotation * _FINE_SCALE), widths, budget)
        trees = (
            CellTree.fit(points, budget * points.shape[1] / 4, cell_rows)
            for points in subspaces.split(unit_vectors)
        )
        return replace(subspaces, trees=tuple(trees))

    def split(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Rotate and quantize unit vectors, and split their coordinates into blocks.

        The rotation uses integer values, so the result does not depend on summation order.
        Clipping never increases the distance between two points.
        """
        scale = _STEPS * math.sqrt(len(self.rotation)) / _FINE_SCALE**2
        points = np.rint(
            np.rint(unit_vectors * _FINE_SCALE) @ self.rotation * scale
        ).clip(-127, 127)
        return split_columns(points, self.widths)

    def run_from(self, block: int) -> list[int]:
        """Return the consecutive blocks that determine whether a pair is a candidate in ``block``."""
        num_blocks = len(self.widths)
        return [
            (block + step) % num_blocks for step in range(min(RUN_BLOCKS, num_blocks))
        ]

    def candidates(
        self, pairs: CandidatePairs, block_points: list[np.ndarray]
    ) -> CandidatePairs:
        """Keep the pairs that stay within the distance budget on every prefix of a run of blocks."""
        cumulative_budget = 0
        for prefix_length, points in enumerate(block_points, 1):
            if not pairs.mask.size:
                break
            cumulative_budget += self.budget * points.shape[1]
            distances = pairs.distances(points)
            for previous_points in block_points[: prefix_length - 1]:
                distances += pairs.distances(previous_points)
            pairs = pairs.where(distances <= cumulative_budget)
        return pairs

    def is_candidate(
        self, pairs: CandidatePairs, block_points: list[np.ndarray]
    ) -> np.ndarray:
        """Return a mask of the left-right row combinations that pass the ``candidates`` filter."""
        excess = [
            pairs.distances(points) - self.budget * points.shape[1]
            for points in block_points
        ]
        return (np.cumsum(excess, axis=0) <= 0).all(axis=0)


def split_columns(
    points: np.ndarray, widths: list[int] | tuple[int, ...]
) -> list[np.ndarray]:
    blocks = np.split(points, np.cumsum(widths)[:-1], axis=1)
    return [np.ascontiguousarray(block, np.float32) for block in blocks]


def iter_nearby_pairs(
    points: np.ndarray,
    max_sq_distance: float,
    rows: np.ndarray,
    other_rows: np.ndarray | None = None,
) -> Iterator[CandidatePairs]:
    """Yield batches containing every pair within ``max_sq_distance`` once, plus false positives.

    ``rows`` are joined with ``other_rows``, or self-joined if it is omitted. They are recursively
    split in half along the axis of highest variance, and each half keeps only the probe rows
    within range of its bounding box.
    """
    is_self_join = other_rows is None
    stack = [(rows, rows[:0] if is_self_join else other_rows)] if len(rows) else []
    while stack:
        node_rows, probe_rows = stack.pop()
        node_points = points.take(node_rows, axis=0)
        probe_points = points.take(probe_rows, axis=0)
        probe_rows = probe_rows.compress(
            _squared_distances_to_box(
                probe_points, node_points.min(axis=0), node_points.max(axis=0)
            )
            <= max_sq_distance
        )
        if len(node_rows) > _LEAF_ROWS:
            lower, upper = np.array_split(
                node_rows[node_points[:, node_points.var(axis=0).argmax()].argsort()], 2
            )
            lower_probe_rows = (
                np.append(probe_rows, upper) if is_self_join else probe_rows
            )
            stack += [(upper, probe_rows), (lower, lower_probe_rows)]
            continue
        if is_self_join:
            yield CandidatePairs(
                node_rows, node_rows, ~np.tri(len(node_rows), dtype=bool)
            )
        for start in range(0, len(probe_rows), _PROBE_BATCH_SIZE):
            probe_batch = probe_rows[start : start + _PROBE_BATCH_SIZE]
            yield CandidatePairs(
                node_rows,
                probe_batch,
                np.ones((len(node_rows), len(probe_batch)), bool),
            )


def _find_best_split(
    points: np.ndarray, low: np.ndarray, high: np.ndarray, sq_radius: float
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the two child boxes that minimize the pair count, or ``[]`` if no split saves enough."""
    inside = points[((low <= points) & (points < high)).all(axis=1)]
    best_split = []
    best_cost = _MAX_SPLIT_COST_RATIO * len(points) ** 2
    for axis, thresholds in enumerate(
        np.rint(np.quantile(inside, _SPLIT_QUANTILES, axis=0)).T
    ):
        for threshold in np.unique(thresholds[thresholds > inside[:, axis].min()]):
            lower_end, upper_start = high.copy(), low.copy()
            lower_end[axis] = upper_start[axis] = threshold
            child_boxes = [(low, lower_end), (upper_start, high)]
            cost = sum(
                np.count_nonzero(_squared_distances_to_box(points, *box) <= sq_radius)
                ** 2
                for box in child_boxes
            )
            if cost < best_cost:
                best_split, best_cost = child_boxes, cost
    return best_split


def _squared_distances_to_box(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to an axis-aligned box."""
    return _squares(points - np.minimum(np.maximum(points, low), high))


def _squares(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
