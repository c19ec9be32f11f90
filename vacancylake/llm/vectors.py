"""Helpers for validating and sampling embeddings and converting them to NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_vectors_by_length(vectors: DataFrame) -> dict[int, int]:
    """Count valid embeddings per dimension. Distances are only defined within one dimension."""
    return dict(
        sorted(
            vectors.where(is_valid_embedding())
            .groupBy(F.size("embedding"))
            .count()
            .collect()
        )
    )


def is_valid_embedding() -> Column:
    """Return a predicate that ``embedding`` is non-null, non-zero and has only finite elements."""
    all_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    return F.coalesce(
        all_finite & F.exists("embedding", lambda x: x != 0), F.lit(False)
    )


def to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert embeddings of dimension ``dim`` to a float64 matrix with one row per embedding."""
    return pc.list_flatten(embeddings).to_numpy().astype(np.float64).reshape(-1, dim)


def is_sampled(fraction: Column | float) -> Column:
    """Return a predicate that deterministically samples about ``fraction`` of rows by ``vec_id`` hash."""
    return F.xxhash64("vec_id") / 2.0**64 + 0.5 <= fraction


def sample_matrix(vectors: DataFrame, dim: int, max_rows: int) -> np.ndarray:
    """Collect up to ``max_rows`` distinct embeddings into a matrix, selected and ordered by hash."""
    sample = (
        vectors.select("embedding")
        .distinct()
        .orderBy(F.xxhash64("embedding"))
        .limit(max_rows)
    )
    return to_matrix(sample.toArrow()["embedding"], dim)
