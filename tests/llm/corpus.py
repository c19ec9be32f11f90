"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake.runtime import stage

# Synthetic texts that tend to break tokenizers and splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "12 345 -- ?!",
    "a",
    "  two  spaces   and\ttabs \r\n ",
    "It's <|endoftext|> <s> <0x41> \x00 nul",
    "İstanbul ΟΔΥΣΣΕΥΣ straße e\u0301 café \xa0x \u3000 y",
    "東京 😀😀 \U0010ffff",
    " " * 40 + "indented," + "=" * 70,
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a multi-partition ``(doc_id, text)`` DataFrame with optional extra columns."""
    docs = spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)
    return with_extra_columns(docs, *extra_columns)


def embeddings(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a multi-partition ``(vec_id, embedding)`` DataFrame with optional extra columns."""
    records = [
        (key, row.tolist() if isinstance(row, np.ndarray) else row) for key, row in rows
    ]
    vectors = spark.createDataFrame(
        records, "vec_id bigint, embedding array<float>"
    ).coalesce(3)
    return with_extra_columns(vectors, *extra_columns)


def make_file_backed_embeddings(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Build a file-backed ``(vec_id, embedding)`` DataFrame from the rows of a large matrix."""
    table = pa.table({"vec_id": np.arange(len(matrix)), "embedding": list(matrix)})
    return stage(spark.createDataFrame(table), "vectors")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in names))


def make_invalid_embeddings(dim: int) -> list[list | None]:
    tail = [1.0] * (dim - 1)
    return [
        None,
        [],
        [0.0] * dim,
        [None, *tail],
        [np.nan, *tail],
        [-np.inf, *tail],
        tail,
    ]


def make_random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdeghiklmnoprstu"
) -> str:
    """Generate a text of ``n_words`` random words using the characters in ``alphabet``."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def read_sample_table(data_dir: str, name: str, key: str = "doc_id") -> dict[int, dict]:
    return {
        row[key]: row for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    }


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each id to its degree and the smallest id in its connected component."""
    neighbors, component_ids = defaultdict(set), {}
    for left, right in edges:
        neighbors[left].add(right)
        neighbors[right].add(left)
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack.extend(neighbors[node])
    return {node: (len(neighbors[node]), root) for node, root in component_ids.items()}
