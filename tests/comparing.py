"""Helpers for comparing a DataFrame with the result of a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame

from vacancylake.plans.statements import statement


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for entry in os.scandir(data_dir):
            if entry.name.endswith(".parquet"):
                path = f"{entry.path}/*.parquet" if entry.is_dir() else entry.path
                view = entry.name.removesuffix(".parquet")
                connection.sql(
                    f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{path}')"
                )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_sql(
    result_df: DataFrame, query_name: str, data_dir: str, allow_empty: bool = False
) -> None:
    """Assert that ``result_df`` matches the reference query on every column the query returns.

    A null id in the reference result is a placeholder for a newly generated id, and matches any id
    greater than the existing ones.
    """
    expected = run_sql(statement(query_name), data_dir)
    assert expected or allow_empty, f"{query_name} has no rows to compare"
    actual = [row.asDict() for row in result_df.collect()]
    if any(row.get("id", 0) is None for row in expected):
        for dimension in {row.get("dimension") for row in expected}:
            _nullify_new_ids(
                [row for row in actual if row.get("dimension") == dimension],
                [row for row in expected if row.get("dimension") == dimension],
            )
    assert_same_rows(actual, expected)


def _nullify_new_ids(actual: list[dict], expected: list[dict]) -> None:
    assert len({row["id"] for row in actual} - {None}) == len(
        actual
    ), "ids are not unique"
    max_existing_id = max(
        (row["id"] for row in expected if row["id"] is not None), default=0
    )
    for row in actual:
        if row["id"] > max_existing_id:
            row["id"] = None


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that two lists contain the same rows in any order, within floating-point tolerance."""
    columns = list(expected[0]) if expected else []

    def project_and_sort(rows: list[dict]) -> list[dict]:
        sort_cols = [
            name
            for name in columns
            if not any(isinstance(r[name], float) for r in rows)
        ]
        projected = [{name: row[name] for name in columns} for row in rows]
        return sorted(
            projected, key=lambda row: [repr(row[name]) for name in sort_cols]
        )

    for actual_row, expected_row in zip(
        project_and_sort(actual), project_and_sort(expected)
    ):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in columns
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {actual_row}"
    assert len(actual) == len(expected)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
