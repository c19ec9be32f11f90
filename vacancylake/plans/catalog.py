"""Catalog of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every ``(spark, data_dir)`` function defined in this package's ``queries`` modules."""
    queries = {}
    for path in sorted(Path(__file__).parent.glob("*/queries.py")):
        module = import_module(f"{__package__}.{path.parent.name}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_query = list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]
            if is_query and function.__module__ == module.__name__:
                queries[name] = function
    return queries
