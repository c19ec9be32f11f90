"""Validate a store's unique, foreign key and not-null constraints, which Parquet does not enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.schemas import (
    CITIES,
    COUNTRIES,
    EMPLOYERS,
    QUEUE,
    SOURCES,
    STORE_KEY,
    VACANCIES,
    Table,
)
from vacancylake.sources.store import Version
from vacancylake.sources.tables import TableReader

_NATURAL_KEYS = {
    SOURCES: ["website"],
    EMPLOYERS: ["title"],
    COUNTRIES: ["country_code"],
    CITIES: ["city_name"],
    VACANCIES: STORE_KEY,
    QUEUE: STORE_KEY,
}
_FOREIGN_KEYS = {
    VACANCIES: {
        "web_source": SOURCES,
        "employer": EMPLOYERS,
        "country": COUNTRIES,
        "city": CITIES,
    },
    QUEUE: {"web_source": SOURCES},
}


class IntegrityError(RuntimeError):
    """Raised when a store has a duplicate key, a null key or an orphaned foreign key."""


def build_key_report(read: TableReader) -> DataFrame:
    """Count the distinct ``key_values`` of each key, and how many are ``repeated`` or ``missing``.

    A value is missing if a foreign key references it but no parent row exists. ``nulls`` counts
    the rows with a null in any column of their primary or natural key. All keys are checked in a
    single shuffle.
    """
    occurrences = reduce(
        DataFrame.union, (_get_key_occurrences(read, table) for table in _NATURAL_KEYS)
    )
    row_count = F.col("owners")
    has_value = F.isnotnull("value")
    return (
        occurrences.where(has_value | (F.col("owns") == 1))
        .groupBy("key_name", "value")
        .agg(F.sum("owns").alias("owners"))
        .groupBy("key_name")
        .agg(
            F.count("value").alias("key_values"),
            F.count_if(has_value & (row_count > 1)).alias("repeated"),
            F.count_if(row_count == 0).alias("missing"),
            F.sum(F.when(has_value, 0).otherwise(row_count)).alias("nulls"),
        )
    )


def count_violations(version: Version) -> dict[str, int]:
    """How many values break each rule, as in ``{'employers.id missing': 2}``; empty if sound."""
    return {
        f"{row.key_name} {violation_type}": row[violation_type]
        for row in build_key_report(version.read).collect()
        for violation_type in ("repeated", "missing", "nulls")
        if row[violation_type]
    }


def _get_key_occurrences(read: TableReader, table: Table) -> DataFrame:
    """Unpivot the key columns of ``table`` into ``(key_name, value, owns)`` rows.

    ``owns`` is 1 for primary and natural keys and 0 for foreign keys, so it must sum to 1 per value.
    """
    key_label, key_expr = (
        sep.join(_NATURAL_KEYS[table]) for sep in (", ", " || ' ' || ")
    )
    stack_rows = [
        f"'{table.name}.id', string(id), 1",
        f"'{table.name}({key_label})', {key_expr}, 1",
        *(
            f"'{target.name}.id', string({column}), 0"
            for column, target in _FOREIGN_KEYS.get(table, {}).items()
        ),
    ]
    stack_expr = (
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (key_name, value, owns)"
    )
    return read(table).selectExpr(stack_expr)


def check_integrity(version: Version, inherited_from: Version | None = None) -> None:
    """Raise if ``version`` has more violations of any constraint than its parent version.

    Without ``inherited_from``, any violation raises.
    """
    violations = count_violations(version)
    baseline = count_violations(inherited_from) if violations and inherited_from else {}
    if any(
        count > baseline.get(constraint, 0) for constraint, count in violations.items()
    ):
        raise IntegrityError(f"Version {version.number} breaks its keys: {violations}")
