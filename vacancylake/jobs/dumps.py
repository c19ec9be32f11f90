"""Dump and restore a store as one CSV folder per table, for exchange with a relational database.

Files are UTF-8 with a header row. Null is an unquoted empty field and the empty string is a quoted
one. Quotes are escaped by doubling, backslashes are literal, timestamps have microsecond precision,
and summaries are serialized as JSON. Files are written with LF line endings. Files with CRLF line
endings also load, and every CRLF in them is normalized to LF.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake.jobs.exports import summary_json
from vacancylake.jobs.integrity import count_violations
from vacancylake.runtime import run_concurrently
from vacancylake.schemas import CORE_TABLES, SUMMARY_TYPE, Table
from vacancylake.sources.store import Store, Version

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# This column references the store's own landing logs, so it has no database equivalent.
_EXCLUDED_COLUMN = "content_seq"


def dump_store(version: Version, folder: str) -> None:
    """Write the six core tables of a version to ``folder``, which must not already contain them."""

    def dump_table(table: Table) -> None:
        string_columns = (
            (
                summary_json(name)
                if dtype == SUMMARY_TYPE
                else F.col(name).cast("string")
            ).alias(name)
            for name, dtype in _get_dump_fields(table).items()
        )
        writer = (
            version.read(table)
            .select(*string_columns)
            .write.options(lineSep="\n", **_CSV_OPTIONS)
        )
        writer.csv(f"{folder}/{table.name}")

    run_concurrently(
        version.spark, *(partial(dump_table, table) for table in CORE_TABLES)
    )


def restore_store(store: Store, folder: str) -> dict[str, int]:
    """Restore a dump into an empty store, and return the violation count per key constraint.

    Rows that violate a constraint are still loaded. A malformed record fails the job, and nothing
    is committed.
    """
    if store.current().number:
        raise ValueError(f"{store.folder} already holds a store")
    with store.change() as txn:
        tables = {
            table: _read_dump(store.spark, folder, table) for table in CORE_TABLES
        }
        run_concurrently(
            store.spark, *(partial(txn.replace, *pair) for pair in tables.items())
        )
        return count_violations(txn)


def _get_dump_fields(table: Table) -> dict[str, str]:
    return {
        name: dtype for name, dtype in table.fields.items() if name != _EXCLUDED_COLUMN
    }


def _read_dump(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    fields = _get_dump_fields(table)
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        f"{folder}/{table.name}",
        schema=", ".join(f"{name} string" for name in fields),
        enforceSchema=False,
        multiLine=True,
        mode="FAILFAST",
        unescapedQuoteHandling="RAISE_ERROR",
        # Unquoted empty fields are always null. A random sentinel keeps quoted ones non-null.
        nullValue=uuid.uuid4().hex,
    )
    typed_columns = (
        _cast_or_raise(table, name, dtype).alias(name) for name, dtype in fields.items()
    )
    return raw_df.select(*typed_columns, F.lit(None).alias(_EXCLUDED_COLUMN))


def _cast_or_raise(table: Table, name: str, dtype: str) -> Column:
    raw_value = F.col(name)
    if dtype == SUMMARY_TYPE:
        return F.from_json(raw_value, dtype, {"mode": "FAILFAST"})
    error_message = F.concat(
        F.lit(f"Malformed {dtype} in {table.name}.{name}: "), raw_value
    )
    return F.when(
        raw_value.isNotNull(),
        F.coalesce(raw_value.try_cast(dtype), F.raise_error(error_message)),
    )
