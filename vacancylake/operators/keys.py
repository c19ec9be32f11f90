"""Surrogate key generation and lookups between board names and source ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ID_BUCKETS = 16_384


def with_new_ids(df: DataFrame, key: Sequence[str], last_id: int) -> DataFrame:
    """Assign each row a distinct surrogate id above ``last_id``. ``key`` must be unique.

    Keys are hashed into buckets, and bucket ``n`` allocates every ``ID_BUCKETS``-th id starting at
    offset ``n``. This needs one evenly distributed shuffle and no coordination. The ids are
    deterministic for a given set of keys, so task retries and reruns reproduce them. They are not
    contiguous.
    """
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("id_lane").orderBy(*key)).cast("long")
        - 1
    )
    return (
        df.withColumn("id_lane", F.pmod(F.xxhash64(*key), F.lit(ID_BUCKETS)))
        .withColumn(
            "id", index_in_bucket * ID_BUCKETS + F.col("id_lane") + (last_id + 1)
        )
        .drop("id_lane")
    )


def boards(sources: DataFrame) -> DataFrame:
    """Return a ``(web_source, website)`` lookup table, joinable on either column."""
    return sources.select(F.col("id").alias("web_source"), "website")


def filter_by_board(
    df: DataFrame, sources: DataFrame, website: str | None
) -> DataFrame:
    """Filter to one website's ``web_source``: no rows if it is unknown, all rows if it is None.

    The board's id is looked up first so that the filter uses a literal and is pushed down to the
    scan.
    """
    if website is None:
        return df
    source = sources.where(F.col("website") == website).select("id").first()
    return df.where(F.col("web_source") == (source.id if source else None))


def with_store_key(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the store key to rows with ``website`` and ``web_id``, dropping unknown websites."""
    return df.join(boards(sources), "website").withColumn(
        "vacancy_web_id", F.col("web_id")
    )


def with_board_key(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``website`` and ``web_id`` to rows with the store key."""
    return df.join(boards(sources), "web_source").withColumn(
        "web_id", F.col("vacancy_web_id")
    )
