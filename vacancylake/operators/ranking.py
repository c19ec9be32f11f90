"""Skew-resistant row selection, numbering and ranking for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Ids are grouped into blocks of 2**14, and those into at most 2**25 parent blocks of 2**25 each.
# No window partition exceeds 2**25 rows, however the ids are distributed over their 64 bits.
_ID_BLOCK_SHIFTS = (39, 14)

# When computing quantiles, values within about 0.4% of each other share a bucket.
_BUCKETS_PER_LOG_UNIT = 256

_TOP_N_SALT_BUCKETS = 64


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Each task shuffles at most one row per key."""
    return _select_row_per_key(df, keys, order_by, F.min_by)


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. Each task shuffles at most one row per key."""
    return _select_row_per_key(df, keys, order_by, F.max_by)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_columns = F.struct(*(name for name in df.columns if name not in keys))
    selected = df.groupBy(*keys).agg(
        agg_func(non_key_columns, F.struct(*order_by)).alias("picked")
    )
    return selected.select(*keys, "picked.*")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "rank_no",
) -> DataFrame:
    """Return the top ``n`` rows per key, with their 1-based rank in ``rank_column``.

    No task receives all rows of a key. Spark's window group limit optimization ensures this for
    ``n`` up to a threshold. Above it, keys are salted and each salt bucket is first reduced to its
    top rows.
    """

    def take_top_n(candidates: DataFrame, *partition_columns: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*order_by)
        )
        return candidates.withColumn(rank_column, rank).where(F.col(rank_column) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = df.withColumn(
            "top_share", F.pmod(F.xxhash64(*df.columns), F.lit(_TOP_N_SALT_BUCKETS))
        )
        df = take_top_n(salted, *keys, "top_share").drop("top_share", rank_column)
    return take_top_n(df, *keys)


def with_cumulative_weight(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight_column: str
) -> DataFrame:
    """Add ``before``, the exclusive running sum of weights per key, and ``total``, the key's sum.

    ``order_by`` lists block columns from coarse to fine, then a column that is unique within a
    key. Running sums are computed within each block and across block totals, never over a whole
    key.
    """
    *block_columns, sort_column = order_by

    def sum_preceding(window: WindowSpec) -> Column:
        running_window = window.orderBy(sort_column).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(weight_column).over(running_window) - F.col(weight_column)

    if not block_columns:
        key_window = Window.partitionBy(*keys)
        return df.withColumns(
            {
                "before": sum_preceding(key_window),
                "total": F.sum(weight_column).over(key_window),
            }
        )

    # Use a struct as the join key so that the join is null-safe.
    block_key = F.struct(*keys, *block_columns).alias("block")
    block_totals = df.groupBy(*keys, *block_columns).agg(
        F.sum(weight_column).alias(weight_column)
    )
    block_offsets = with_cumulative_weight(
        block_totals, keys, block_columns, weight_column
    )
    return (
        df.select("*", block_key)
        .join(
            block_offsets.select(block_key, F.col("before").alias("offset"), "total"),
            "block",
        )
        .withColumn(
            "before", F.col("offset") + sum_preceding(Window.partitionBy("block"))
        )
        .drop("block", "offset")
    )


def with_row_number_by_id(
    df: DataFrame, keys: Sequence[str], id_column: str, output_column: str
) -> DataFrame:
    """Add a 1-based, gapless row number per key, ordered by an integer id unique within the key."""
    block_columns = {
        f"id_block_{bits}": F.shiftright(id_column, bits) for bits in _ID_BLOCK_SHIFTS
    }
    with_blocks = df.withColumns({**block_columns, "one": F.lit(1)})
    cumulative = with_cumulative_weight(
        with_blocks, keys, [*block_columns, id_column], "one"
    )
    return cumulative.select(*df.columns, (F.col("before") + 1).alias(output_column))


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Count the ``occurrences`` of each non-null ``value`` per key."""
    values = df.select(*keys, value.alias("value")).where(F.isnotnull("value"))
    return values.groupBy(*keys, "value").agg(F.count("*").alias("occurrences"))


def exact_quantiles(
    counts: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute ``size``, ``mean`` and the named exact quantiles per key from ``value_counts``.

    A quantile is the value at position ``probability * (size - 1)``, interpolated linearly. Unlike
    Spark's ``percentile``, this never holds all values of a key in one task.
    """
    value = F.col("value")
    occurrences = F.col("occurrences")
    preceding_count = F.col("before")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    cumulative = with_cumulative_weight(
        counts.withColumn("value_block", bucket),
        keys,
        ["value_block", "value"],
        "occurrences",
    )

    def value_at(position: Column) -> Column:
        return F.max(
            F.when(
                (preceding_count <= position)
                & (position < preceding_count + occurrences),
                value,
            )
        )

    def quantile(probability: float) -> Column:
        position = (F.col("total") - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return cumulative.groupBy(*keys).agg(
        F.sum(occurrences).alias("size"),
        (F.sum(value * occurrences) / F.sum(occurrences)).alias("mean"),
        *(
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
    )


def top_items_per_key(
    counts: DataFrame, key: str, item_column: str, n: int
) -> DataFrame:
    """Return each key's top ``n`` items by ``count`` as a '|'-delimited ``top_items`` string.

    Ties are broken by item.
    """
    ranked = top_n_per_key(counts, [key], [F.desc("count"), item_column], n)
    sorted_items = F.sort_array(F.collect_list(F.struct("rank_no", item_column)))
    return ranked.groupBy(key).agg(
        F.array_join(sorted_items[item_column], "|").alias("top_items")
    )
