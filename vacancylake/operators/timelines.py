"""Skew-tolerant ordered operations on per-key timelines.

One key may hold a large share of all rows, and a window partitioned by key alone would send them
to a single task. Instead, each timeline is range-partitioned into slots that are processed
independently. Only the boundary rows of each slot are then shuffled into one *boundary partition*
per key. A ``slot`` is any number that is non-decreasing along a timeline; it affects how work is
distributed but never the result.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROWS_PER_SLOT = 100_000
_FEWEST_SLOTS, _MOST_SLOTS = 64, 16_000

_FRAME_THROUGH_CURRENT_ROW = (Window.unboundedPreceding, Window.currentRow)
_FRAME_BEFORE_CURRENT_ROW = (Window.unboundedPreceding, -1)


def even_slots(positions: DataFrame) -> Column:
    """Return a slot expression that spreads the distinct rows of ``positions`` about evenly.

    As in range partitioning, the boundaries are sampled from the data, so slots stay balanced even
    if most rows fall in one hour or share a timestamp. Every row gets a slot, whichever boundaries
    are sampled. Pass raw columns, because ``positions`` is scanned twice.
    """
    row_count = positions.count()
    num_slots = min(max(row_count // _ROWS_PER_SLOT, _FEWEST_SLOTS), _MOST_SLOTS)
    position = F.struct(*positions.columns)
    sampled = positions.where(
        F.xxhash64(position) % max(row_count // num_slots, 1) == 0
    )
    boundary_rows = [
        row.asDict() for row in sorted(sampled.distinct().take(2 * num_slots))
    ]
    boundaries = F.from_json(
        F.lit(
            json.dumps(boundary_rows, default=lambda timestamp: timestamp.isoformat())
        ),
        f"array<{positions.schema.simpleString()}>",
    )

    def advance(index: Column, step: Column) -> Column:
        reached_boundary = F.get(boundaries, index + step - 1) <= position
        return F.when(reached_boundary, index + step).otherwise(index)

    # Binary search for the number of boundaries at or before the row.
    steps = [2**bit for bit in range(len(boundary_rows).bit_length(), -1, -1)]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    slot: Column,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value`` into one run (gaps and islands).

    ``order_by`` must be unique within a key. Each output row has the keys, ``value``, ``length``,
    a 1-based ``run_no``, and three structs of the ``order_by`` columns: the run's ``first`` and
    ``last`` rows and the ``next`` row after it, which is null for the final run.
    """
    timeline = df.select(
        *keys,
        slot.alias("slot"),
        F.struct(*order_by).alias("position"),
        value.alias("value"),
    )
    return _merge_partial_runs(_pieces(timeline, keys), keys)


def _pieces(timeline: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the partial runs within each slot.

    A slot's first and last runs get a null ``lane``, which puts them in the boundary partition.
    """
    slot_window = Window.partitionBy(*keys, "slot")
    by_position = slot_window.orderBy("position")
    by_partial_run = slot_window.orderBy("piece_no")
    is_run_start = (F.row_number().over(by_position) == 1) | ~F.col("value").eqNullSafe(
        F.lag("value").over(by_position)
    )
    is_interior = (F.col("piece_no") > 1) & F.isnotnull("next")
    return (
        timeline.withColumn("starts", is_run_start.cast("int"))
        .withColumn(
            "piece_no",
            F.sum("starts").over(by_position.rowsBetween(*_FRAME_THROUGH_CURRENT_ROW)),
        )
        .groupBy(*keys, "slot", "piece_no")
        .agg(
            F.first("value").alias("value"),
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            F.count("*").alias("length"),
        )
        .withColumn("next", F.lead("first").over(by_partial_run))
        .withColumn("lane", F.when(is_interior, F.col("slot")))
    )


def _merge_partial_runs(partial_runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial runs that span slot boundaries, and number the resulting runs."""
    merge_window = Window.partitionBy(*keys, "lane").orderBy("slot", "piece_no")
    partial_run_no = F.col("piece_no")
    continues_run = F.lag("slot").over(merge_window).isNotNull() & F.col(
        "value"
    ).eqNullSafe(F.lag("value").over(merge_window))
    # In the boundary partition, a slot's last partial run also counts the slot's interior runs.
    new_runs = F.when(partial_run_no > 1, partial_run_no - 1).otherwise(
        (~continues_run).cast("int")
    )
    run_offset = (
        F.sum("new_runs").over(merge_window.rowsBetween(*_FRAME_THROUGH_CURRENT_ROW))
        - partial_run_no
    )
    merged = (
        partial_runs.withColumns(
            {
                "new_runs": new_runs,
                "next": F.coalesce("next", F.lead("first").over(merge_window)),
            }
        )
        .withColumn("offset", F.when(F.isnull("lane"), run_offset))
        .groupBy(
            *keys,
            "lane",
            (F.coalesce("offset", F.lit(0)) + partial_run_no).alias("run"),
        )
        .agg(
            F.min_by(F.struct("slot", "piece_no", "offset", "value"), "first").alias(
                "start"
            ),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max_by("next", "last").alias("next"),
            F.sum("length").alias("length"),
        )
        .select(*keys, "start.*", "first", "last", "next", "length")
    )
    run_no = F.max("offset").over(Window.partitionBy(*keys, "slot")) + partial_run_no
    return merged.select(
        *keys, run_no.alias("run_no"), "value", "first", "last", "next", "length"
    )


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    fact_order: Sequence[str],
    slot: Column,
) -> DataFrame:
    """Match each distinct key and ``probe_time`` to the latest fact at or before that time.

    ``fact_order`` starts with the fact timestamp; its other columns are tiebreakers. The ``match``
    output column is a struct of all non-key fact columns, or null if there is no such fact.
    Timestamps must not be null. Rows with the same timestamp are aggregated before the first
    shuffle, so any number of them may tie.
    """
    value_columns = [name for name in facts.columns if name not in (*keys, *fact_order)]
    fact = F.struct(*fact_order, *value_columns).alias("match")
    timeline = (
        facts.select(*keys, F.col(fact_order[0]).alias(probe_time), fact)
        .unionByName(probes.select(*keys, probe_time), allowMissingColumns=True)
        .groupBy(*keys, probe_time)
        .agg(
            F.bool_or(F.isnull("match")).alias("is_probe"),
            F.max("match").alias("match"),
        )
        .withColumn("slot", slot)
    )

    slot_window = Window.partitionBy(*keys, "slot")
    by_time = slot_window.orderBy(probe_time)
    is_last_in_slot = F.col("ends_slot")
    matched_in_slot = timeline.withColumns(
        {
            "match": F.max("match").over(
                by_time.rowsBetween(*_FRAME_THROUGH_CURRENT_ROW)
            ),
            "ends_slot": F.lead(probe_time).over(by_time).isNull(),
        }
    )
    # Forward-fill across slots: each slot's last row gets the latest match of earlier slots in the
    # boundary partition, and that value then fills the slot's unmatched rows.
    merge_window = Window.partitionBy(
        *keys, F.when(~is_last_in_slot, F.col("slot"))
    ).orderBy("slot")
    prior_match = F.when(
        is_last_in_slot,
        F.max("match").over(merge_window.rowsBetween(*_FRAME_BEFORE_CURRENT_ROW)),
    )
    return (
        matched_in_slot.where(F.col("is_probe") | is_last_in_slot)
        .withColumn("inherited", prior_match)
        .withColumn("match", F.coalesce("match", F.max("inherited").over(slot_window)))
        .where("is_probe")
        .select(*keys, probe_time, "match")
    )
