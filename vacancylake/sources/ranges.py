"""Range partitioning of tables.

A table is range-partitioned on one 64-bit key, such as the id, with separate ranges per board if it
is also partitioned by board. A directory like ``web_source=3/range=52000`` is named after its
inclusive lower bound, and its range ends where the next one begins. The directory names therefore
fully describe the layout, a range can be split without rewriting the others, and keys may be
arbitrarily dense or sparse.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancylake.schemas import BOARD_COLUMN, Table

RANGE_COLUMN = "range"

# Partition value of the range with no lower bound.
_FIRST_RANGE = "first"
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Approximate number of keys sampled per range boundary.
_KEYS_PER_BOUNDARY = 64


def get_partition_columns(table: Table) -> list[str]:
    """Return the table's partition columns, or an empty list if it is not range-partitioned."""
    return [BOARD_COLUMN] * table.by_board + [RANGE_COLUMN] if table.ranges else []


class RangePartitioner:
    """Assigns rows to range partitions, using boundaries parsed from partition directory names.

    Keys that no existing partition covers are assigned to a ``first`` range.
    """

    def __init__(self, table: Table, partitions: Iterable[str] = ()) -> None:
        self.table = table
        self.folders = set(partitions)
        boundaries: dict[str, list[int]] = {}
        for partition in self.folders:
            prefix, separator, lower_bound = partition.rpartition("=")
            boundaries.setdefault(prefix + separator, []).extend(
                [] if lower_bound == _FIRST_RANGE else [int(lower_bound)]
            )
        self._cuts = {prefix: sorted(bounds) for prefix, bounds in boundaries.items()}

    @property
    def is_cut(self) -> bool:
        """Whether any board has a range other than its ``first`` range."""
        return any(self._cuts.values())

    @property
    def last(self) -> set[str]:
        """Each board's last partition, which has no upper bound and receives new ids."""
        return {
            f"{prefix}{bounds[-1] if bounds else _FIRST_RANGE}"
            for prefix, bounds in self._cuts.items()
        }

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the ``range`` partition column to ``df``."""
        return df.selectExpr("*", f"{self._start(self._prefix)} AS {RANGE_COLUMN}")

    def holding(self, keys_df: DataFrame) -> set[str]:
        """Return the partitions that may contain the given keys.

        If ``keys_df`` has no board column, the keys are matched against every board.
        """
        if self.table.by_board and BOARD_COLUMN not in keys_df.columns:
            prefix_expr = f"explode(map_keys({self._cuts_literal}))"
        else:
            prefix_expr = self._prefix
        prefixed_df = keys_df.selectExpr(
            *self.table.ranges.columns, f"{prefix_expr} AS prefix"
        )
        partitions_df = prefixed_df.selectExpr(
            f"prefix || {self._start('prefix')}"
        ).distinct()
        return self.folders.intersection(row[0] for row in partitions_df.collect())

    def cut(self, df: DataFrame, num_ranges: float) -> RangePartitioner:
        """Return a partitioner with added boundaries that split ``df`` evenly into about ``num_ranges``."""
        rows_per_range = max(df.count() / num_ranges, 1)
        sample_fraction = min(_KEYS_PER_BOUNDARY / rows_per_range, 1)
        sampled_df = (
            df.selectExpr(
                f"{self._prefix} AS prefix",
                f"{self._start(self._prefix)} AS start",
                f"{self.table.ranges.value} AS key",
            )
            .dropna()
            .where(
                F.pmod(F.xxhash64("key"), F.lit(1 << 40)) < sample_fraction * (1 << 40)
            )
            .distinct()
        )
        key_rank = (
            F.row_number().over(Window.partitionBy("prefix", "start").orderBy("key"))
            - 1
        )
        boundaries_df = sampled_df.withColumn("before", key_rank).where(
            f"before > 0 AND before % {round(rows_per_range * sample_fraction)} = 0"
        )
        return RangePartitioner(
            self.table,
            self.folders.union(
                f"{row.prefix}{row.key}" for row in boundaries_df.collect()
            ),
        )

    @property
    def _prefix(self) -> str:
        """SQL expression for a row's partition path, up to but excluding the range's lower bound."""
        if not self.table.by_board:
            return f"'{RANGE_COLUMN}='"
        return f"concat('{BOARD_COLUMN}=', coalesce(string({BOARD_COLUMN}), '{_NULL_PARTITION}'), '/{RANGE_COLUMN}=')"

    @property
    def _cuts_literal(self) -> str:
        return f"from_json('{json.dumps(self._cuts)}', 'map<string, array<bigint>>')"

    def _start(self, prefix_expr: str) -> str:
        """Build SQL for the lower bound of a row's range: a binary search for the last boundary <= key."""
        if not self.is_cut:
            return f"'{_FIRST_RANGE}'"
        search_depth = max(map(len, self._cuts.values())).bit_length()
        step_sizes = ", ".join(
            str(1 << power) for power in reversed(range(search_depth))
        )
        search_input = f"struct({self._cuts_literal}[{prefix_expr}] AS cuts, {self.table.ranges.value} AS key)"
        search_expr = f"""aggregate(
            array({step_sizes}), -1,
            (found, step) -> if(get(wanted.cuts, found + step) <= wanted.key, found + step, found),
            found -> get(wanted.cuts, found))"""
        return f"coalesce(string(transform(array({search_input}), wanted -> {search_expr})[0]), '{_FIRST_RANGE}')"
