"""Detect duplicate job postings across boards.

Two ads are duplicates when they are on different boards, have the same normalized employer and
title, and were published within a week of each other. One agency may post the same title a very
large number of times, so duplicate pairs are never enumerated. Instead, each board's ads for a job
are aggregated per time slot, and each ad is compared with the aggregates of the neighbouring slots.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancylake.functions.text import employer_key, title_key
from vacancylake.functions.time import timestamp_literal, time_slot_index
from vacancylake.runtime import pushdown_barrier, join_skewed_aggregate, stage

DUPLICATE_WINDOW = timedelta(days=7)

# Counting uses slots narrower than the window, so no task sorts more than one slot of one job.
_SLOTS_PER_WINDOW = 14

_JOB_KEY = ["employer_key", "title_key"]
_CELL_KEY = [*_JOB_KEY, "web_source", "slot"]
_POINT_KEY = [*_CELL_KEY, "published"]
_SUMMARY_COLUMNS = ["ads", "lowest_id", "earliest"]


def _add_blocking_keys(
    vacancies: DataFrame, employers: DataFrame, slot_width: timedelta
) -> DataFrame:
    """Return the ads eligible for matching, with their employer key, title key and time slot."""
    employer_keys = employers.select(
        F.col("id").alias("employer"),
        pushdown_barrier(employer_key(F.col("title"))).alias("employer_key"),
    )
    keyed_ads = (
        vacancies.dropna(subset="published")
        .join(employer_keys, "employer")
        .withColumn("title_key", pushdown_barrier(title_key(F.col("title"))))
        .withColumn("slot", time_slot_index(F.col("published"), slot_width))
        .where((F.col("employer_key") != "") & (F.col("title_key") != ""))
    )
    return stage(keyed_ads.select("id", *_POINT_KEY), "job-keys")


def _join_nearby_cells(cells: DataFrame, max_distance: int) -> DataFrame:
    """Join each cell to the same job's cells on other boards, within ``max_distance`` slots.

    A cell is one job on one board in one time slot. The matched cell is in the ``other`` struct.
    """
    week = F.floor(F.col("slot") / max_distance)
    other_cells = cells.select(
        *_JOB_KEY,
        F.explode(F.sequence(week - 1, week + 1)).alias("week"),
        F.struct(*(name for name in cells.columns if name not in _JOB_KEY)).alias(
            "other"
        ),
    )
    return (
        cells.select(*_CELL_KEY, week.alias("week"))
        .join(other_cells, [*_JOB_KEY, "week"])
        .withColumn("distance", F.col("other.slot") - F.col("slot"))
        .where(
            (F.col("other.web_source") != F.col("web_source"))
            & (F.abs("distance") <= max_distance)
        )
    )


def _merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Merge partial aggregates by ``keys``: ad count, lowest id and earliest (published, id)."""
    return summaries.groupBy(*keys).agg(
        F.sum("ads").alias("ads"),
        F.min("lowest_id").alias("lowest_id"),
        F.min("earliest").alias("earliest"),
    )


def cross_board_postings(vacancies: DataFrame, employers: DataFrame) -> DataFrame:
    """Return each duplicated ad with its duplicate and board counts, and whether it came first."""
    ads = _add_blocking_keys(vacancies, employers, DUPLICATE_WINDOW / _SLOTS_PER_WINDOW)
    ad_summaries = ads.withColumns(
        {
            "ads": F.lit(1),
            "lowest_id": F.col("id"),
            "earliest": F.struct("published", "id"),
        }
    )
    # Ads with the same job, board and timestamp share their duplicates, so group them as one point.
    points = _merge_summaries(ad_summaries, *_POINT_KEY).select(
        *_POINT_KEY, F.struct(*_SUMMARY_COLUMNS).alias("own")
    )
    # ``edge`` is -1 or 1 for the two partially covered boundary slots, and 0 for interior slots.
    nearby_cells = _join_nearby_cells(
        _merge_summaries(ad_summaries, *_CELL_KEY), _SLOTS_PER_WINDOW
    ).select(
        *_CELL_KEY,
        F.col("other.web_source").alias("board"),
        (F.col("distance") / _SLOTS_PER_WINDOW).cast("int").alias("edge"),
        *(f"other.{name}" for name in _SUMMARY_COLUMNS),
    )
    nearby_summaries = _merge_summaries(nearby_cells, *_CELL_KEY, "board", "edge")
    candidates = stage(
        join_skewed_aggregate(points, nearby_summaries, _CELL_KEY), "twin-candidates"
    )
    matches = _summarise_boundary_duplicates(candidates.where(F.col("edge") != 0))
    matches = matches.union(
        candidates.where(F.col("edge") == 0).select(*matches.columns)
    )
    duplicate_stats = matches.groupBy(*_POINT_KEY).agg(
        F.sum("ads").alias("twins"),
        F.size(F.collect_set("board")).cast("long").alias("other_boards"),
        F.min("lowest_id").alias("first_twin_id"),
        F.min("earliest").alias("earliest"),
    )
    return join_skewed_aggregate(ads, duplicate_stats, _POINT_KEY).select(
        F.col("id").alias("vacancy_id"),
        "twins",
        "other_boards",
        "first_twin_id",
        (F.struct("published", "id") < F.col("earliest")).alias("is_earliest"),
    )


def _summarise_boundary_duplicates(probes: DataFrame) -> DataFrame:
    """Aggregate the ads of a boundary slot that fall inside each probe's duplicate window.

    A running aggregate is computed from the slot's inner boundary outwards, and each probe takes
    its value at the timestamp where the probe's window ends.
    """
    edge = F.col("edge")
    window_bounds = probes.select(
        *_JOB_KEY,
        "board",
        "edge",
        (F.col("slot") + edge * _SLOTS_PER_WINDOW).alias("slot"),
        (F.col("published") + F.lit(DUPLICATE_WINDOW) * edge).alias("moment"),
        F.struct("web_source", "slot", "published").alias("probe"),
    )
    # By symmetry, A is in B's boundary slot if and only if B is in A's opposite boundary slot.
    boundary_points = (
        probes.select(*_POINT_KEY, "own.*", (-edge).alias("edge"))
        .distinct()
        .withColumnsRenamed({"web_source": "board", "published": "moment"})
    )
    sort_key = (F.col("moment") - timestamp_literal(datetime.min)) * edge
    running_window = (
        Window.partitionBy(*_JOB_KEY, "board", "slot", "edge")
        .orderBy(sort_key, F.isnotnull("probe"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        boundary_points.unionByName(window_bounds, allowMissingColumns=True)
        .select(
            *_JOB_KEY,
            "probe.*",
            "board",
            F.sum("ads").over(running_window).alias("ads"),
            F.min("lowest_id").over(running_window).alias("lowest_id"),
            F.min("earliest").over(running_window).alias("earliest"),
        )
        .dropna(subset=["published", "ads"])
    )


def build_duplicate_edges(vacancies: DataFrame, employers: DataFrame) -> DataFrame:
    """Return ``(node, parent)`` edges that connect all duplicates, at most three per ad.

    Each ad is linked to the last ad on another board in the previous week, and to the first in the
    same week and in the next week. Any two duplicates are then connected through those neighbours.
    """
    ads = _add_blocking_keys(vacancies, employers, DUPLICATE_WINDOW)
    sort_key = F.struct("published", "id")
    cells = ads.groupBy(*_CELL_KEY).agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    distance = F.col("distance")
    nearest = F.array(
        F.max(F.when(distance < 0, F.col("other.last"))),
        F.min(F.when(distance == 0, F.col("other.first"))),
        F.min(F.when(distance > 0, F.col("other.first"))),
    )
    neighbours = (
        _join_nearby_cells(cells, 1).groupBy(*_CELL_KEY).agg(nearest.alias("nearest"))
    )
    return (
        join_skewed_aggregate(ads, neighbours, _CELL_KEY)
        .withColumn("twin", F.explode("nearest"))
        .where(F.abs(F.col("twin.published") - F.col("published")) <= DUPLICATE_WINDOW)
        .select(F.col("id").alias("node"), F.col("twin.id").alias("parent"))
    )
