"""Write operations shared by jobs. Each modifies a transaction and leaves the commit to the caller."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.time import timestamp_literal
from vacancylake.operators.dimensions import DIMENSIONS, Dimension, with_dimension_ids
from vacancylake.operators.freshness import build_new_queue_rows, update_last_checked
from vacancylake.operators.keys import with_new_ids
from vacancylake.runtime import run_concurrently
from vacancylake.schemas import BOARD_COLUMN, QUEUE, STORE_KEY, VACANCIES, Table
from vacancylake.sources.store import Transaction


@dataclass(frozen=True)
class VacancyChanges:
    """Changes to the vacancies table, at most one per ad. Requires ``inserts`` or ``overwrites``.

    A posting is a row with the store key, all content columns, ``last_checked`` and ``seq``.

    Attributes:
        names: Rows whose employer, country and city names must exist in the dimension tables.
        inserts: Postings for ads that are not yet stored, or that ``deletes`` removes.
        overwrites: Postings with the ``id`` of the stored ad that they replace, nulls included.
        deletes: The ``id`` of each ad to delete.
        deferrals: Ads whose content is unchanged, and the ``last_checked`` timestamp to set on them.
    """

    names: DataFrame
    inserts: DataFrame | None = None
    overwrites: DataFrame | None = None
    deletes: DataFrame | None = None
    deferrals: tuple[DataFrame, datetime] | None = None


def apply_vacancy_changes(draft: Transaction, changes: VacancyChanges) -> None:
    """Update the dimensions, then apply all changes in one write. Insert-only changes just append."""
    tasks = [partial(grow_dimension, draft, dim, changes.names) for dim in DIMENSIONS]
    if changes.inserts is not None or changes.deletes is not None:
        tasks.append(partial(draft.last_id, VACANCIES))
    if changes.deferrals:
        tasks.append(partial(stamp, draft, VACANCIES, *changes.deferrals))
    dimension_dfs = dict(
        zip((dim.table for dim in DIMENSIONS), run_concurrently(draft.spark, *tasks))
    )

    postings = [] if changes.overwrites is None else [changes.overwrites]
    if changes.inserts is not None:
        postings.append(
            with_new_ids(changes.inserts, STORE_KEY, draft.last_id(VACANCIES))
        )
    new_rows = with_dimension_ids(
        _union_by_name(postings), dimension_dfs.get
    ).withColumnRenamed("seq", "content_seq")
    if removals := [
        df for df in (changes.overwrites, changes.deletes) if df is not None
    ]:
        # Join only the keys, so the wide stored rows avoid a shuffle if the keys can be broadcast.
        key = (
            VACANCIES.address
            if all(BOARD_COLUMN in df.columns for df in removals)
            else ["id"]
        )
        draft.exchange(
            VACANCIES, _union_by_name([df.select(*key) for df in removals]), new_rows
        )
    else:
        draft.append(VACANCIES, new_rows)


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def stamp(draft: Transaction, table: Table, rows: DataFrame, moment: datetime) -> None:
    """Set ``last_checked`` on distinct ads or queue rows, identified by ``web_source`` and ``id``.

    Descriptions are not rewritten, because vacancies store these timestamps in a narrow side table.
    """
    keys = rows.select(*table.address)
    if table.stamps:
        draft.exchange(
            table.stamps,
            keys,
            keys.withColumn("last_checked", timestamp_literal(moment)),
        )
    else:
        draft.revise(
            table, keys, lambda existing: update_last_checked(existing, keys, moment)
        )


def grow_dimension(
    draft: Transaction, dimension: Dimension, postings: DataFrame
) -> DataFrame:
    """Insert new names from ``postings`` into a dimension and return rows covering all their names."""
    last_id = draft.last_id(dimension.table)
    existing = draft.read(dimension.table, near=dimension.names(postings))
    return existing.union(
        draft.append(dimension.table, dimension.new_rows(postings, existing, last_id))
    )


def enqueue(draft: Transaction, seen_ads: DataFrame) -> DataFrame:
    """Enqueue each seen ad that is neither stored nor queued, and return the new rows."""
    existing_dfs = (
        draft.read(table, near=seen_ads.select(*STORE_KEY))
        for table in (VACANCIES, QUEUE)
    )
    return draft.append(
        QUEUE, build_new_queue_rows(seen_ads, *existing_dfs, draft.last_id(QUEUE))
    )


def append_new_errors(draft: Transaction, error_table: Table, rows: DataFrame) -> None:
    """Append the ``rows`` that are not already in an error table.

    Rows are matched on ``seq``, and only the corresponding partitions are read. Rows without a
    ``seq``, such as ads with no payload, are matched on all columns.
    """
    rows = rows.select(*error_table.columns)
    if draft.has(error_table):
        existing = draft.read(error_table, near=rows)
        has_seq = F.isnotnull("seq")
        new_with_seq = rows.where(has_seq).join(existing, "seq", "left_anti")
        rows = new_with_seq.unionByName(
            rows.where(~has_seq).subtract(existing.where(~has_seq))
        )
    draft.append(error_table, rows)
