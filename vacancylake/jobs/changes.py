"""Change data capture between two store versions, so downstream copies can sync incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.jobs.exports import publish_parquet
from vacancylake.operators.checksums import digest
from vacancylake.operators.dimensions import DIMENSIONS, with_dimension_names
from vacancylake.operators.sieves import bloom_filter_rows
from vacancylake.runtime import stage
from vacancylake.schemas import CONTENT_COLUMNS, STORE_KEY, VACANCIES
from vacancylake.sources.store import Version


def vacancy_changes(old: Version, new: Version) -> DataFrame:
    """Return one row per ad that was inserted, deleted, replaced under another id, or updated.

    Content columns come from the new version, and ``changed_fields`` lists those that differ.
    Changes to ``last_checked`` alone are ignored. Row hashes are compared first to avoid shuffling
    the descriptions of unchanged ads.
    """
    hash_counts = (
        _compute_row_hashes(old)
        .union(_compute_row_hashes(new))
        .groupBy(*STORE_KEY, "digest")
        .count()
    )
    changed_keys = stage(hash_counts.where("count != 2").select(*STORE_KEY), "changed")
    before, after = (
        with_dimension_names(
            bloom_filter_rows(version.read(VACANCIES), changed_keys, STORE_KEY),
            version.read,
        ).select(*STORE_KEY, F.struct("id", *CONTENT_COLUMNS).alias(name))
        for name, version in (("old", old), ("new", new))
    )
    diff_exprs = (
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in CONTENT_COLUMNS
    )
    changed_fields = F.when(
        F.isnotnull("old") & F.isnotnull("new"), F.concat_ws("|", *diff_exprs)
    )
    change_kind = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .when(F.col("old.id") != F.col("new.id"), "replaced")
        .when(changed_fields != "", "updated")
    )
    return (
        before.join(after, STORE_KEY, "full")
        .select(
            *STORE_KEY,
            change_kind.alias("change_kind"),
            F.col("old.id").alias("old_id"),
            F.col("new.id").alias("new_id"),
            changed_fields.alias("changed_fields"),
            *(f"new.{name}" for name in CONTENT_COLUMNS),
        )
        .dropna(subset="change_kind")
    )


def _compute_row_hashes(version: Version) -> DataFrame:
    """Return each ad's key and a ``digest`` of its id and content, hashing text before any join."""
    base_hash = digest(
        "id", *(name for name in CONTENT_COLUMNS if name in VACANCIES.fields)
    ).alias("own")
    ads = version.read(VACANCIES).select(
        *STORE_KEY, base_hash, *(dim.id_column for dim in DIMENSIONS)
    )
    row_hash = digest("own", *(dim.name_column for dim in DIMENSIONS))
    return with_dimension_names(ads, version.read).select(
        *STORE_KEY, row_hash.alias("digest")
    )


def publish_changes(old: Version, new: Version, folder: str) -> DataFrame:
    """Publish ``vacancy_changes``, including full summaries, and read the result back."""
    return publish_parquet(vacancy_changes(old, new), folder)
