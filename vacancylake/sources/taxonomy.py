"""Load keyword files of the form ``{category: {label: [alias, ...]}}``.

An ad's labels are ordered as they appear in the file. Aliases are matched literally and are never
trimmed, because a trailing space requests a whole-word match.
"""

from __future__ import annotations

import re
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vacancylake.functions.text import PUNCTUATION

# Maps each required keyword file category to the summary field it populates.
CATEGORY_TO_SUMMARY_FIELD = {
    "programmingLanguages": "programming_languages",
    "frameworks": "frameworks",
    "technologies": "technologies",
    "businessSoftware": "business_software",
    "general": "general_keywords",
}

# A taxonomy with at most this many aliases is inlined into the query plan instead of joined.
MAX_INLINE_ALIASES = 2_000

_TAXONOMY_FILE_SCHEMA = "map<string, map<string, array<string>>>"
_UNMATCHABLE_ALIAS_PATTERN = rf"(?U)[{re.escape(PUNCTUATION)}]|  |[^\S ]"


def _parse_and_validate_categories() -> Column:
    """Return an expression that parses ``body`` and fails the job on evaluation if it is invalid."""
    categories = F.from_json(
        "body", _TAXONOMY_FILE_SCHEMA, {"allowSingleQuotes": "false"}
    )
    is_single_json_value = F.json_array_length(
        F.concat(F.lit("["), "body", F.lit(",0]"))
    ).eqNullSafe(2)
    missing_categories = F.array_except(
        F.lit(list(CATEGORY_TO_SUMMARY_FIELD)), F.map_keys(categories)
    )

    def raise_validation_error(*message_parts: Column) -> Column:
        return F.raise_error(
            F.concat_ws(" ", F.lit("Keyword file revision"), "revision", *message_parts)
        )

    return (
        F.when(
            categories.isNull() | ~is_single_json_value,
            raise_validation_error(
                F.lit("is not valid JSON of the form {category: {label: [aliases]}}")
            ),
        )
        .when(
            F.size(missing_categories) > 0,
            raise_validation_error(F.lit("lacks the categories:"), missing_categories),
        )
        .otherwise(categories)
    )


def explode_aliases(revisions_df: DataFrame) -> DataFrame:
    """Explode each ``(revision, body)`` to one row per alias, numbered from 1 in file order.

    A label with no aliases produces one row with ``alias_no`` 0 and a null alias.
    """
    categories_df = revisions_df.select(
        "revision",
        F.explode(_parse_and_validate_categories()).alias("category", "labels"),
    )
    labels_df = categories_df.select(
        "*", F.posexplode("labels").alias("label_index", "label", "aliases")
    )
    return labels_df.select(
        "*", F.posexplode_outer("aliases").alias("alias_index", "alias")
    ).select(
        "revision",
        "category",
        "label",
        F.coalesce(F.col("alias_index") + 1, F.lit(0)).alias("alias_no"),
        (F.col("label_index") + 1).alias("label_no"),
        "alias",
    )


def can_match(alias: Column) -> Column:
    """Return whether ``alias`` can occur in normalized text."""
    return (
        alias.isNotNull()
        & (alias == F.lower(alias))
        & ~alias.rlike(_UNMATCHABLE_ALIAS_PATTERN)
    )


class Taxonomy:
    """A keyword file, represented as a DataFrame of aliases."""

    def __init__(self, file: DataFrame, inline_limit: int = MAX_INLINE_ALIASES) -> None:
        self.aliases = explode_aliases(file).drop("revision")
        self._inline_limit = inline_limit

    @classmethod
    def from_revisions(cls, revisions_df: DataFrame, offset: int = 0) -> Taxonomy:
        """Load the latest revision, or the one ``offset`` revisions earlier; empty if there is none."""
        return cls(revisions_df.orderBy(F.desc("revision")).offset(offset).limit(1))

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Taxonomy:
        """Load the keyword file at ``path``."""
        text_df = spark.read.text(path, wholetext=True)
        return cls(
            text_df.select(F.lit(1).alias("revision"), F.col("value").alias("body"))
        )

    def check(self) -> None:
        """Load the file eagerly so that the job fails fast if it is invalid."""
        _ = self.inline_aliases

    @cached_property
    def inline_aliases(self) -> list[Row] | None:
        """All aliases, collected to the driver, or None if there are too many to inline."""
        rows = self.aliases.where(F.isnotnull("alias")).take(self._inline_limit + 1)
        return rows if len(rows) <= self._inline_limit else None
