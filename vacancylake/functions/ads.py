"""Column expressions over the vacancies table that are shared across reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacancylake.functions.text import clean_text
from vacancylake.functions.time import timestamp_literal

SKILL_LIST_FIELDS = (
    "programming_languages",
    "frameworks",
    "technologies",
    "business_software",
)
LABEL_LIST_FIELDS = (*SKILL_LIST_FIELDS, "general_keywords")

# Report placeholders for a missing value and for a rolled-up column in a total row.
UNKNOWN = "(unknown)"
ALL = "(all)"


def summary(field: str) -> Column:
    """Return a field of the ad's ``summarized_description`` struct."""
    return F.col(f"summarized_description.{field}")


def or_empty(items: Column) -> Column:
    """Return ``items``, or an empty array if it is null."""
    return F.coalesce(items, F.array())


def distinct_items(*arrays: Column) -> Column:
    """Return the distinct non-null elements of the given arrays, any of which may be null."""
    return F.array_except(F.concat(*map(or_empty, arrays)), F.array(F.lit(None)))


def skills() -> Column:
    """Return the distinct labels in the ad's four skill arrays, sorted by code point."""
    return F.sort_array(distinct_items(*map(summary, SKILL_LIST_FIELDS)))


def cleaned_text() -> Column:
    """Return the ad's title and description, normalized for matching."""
    return clean_text("title", "description")


def is_live(now: datetime) -> Column:
    """Return whether the ad expires after ``now``, or null if it has no expiry."""
    return F.col("expires") > timestamp_literal(now)


def has_valid_salary() -> Column:
    """Return whether the upper salary bound is positive and finite."""
    salary = F.col("salary_max")
    return (salary > 0) & (salary < float("inf"))


def monthly_pay() -> Column:
    """Return the upper salary bound if it is valid and known to be monthly, otherwise null."""
    return F.when(~F.col("is_hourly_rate") & has_valid_salary(), F.col("salary_max"))


def coalesce_unknown(value: Column) -> Column:
    """Cast ``value`` to a string for reporting, replacing null with ``UNKNOWN``."""
    return F.coalesce(value.cast("string"), F.lit(UNKNOWN))


def relevance_verdict() -> Column:
    """Return 'relevant' if the ad has a general keyword and a skill, otherwise a reason code."""
    skill_labels = F.concat(*(or_empty(summary(name)) for name in SKILL_LIST_FIELDS))
    return (
        F.when(F.col("summarized_description").isNull(), "no_summary")
        .when(F.size(or_empty(summary("general_keywords"))) == 0, "no_general_keyword")
        .when(F.size(skill_labels) == 0, "no_skill")
        .otherwise("relevant")
    )


def flatten_summary(*array_fields: str) -> list[Column]:
    """Flatten summary arrays (all by default) to '|'-delimited columns and append ``year_exp``."""
    field_names = array_fields or (*LABEL_LIST_FIELDS, "languages")
    delimited_cols = [
        F.array_join(summary(name), "|").alias(name) for name in field_names
    ]
    return [*delimited_cols, summary("year_exp").alias("year_exp")]
