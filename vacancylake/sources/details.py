"""Decode and validate detail payloads from both feeds in a single pass, without a shuffle."""

from __future__ import annotations

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.fields import fetch_succeeded, parse_flag, parse_moment
from vacancylake.runtime import pushdown_barrier
from vacancylake.schemas import FACT_COLUMNS
from vacancylake.sources import flat_feed, nested_feed
from vacancylake.sources.bodies import FLAT_FEED, with_parsed_body

# Source columns for an ad's description and summary.
TEXT_COLUMNS = ["keywords", "languages", "markup", "file_id"]


@lru_cache(maxsize=2)
def _steps(context: SparkContext, with_texts: bool) -> tuple[dict[str, Column], ...]:
    """Build the ordered ``withColumns`` mappings that turn a parsed document into a validated ad.

    Building the expressions takes hundreds of JVM calls, so they are cached per ``context``.

    The pushdown barrier between the feeds also starts a new method in the generated code. A single
    method for both feeds would be too large for the JVM to JIT-compile and would run much slower.
    """
    document = F.col("document")
    nested_ad = F.col("nested_ad")
    nested_columns, flat_columns = nested_feed.facts(
        document, nested_ad
    ), flat_feed.extract_facts(document)
    if with_texts:
        nested_columns |= nested_feed.texts(nested_ad)
        flat_columns |= flat_feed.texts(document)
    is_flat = F.col("feed") == FLAT_FEED
    return (
        {"nested_ad": nested_feed.extract_requested_ad(document)},
        nested_columns,
        {"defect": pushdown_barrier(F.col("defect"))},
        {
            name: F.when(is_flat, flat_columns.get(name)).otherwise(F.col(name))
            for name in nested_columns
        },
        {
            "remote": parse_flag(F.col("remote")),
            "published": parse_moment(F.col("published")),
            "expires": parse_moment(F.col("expires")),
        },
        {"reason": pushdown_barrier(_reject_reason())},
    )


def _reject_reason() -> Column:
    return (
        F.when(
            ~fetch_succeeded(F.col("http_status")) | F.isnull("body"), "fetch_failed"
        )
        .when(F.isnull("document"), "bad_json")
        .when(F.isnotnull("defect"), F.col("defect"))
        .when(F.isnull("salary_min") | F.isnull("salary_max"), "bad_salary")
        .when(F.isnull("published") | F.isnull("expires"), "bad_date")
    )


def decode_details(payloads_df: DataFrame, with_texts: bool = False) -> DataFrame:
    """Add ad fields, optional text columns and a reject ``reason`` to each payload.

    Invalid payloads never fail the job. ``reason`` is null for a valid ad. Otherwise it is the
    first match among fetch_failed, bad_json, id_not_in_payload, unknown_country, bad_salary and
    bad_date, and the other added columns hold whatever could be parsed. Only rejected rows retain
    their ``body``.
    """
    fields_ddl = ", ".join(
        feed.document_fields(with_texts) for feed in (nested_feed, flat_feed)
    )
    df = with_parsed_body(payloads_df, f"struct<{fields_ddl}>")
    for columns in _steps(payloads_df.sparkSession.sparkContext, with_texts):
        df = df.withColumns(columns)
    return df.select(
        *(name for name in payloads_df.columns if name != "body"),
        F.when(F.isnotnull("reason"), F.col("body")).alias("body"),
        "reason",
        *FACT_COLUMNS,
        *(TEXT_COLUMNS if with_texts else []),
    )


def accepted(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded payloads that passed validation."""
    return decoded_df.where(F.isnull("reason")).drop("reason", "body")


def rejected(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded payloads that failed validation, with their reason and raw body."""
    return decoded_df.where(F.isnotnull("reason"))


def decode_valid_ads(payloads_df: DataFrame, with_texts: bool = False) -> DataFrame:
    """Decode the payloads and return the valid ads. Redelivered rows are not deduplicated."""
    return accepted(decode_details(payloads_df, with_texts)).drop("feed", "http_status")
