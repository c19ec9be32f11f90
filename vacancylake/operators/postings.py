"""From decoded payloads to postings: the common record of an ad, ready to be stored."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.markup import strip_html
from vacancylake.functions.text import clean_text
from vacancylake.operators.ranking import last_row_per_key
from vacancylake.operators.tagging import with_summary
from vacancylake.operators.timelines import even_slots, runs
from vacancylake.runtime import pushdown_barrier
from vacancylake.schemas import BOARD_KEY
from vacancylake.sources.details import TEXT_COLUMNS, decode_valid_ads
from vacancylake.sources.nested_feed import (
    SECTION_SEPARATOR,
    may_reference_image,
    with_image_id,
)
from vacancylake.sources.taxonomy import Taxonomy

# The arrival numbers of this many repeated payloads can be broadcast.
MAX_LISTED_REPEATS = 5_000_000

# Rows arrive late, so time decides which fetch is newer; arrival order only breaks ties.
FETCH_ORDER = ["fetched_at", "seq"]


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Each ad's newest row."""
    return last_row_per_key(fetches, BOARD_KEY, FETCH_ORDER)


def group_fetches_into_runs(
    payloads: DataFrame, fetches: DataFrame, value: Column, carried: Sequence[str] = ()
) -> DataFrame:
    """The ``runs`` of an equal ``value`` in each ad's ``fetches``, which stem from ``payloads``.

    A fetch delivered twice counts once. The ends of a run also show the ``carried`` columns.
    """
    order = [*FETCH_ORDER, *carried]
    distinct = fetches.select(*BOARD_KEY, *order, value.alias("value")).distinct()
    slot = even_slots(payloads.select(*FETCH_ORDER))
    return runs(distinct, BOARD_KEY, order, F.col("value"), slot)


def readings_for(ads: DataFrame, attachments: DataFrame) -> DataFrame:
    """The rows of ``attachments`` about the images of some ads."""
    return attachments.join(ads.select("file_id"), "file_id", "left_semi")


def newest_readings(attachments: DataFrame) -> DataFrame:
    """``(file_id, ocr_text)`` of the last time that each image was read."""
    newest = last_row_per_key(attachments, ["file_id"], ["seq"])
    # As a new column the id is shuffled afresh for a join, so a much-used image can be split.
    return newest.select(
        pushdown_barrier(F.col("file_id")).alias("file_id"), "ocr_text"
    )


def with_description(ads: DataFrame, attachments: DataFrame) -> DataFrame:
    """Add ``description``: the ad's markup, followed by any image text, as plain text.

    Only the few ads with an image are joined. That reads ``ads`` twice, so they should come from
    files. For payloads that are yet to be decoded there is ``described_ads``.
    """
    has_image = F.isnotnull("file_id")
    pictured = ads.where(has_image).join(
        newest_readings(attachments), "file_id", "left"
    )
    return _add_description_column(
        ads.where(~has_image).unionByName(pictured, allowMissingColumns=True)
    )


def described_ads(payloads: DataFrame, attachments: DataFrame) -> DataFrame:
    """Every accepted fetch with its texts and ``description``. A repeated row appears again.

    Only the payloads that mention an image are shuffled.
    """
    is_pictured = may_reference_image(F.col("body"))
    return _join_and_extract_descriptions(
        payloads.where(~is_pictured), payloads.where(is_pictured), attachments
    )


def distinct_descriptions(payloads: DataFrame, attachments: DataFrame) -> DataFrame:
    """``(seq, website, web_id, description)`` of every accepted fetch, once.

    Repeats are found on the arrival numbers alone, and only they and the payloads that mention an
    image are shuffled. Where they are too many to broadcast, the finished descriptions are.
    """
    columns = ["seq", *BOARD_KEY, "description"]
    repeats = (
        payloads.groupBy("seq").agg(F.count("*").alias("copies")).where("copies > 1")
    )
    if repeats.count() > MAX_LISTED_REPEATS:
        return described_ads(payloads, attachments).select(*columns).distinct()
    marked = payloads.join(F.broadcast(repeats), "seq", "left")
    is_moved = F.isnotnull("copies") | may_reference_image(F.col("body"))
    moved = marked.where(is_moved).distinct()
    return _join_and_extract_descriptions(
        marked.where(~is_moved), moved, attachments
    ).select(*columns)


def _join_and_extract_descriptions(
    plain: DataFrame, pictured: DataFrame, attachments: DataFrame
) -> DataFrame:
    """Both kinds of payload, described by one decoder. Image texts are joined before it."""
    joined = with_image_id(pictured).join(
        newest_readings(attachments), "file_id", "left"
    )
    both = plain.unionByName(joined.drop("file_id"), allowMissingColumns=True)
    return _add_description_column(
        decode_valid_ads(
            both.withColumn("body", pushdown_barrier(F.col("body"))), with_texts=True
        )
    )


def _add_description_column(ads: DataFrame) -> DataFrame:
    description = _build_description_expr(ads.sparkSession.sparkContext)
    return ads.withColumn("description", description).drop("ocr_text")


@lru_cache(maxsize=2)
def _build_description_expr(context: SparkContext) -> Column:
    """It takes hundreds of calls into the JVM to build, so it is kept for each ``context``."""
    markup = F.coalesce(
        F.concat("markup", F.lit(SECTION_SEPARATOR), "ocr_text"), "markup"
    )
    return pushdown_barrier(strip_html(markup))


def with_summarized_description(
    ads: DataFrame, taxonomy: Taxonomy, key: Sequence[str] = ("seq",)
) -> DataFrame:
    """Replace the raw texts of described ads by ``summarized_description``."""
    texts = ads.withColumn("cleaned", clean_text("title", "keywords", "description"))
    return with_summary(texts, taxonomy, key, F.col("languages")).drop(*TEXT_COLUMNS)


def to_postings(
    ads: DataFrame,
    attachments: DataFrame,
    taxonomy: Taxonomy,
    key: Sequence[str] = ("seq",),
) -> DataFrame:
    """Replace the raw texts of decoded ads by ``description`` and ``summarized_description``."""
    return with_summarized_description(
        with_description(ads, attachments), taxonomy, key
    )
