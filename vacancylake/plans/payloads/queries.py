"""Queries that parse raw responses into ad sightings, postings, descriptions and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from vacancylake.functions.ads import flatten_summary
from vacancylake.jobs import archive, images
from vacancylake.operators.postings import (
    described_ads,
    distinct_descriptions,
    with_summarized_description,
)
from vacancylake.plans import inputs
from vacancylake.runtime import new_scratch_path
from vacancylake.schemas import ATTACHMENT_TEXT, BOARD_KEY, FACT_COLUMNS
from vacancylake.sources.bodies import FLAT_FEED, NESTED_FEED
from vacancylake.sources.details import decode_valid_ads
from vacancylake.sources.listings import decode_distinct_pages, sightings
from vacancylake.sources.tables import read_table


def scan_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occurrence of an IT ad on a parseable listing page."""
    return sightings(decode_distinct_pages(inputs.listings(spark, data_dir)))


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split detail payloads into accepted and rejected, and return each with any reject reason."""
    output_dir = new_scratch_path(spark, "split")
    archive.split_rejects(inputs.details(spark, data_dir), output_dir)
    return archive.read_split_payloads(spark, output_dir).select(
        "seq", *BOARD_KEY, "reason"
    )


def normalize_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized fields of each accepted payload from a nested-feed board."""
    return _normalize(inputs.details(spark, data_dir), NESTED_FEED)


def normalize_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized fields of each accepted payload from a flat-feed board."""
    return _normalize(inputs.details(spark, data_dir), FLAT_FEED)


def _normalize(payloads_df: DataFrame, feed: str) -> DataFrame:
    ads_df = decode_valid_ads(payloads_df.where(F.col("feed") == feed))
    return ads_df.select("seq", *BOARD_KEY, *FACT_COLUMNS).distinct()


def extract_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the plain-text description of each accepted payload, including OCR text."""
    attachments_df = read_table(spark, data_dir, ATTACHMENT_TEXT)
    return distinct_descriptions(inputs.details(spark, data_dir), attachments_df)


def summarize_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract labels, spoken languages and years of experience from each accepted payload."""
    attachments_df = read_table(spark, data_dir, ATTACHMENT_TEXT)
    ads_df = described_ads(inputs.details(spark, data_dir), attachments_df)
    postings_df = with_summarized_description(ads_df, inputs.taxonomy(spark, data_dir))
    return postings_df.select("seq", *BOARD_KEY, *flatten_summary()).distinct()


def attachment_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ads whose description is an image, with their OCR languages and OCR status."""
    attachments_df = read_table(spark, data_dir, ATTACHMENT_TEXT)
    return images.attachment_worklist(inputs.details(spark, data_dir), attachments_df)


def compact_payload_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate consecutive identical responses and return the compacted archive."""
    output_dir = new_scratch_path(spark, "archive")
    archive.compact_archive(inputs.details(spark, data_dir), output_dir)
    body_bytes = F.octet_length("body").cast("long").alias("body_bytes")
    return archive.read_compacted_archive(spark, output_dir).select(
        "seq",
        *BOARD_KEY,
        "fetched_at",
        "last_fetched_at",
        "http_status",
        "fetches",
        body_bytes,
    )
