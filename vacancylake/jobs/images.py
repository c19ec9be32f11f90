"""Build the OCR worklist for ads whose description is an image."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.operators.postings import (
    FETCH_ORDER,
    get_latest_fetches,
    newest_readings,
)
from vacancylake.schemas import BOARD_KEY
from vacancylake.sources.bodies import NESTED_FEED
from vacancylake.sources.details import decode_valid_ads

# Tesseract language codes for the languages that ads are written in.
ENGLISH = "eng"
LATVIAN = "lav"
ENGLISH_AND_LATVIAN = f"{ENGLISH}+{LATVIAN}"


def ocr_languages(languages: Column) -> Column:
    """Return the Tesseract code for English or Latvian if an ad lists only one of them, else both."""
    has_english, has_latvian = (
        F.array_contains(languages, iso).eqNullSafe(True) for iso in ("en", "lv")
    )
    return (
        F.when(has_english == has_latvian, ENGLISH_AND_LATVIAN)
        .when(has_english, ENGLISH)
        .otherwise(LATVIAN)
    )


def attachment_worklist(payloads: DataFrame, attachments: DataFrame) -> DataFrame:
    """Return ads whose latest valid payload references an image, and whether it has OCR text."""
    fetches = decode_valid_ads(
        payloads.where(F.col("feed") == NESTED_FEED), with_texts=True
    )
    latest_fetches = get_latest_fetches(
        fetches.select(*BOARD_KEY, *FETCH_ORDER, "file_id", "languages")
    )
    image_ads = latest_fetches.dropna(subset="file_id")
    return image_ads.join(newest_readings(attachments), "file_id", "left").select(
        *BOARD_KEY,
        "file_id",
        ocr_languages(F.col("languages")).alias("ocr_languages"),
        F.isnotnull("ocr_text").alias("has_text"),
    )
