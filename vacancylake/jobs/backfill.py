"""Backfill OCR text into ads that were stored before their image was processed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.jobs.landed import filter_by_files, lookup_landed_rows
from vacancylake.operators.keys import with_board_key
from vacancylake.operators.postings import (
    FETCH_ORDER,
    newest_readings,
    readings_for,
    to_postings,
)
from vacancylake.operators.ranking import last_row_per_key
from vacancylake.operators.sieves import bloom_filter_rows
from vacancylake.runtime import repartition_small_scan
from vacancylake.schemas import BOARD_KEY, SOURCES, VACANCIES, Table
from vacancylake.sources.details import decode_valid_ads
from vacancylake.sources.nested_feed import may_reference_image
from vacancylake.sources.store import Store, Version
from vacancylake.sources.tables import Landing
from vacancylake.sources.taxonomy import Taxonomy

# Stored ads whose payload references an image, as of the last backfill. ``file`` and ``seq`` locate
# the payload in the landing zone. ``outcome`` is "filled", or "waiting" if there is no OCR text yet.
ADS_WITH_IMAGES = Table(
    "pictured_ads",
    {
        "id": "bigint",
        "web_source": "bigint",
        "seq": "bigint",
        "file": "bigint",
        "file_id": "string",
        "outcome": "string",
    },
)

_REBUILT_COLUMNS = ["description", "summarized_description"]


def backfill_image_texts(
    store: Store, landing: Landing, taxonomy: Taxonomy
) -> DataFrame:
    """Rebuild the description and summary of each ad whose image now has OCR text.

    Uses each ad's latest valid payload as of ``last_checked``; ads that were never checked are
    skipped. The description is rebuilt from that payload, so reruns are idempotent. No other
    columns change, and only range partitions containing a changed ad are rewritten. Returns the
    ``pictured_ads`` table.
    """
    spark = store.spark
    payloads = landing.read_details(spark)
    attachments = landing.read_attachments(spark)
    with store.change() as txn:
        outcome = F.when(F.isnull("ocr_text"), "waiting").otherwise("filled")
        image_ads = _find_ads_with_images(txn, payloads)
        ads_with_ocr = image_ads.join(newest_readings(attachments), "file_id", "left")
        report = txn.replace(
            ADS_WITH_IMAGES, ads_with_ocr.withColumn("outcome", outcome)
        )

        filled = report.where(F.col("outcome") == "filled")
        bodies = lookup_landed_rows(payloads, filled).join(
            filled.select("seq", "id"), "seq"
        )
        ads = txn.stage(
            decode_valid_ads(bodies.dropDuplicates(["id"]), with_texts=True)
        )
        postings = to_postings(ads, readings_for(ads, attachments), taxonomy, ["id"])
        changed = txn.stage(
            txn.rows_for(VACANCIES, filled, VACANCIES.address)
            .join(
                postings.select("id", F.struct(*_REBUILT_COLUMNS).alias("rebuilt")),
                "id",
            )
            .where(F.col("rebuilt") != F.struct(*_REBUILT_COLUMNS))
            .withColumns({name: F.col("rebuilt")[name] for name in _REBUILT_COLUMNS})
            .drop("rebuilt")
        )
        txn.exchange(VACANCIES, changed.select(*VACANCIES.address), changed)
        return report


def _find_ads_with_images(version: Version, payloads: DataFrame) -> DataFrame:
    """Return stored ads whose payload references an image.

    A Bloom filter avoids decoding the payloads of ads that never had one.
    """
    image_payloads = payloads.where(may_reference_image(F.col("body")))
    candidates = bloom_filter_rows(
        repartition_small_scan(filter_by_files(payloads, None), "seq"),
        image_payloads,
        BOARD_KEY,
    )
    fetches = decode_valid_ads(candidates, with_texts=True)[
        [*BOARD_KEY, *FETCH_ORDER, "file", "file_id"]
    ]
    ads = with_board_key(version.read(VACANCIES), version.read(SOURCES))
    prior_fetches = (
        ads.select(*VACANCIES.address, *BOARD_KEY, "last_checked")
        .join(fetches, BOARD_KEY)
        .where(F.col("fetched_at") <= F.col("last_checked"))
    )
    return last_row_per_key(prior_fetches, VACANCIES.address, FETCH_ORDER).dropna(
        subset="file_id"
    )
