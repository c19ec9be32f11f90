"""Extract ad ids from the listing pages of both feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.policy import IT_CATEGORY
from vacancylake.runtime import pushdown_barrier
from vacancylake.sources.bodies import FLAT_FEED, NESTED_FEED, with_parsed_body

_NESTED_PAGE_SCHEMA = (
    "struct<vacancies: array<struct<id: variant, categories: array<variant>>>>"
)
_FLAT_PAGE_SCHEMA = "array<struct<id: variant>>"
_LARGE_INTEGER_TYPE_PATTERN = r"^DECIMAL\((19|[23][0-9]),0\)"


def _extract_web_id(entry: Column) -> Column:
    """Return an entry's id as a string, or null unless it is a JSON integer or string."""
    id_type = F.schema_of_variant(entry["id"])
    is_valid_type = id_type.isin("BIGINT", "STRING") | id_type.rlike(
        _LARGE_INTEGER_TYPE_PATTERN
    )
    return F.when(is_valid_type, entry["id"].cast("string"))


def decode_pages(listings_df: DataFrame, category: int = IT_CATEGORY) -> DataFrame:
    """Replace each page's body with a ``web_ids`` array, which is null for a malformed page.

    The array has one element per page entry. An element is null if the entry has no valid id or,
    in the nested feed, is not in ``category``. Flat-feed boards filter by category upstream.
    """

    def extract_id_if_in_category(entry: Column) -> Column:
        is_in_category = F.exists(
            entry["categories"], lambda x: F.to_json(x) == str(category)
        )
        return F.when(is_in_category, _extract_web_id(entry))

    web_ids = F.coalesce(
        F.transform("nested.vacancies", extract_id_if_in_category),
        F.transform("flat", _extract_web_id),
    )
    pages_df = with_parsed_body(listings_df, _NESTED_PAGE_SCHEMA, "nested", NESTED_FEED)
    pages_df = with_parsed_body(pages_df, _FLAT_PAGE_SCHEMA, "flat", FLAT_FEED)
    return pages_df.withColumn("web_ids", pushdown_barrier(web_ids)).drop(
        "nested", "flat", "body"
    )


def decode_distinct_pages(
    listings_df: DataFrame, category: int = IT_CATEGORY
) -> DataFrame:
    """Apply ``decode_pages`` and deduplicate redelivered pages by ``seq``."""
    return decode_pages(listings_df, category).dropDuplicates(["seq"])


def sightings(pages_df: DataFrame) -> DataFrame:
    """Explode decoded pages to one row per non-null id, with its 1-based position on the page."""
    page_columns = ["website", "scan_started", "fetched_at"]
    return (
        pages_df.select(
            "seq", *page_columns, F.posexplode("web_ids").alias("index", "web_id")
        )
        .where(F.col("web_id").isNotNull())
        .select("seq", (F.col("index") + 1).alias("entry_no"), *page_columns, "web_id")
    )
