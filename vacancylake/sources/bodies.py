"""JSON response body parsing with strict syntax validation and lenient typing."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.fields import fetch_succeeded
from vacancylake.runtime import pushdown_barrier

NESTED_FEED = "nested"
FLAT_FEED = "flat"

# Spark ignores anything after the first JSON value. To detect trailing content, wrap each body as
# the only array element in an object with two random sentinel keys. Finding exactly those keys
# proves that the body neither closed the array early nor had trailing content.
_FIRST_KEY, _LAST_KEY = sorted(secrets.token_hex(8) for _ in range(2))
_JSON_WRAPPER_PREFIX = f'{{"parts":{{"{_FIRST_KEY}":['
_JSON_WRAPPER_SUFFIX = f'],"{_LAST_KEY}":[]}}}}'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def with_parsed_body(
    payloads_df: DataFrame,
    schema: str,
    output_col: str = "document",
    feed: str | None = None,
) -> DataFrame:
    """Parse the body of each successful fetch into ``output_col`` using the DDL type ``schema``.

    The column is null if the body is not exactly one complete JSON value, or if ``feed`` is set
    and the row belongs to another feed. Individual fields with a type mismatch are null.

    ``from_json`` handles nearly all bodies but cannot distinguish malformed JSON from a type
    mismatch. The few it marks as corrupt are reparsed as VARIANT, which can but is slower.
    """
    # JSON allows duplicate keys (the last one wins), but VARIANT rejects them by default.
    payloads_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    should_parse = fetch_succeeded(F.col("http_status"))
    if feed is not None:
        should_parse &= F.col("feed") == feed
    wrapped_json = F.when(
        should_parse,
        F.concat(F.lit(_JSON_WRAPPER_PREFIX), "body", F.lit(_JSON_WRAPPER_SUFFIX)),
    )
    wrapper_schema = f"struct<parts: map<string, array<{schema}>>, misfit: string>"

    parsed = F.col(output_col)
    variant_fallback = F.try_variant_get(
        F.try_parse_json(wrapped_json), "$", wrapper_schema
    )
    keys = F.map_keys(parsed["parts"])
    items = parsed["parts"][_FIRST_KEY]
    is_single_value = (keys == F.lit([_FIRST_KEY, _LAST_KEY])) & (F.size(items) == 1)
    return (
        payloads_df.withColumn(
            output_col, F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn(
            output_col,
            F.when(parsed["misfit"].isNull(), parsed).otherwise(variant_fallback),
        )
        .withColumn(
            output_col, pushdown_barrier(F.when(is_single_value, F.get(items, 0)))
        )
    )
