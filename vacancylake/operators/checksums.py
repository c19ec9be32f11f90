"""Row hashes and checksums for comparing data without shuffling the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

_TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def digest(*columns: Column | str) -> Column:
    """Return a 64-bit hash of ``columns`` that, unlike Spark's own, reflects null positions."""
    return F.xxhash64(F.to_json(F.struct(*columns), _TIMESTAMP_FORMAT_OPTIONS))


def checksum(df: DataFrame) -> Row:
    """Return an order-independent checksum: the row count and the sum of the row digests."""
    return df.select(F.count("*"), F.sum(digest("*").cast("decimal(38, 0)"))).first()
