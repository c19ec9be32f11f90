"""Arithmetic on UTC ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Midnight on a Monday before any real date, so slots align with hours, days and weeks.
_ORIGIN = datetime(1, 1, 1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal in UTC. A naive ``timestamp`` is assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def time_slot_index(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-``width`` time slot that contains ``timestamp``."""
    return F.floor(
        seconds_between(timestamp_literal(_ORIGIN), timestamp)
        / int(width.total_seconds())
    )


def try_add_seconds(timestamp: Column, seconds: Column) -> Column:
    """Add ``seconds`` to ``timestamp``, returning null on overflow."""
    return F.try_add(timestamp, seconds.try_cast("interval second"))


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def month_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")
