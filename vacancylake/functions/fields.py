"""Parse typed values from loosely typed payload fields.

Every parser takes a string column, since boards quote numbers and flags inconsistently, and
returns null for a value that it cannot parse. None of them raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacancylake.functions.text import trim

# The only pay period that is not flagged as hourly.
MONTHLY = "MONTHLY"

# Values that boards use for a false flag.
FALSY_STRINGS = ("", "false", "0", "0.0")

# Identifies an address component as a postal code.
POSTAL_CODE_PREFIX = "LV-"

_NUMBER_PATTERN = r"\A *-?[0-9]+(?:\.[0-9]+)? *\z"
_HOURS_MINUTES_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    rf"(?:[T ]{_HOURS_MINUTES_PATTERN}:[0-5][0-9](?:\.[0-9]+)?(?:Z|[+-]{_HOURS_MINUTES_PATTERN})?)?\z"
)


def fetch_succeeded(http_status: Column) -> Column:
    """Return whether the HTTP status is present and below 400. Never null."""
    return http_status.isNotNull() & (http_status < 400)


def parse_number(text: Column) -> Column:
    """Parse a plain decimal number. A bare cast would also accept '12d', '1e3' and 'NaN'."""
    return F.when(text.rlike(_NUMBER_PATTERN), text).cast("double")


def parse_moment(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp to UTC. The offset defaults to UTC, the time to 00:00."""
    sign = F.substring(text, -6, 1)
    has_offset = (F.length(text) > 19) & sign.isin("+", "-")
    local_text = F.when(has_offset, F.left(text, F.length(text) - 6)).otherwise(text)
    offset = F.make_dt_interval(
        hours=F.substring(text, -6, 3).try_cast("int"),
        mins=F.concat(sign, F.substring(text, -2, 2)).try_cast("int"),
    )
    local_timestamp = F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), local_text).try_cast(
        "timestamp_ntz"
    )
    return F.when(has_offset, local_timestamp - offset).otherwise(local_timestamp)


def parse_flag(text: Column) -> Column:
    """Return true for any value except null and those in ``FALSY_STRINGS``."""
    return text.isNotNull() & ~text.isin(*FALSY_STRINGS)


def is_hourly(pay_period: Column) -> Column:
    """Return true for any pay period other than monthly, including null."""
    return ~pay_period.eqNullSafe(MONTHLY)


def normalize_salary_bounds(lower: Column, upper: Column) -> tuple[Column, Column]:
    """Parse salary bounds. A missing minimum is 0; a missing or zero maximum equals the minimum."""

    def parse_bound(text: Column) -> Column:
        return F.when(text != "", parse_number(text)).otherwise(0.0)

    minimum = parse_bound(lower)
    maximum = parse_bound(upper)
    return minimum, F.when(maximum == 0, minimum).otherwise(maximum)


def parse_salary_range(text: Column) -> tuple[Column, Column]:
    """Parse a salary range such as '1200-1800'. A single number is used for both bounds."""
    return (
        parse_number(F.substring_index(text, "-", 1)),
        parse_number(F.substring_index(text, "-", -1)),
    )


def parse_address(address: Column) -> tuple[Column, Column]:
    """Extract the country and city from 'country, street, [postal code,] city'."""
    parts = F.split(address, ",")
    city_index = F.when(F.get(parts, 2).contains(POSTAL_CODE_PREFIX), 3).otherwise(2)
    return trim(F.get(parts, 0)), trim(F.get(parts, city_index))
