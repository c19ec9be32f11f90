"""Schemas for the store tables, landing zone logs and user inputs.

All timestamps are ``timestamp_ntz`` values in UTC.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

# The column that identifies a row's job board.
BOARD_COLUMN = "web_source"


@dataclass(frozen=True)
class RangeKey:
    """A range partitioning key, where ``value`` is a bigint SQL expression over ``columns``."""

    columns: tuple[str, ...]
    value: str

    def is_in(self, columns: Iterable[str]) -> bool:
        """Return whether ``columns`` includes every column of this key."""
        return set(self.columns) <= set(columns)


# Ids and sequence numbers increase over time, so rows that still change fall in few partitions.
ID_RANGE_KEY = RangeKey(("id",), "id")
SEQ_RANGE_KEY = RangeKey(("seq",), "seq")


def hash_range_key(*columns: str) -> RangeKey:
    """Return a hashed range key that evenly distributes unordered values, such as web ids."""
    return RangeKey(columns, f"xxhash64({', '.join(columns)})")


def time_range_key(column: str) -> RangeKey:
    """Return a range key over a timestamp column, in epoch seconds."""
    return RangeKey(
        (column,), f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', {column})"
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and storage layout.

    Attributes:
        sort_by: Sort order within each file, so that Parquet statistics enable data skipping.
        ranges: The range partitioning key. A change rewrites only the affected partitions.
        by_board: Whether each ``web_source`` is range-partitioned separately.
        index: A narrow lookup table that maps a row's natural key to its id.
        stamps: A narrow table of newer ``last_checked`` values, keyed by id.
    """

    name: str
    fields: Mapping[str, str]
    sort_by: tuple[str, ...] = ()
    ranges: RangeKey | None = None
    by_board: bool = False
    index: Table | None = None
    stamps: Table | None = None

    @property
    def address(self) -> list[str]:
        """The columns that determine a row's partition."""
        return [BOARD_COLUMN] * self.by_board + list(
            self.ranges.columns if self.ranges else ()
        )

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.fields.items())


# An ad's natural key on its job board and in the store, respectively.
BOARD_KEY = ["website", "web_id"]
STORE_KEY = ["web_source", "vacancy_web_id"]

SUMMARY_FIELDS = {
    "languages": "array<string>",
    "frameworks": "array<string>",
    "year_exp": "double",
    "technologies": "array<string>",
    "business_software": "array<string>",
    "programming_languages": "array<string>",
    "general_keywords": "array<string>",
}
SUMMARY_TYPE = (
    f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in SUMMARY_FIELDS.items())}>"
)

# Ad fields common to both feeds, with dimension names in place of the store's foreign keys.
FACT_FIELDS = {
    "title": "string",
    "employer_name": "string",
    "salary_min": "double",
    "salary_max": "double",
    "is_hourly_rate": "boolean",
    "remote": "boolean",
    "published": "timestamp_ntz",
    "expires": "timestamp_ntz",
    "country_code": "string",
    "city_name": "string",
}
FACT_COLUMNS = list(FACT_FIELDS)
CONTENT_FIELDS = {
    **FACT_FIELDS,
    "description": "string",
    "summarized_description": SUMMARY_TYPE,
}
CONTENT_COLUMNS = list(CONTENT_FIELDS)


def _ad_index_table(name: str) -> Table:
    """Define an ad index table partitioned by web id alone: only a few boards can share an id."""
    fields = {"web_source": "bigint", "vacancy_web_id": "string", "id": "bigint"}
    return Table(name, fields, ranges=hash_range_key("vacancy_web_id"))


def _dimension_table(name: str, column: str) -> Table:
    fields = {"id": "bigint", column: "string"}
    index = Table(f"{name}_by_name", fields, ranges=hash_range_key(column))
    return Table(name, fields, sort_by=("id",), ranges=ID_RANGE_KEY, index=index)


SOURCES = Table(
    "sources",
    {
        "id": "bigint",
        "website": "string",
        "scanning": "boolean",
        "status_updated": "timestamp_ntz",
        "rescan_seconds": "bigint",
        "scanning_seconds": "bigint",
    },
    sort_by=("id",),
)
EMPLOYERS = _dimension_table("employers", "title")
COUNTRIES = _dimension_table("countries", "country_code")
CITIES = _dimension_table("cities", "city_name")
# ``last_checked`` overrides for ads claimed or deferred since their content was last written.
VACANCY_STAMPS = Table(
    "vacancy_stamps",
    {"id": "bigint", "web_source": "bigint", "last_checked": "timestamp_ntz"},
    ranges=ID_RANGE_KEY,
)
VACANCIES = Table(
    "vacancies",
    {
        "id": "bigint",
        "title": "string",
        "employer": "bigint",
        "salary_min": "double",
        "salary_max": "double",
        "is_hourly_rate": "boolean",
        "remote": "boolean",
        "published": "timestamp_ntz",
        "expires": "timestamp_ntz",
        "country": "bigint",
        "city": "bigint",
        "last_checked": "timestamp_ntz",
        "vacancy_web_id": "string",
        "web_source": "bigint",
        "description": "string",
        "summarized_description": SUMMARY_TYPE,
        # Sequence number of the payload or call that wrote the content; null for seeded ads.
        "content_seq": "bigint",
    },
    sort_by=("expires",),
    ranges=ID_RANGE_KEY,
    by_board=True,
    index=_ad_index_table("vacancies_by_web_id"),
    stamps=VACANCY_STAMPS,
)
QUEUE = Table(
    "unscanned_vacancies",
    {
        "id": "bigint",
        "vacancy_web_id": "string",
        "web_source": "bigint",
        "last_checked": "timestamp_ntz",
    },
    sort_by=("last_checked",),
    ranges=ID_RANGE_KEY,
    by_board=True,
    index=_ad_index_table("unscanned_vacancies_by_web_id"),
)
CORE_TABLES = (SOURCES, EMPLOYERS, COUNTRIES, CITIES, VACANCIES, QUEUE)

QUARANTINE = Table(
    "quarantine",
    {
        "seq": "bigint",
        "website": "string",
        "web_id": "string",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "reason": "string",
        "body": "string",
    },
    # An ad without a payload has no sequence number, so fall back to a hash of its key.
    ranges=RangeKey(("seq", *BOARD_KEY), "coalesce(seq, xxhash64(website, web_id))"),
)

LISTING_PAYLOADS = Table(
    "listing_payloads",
    {
        "seq": "bigint",
        "website": "string",
        "feed": "string",
        "scan_started": "timestamp_ntz",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
)
DETAIL_PAYLOADS = Table(
    "detail_payloads",
    {
        "seq": "bigint",
        "website": "string",
        "feed": "string",
        "web_id": "string",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
)
ATTACHMENT_TEXT = Table(
    "attachment_text", {"seq": "bigint", "file_id": "string", "ocr_text": "string"}
)
STORE_CALLS = Table(
    "store_calls",
    {
        "seq": "bigint",
        "called_at": "timestamp_ntz",
        "call_kind": "string",
        "website": "string",
        "web_id": "string",
        "vacancy_id": "bigint",
        "queue_id": "bigint",
        **CONTENT_FIELDS,
    },
)

TAXONOMY_FILES = Table(
    "taxonomy_files",
    {"revision": "bigint", "saved_at": "timestamp_ntz", "body": "string"},
)
SAVED_SEARCHES = Table(
    "saved_searches",
    {
        "search_id": "bigint",
        "website": "string",
        "include_expired": "boolean",
        "employer_ids": "array<bigint>",
        "min_salary": "double",
        "max_salary": "double",
        "salary_hourly": "boolean",
        "remote_job": "boolean",
        "max_age_days": "int",
        "country_ids": "array<bigint>",
        "city_ids": "array<bigint>",
    },
)
