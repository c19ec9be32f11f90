"""Vacancy search for a single set of criteria, a table of saved searches, and SQL clients.

An ad with a null location, employer or salary passes the corresponding filter. An ad with a null
``published`` or ``expires`` date never matches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.time import timestamp_literal, try_add_seconds
from vacancylake.operators.dimensions import Dimension
from vacancylake.operators.keys import filter_by_board
from vacancylake.policy import NEVER_CHECKED
from vacancylake.sources.tables import TableReader

# Sentinel id for a name that is missing from its dimension table. It matches no row.
UNKNOWN_ID = -(2**63)

# Number of salt buckets per board when joining ads to saved searches.
_BOARD_SALT_BUCKETS = 32

_RESULT_COLUMN_ALIASES = {
    "id": "db_id",
    "employer": "employer_id",
    "country": "country_id",
    "city": "city_id",
}


@dataclass(frozen=True)
class Search:
    """Parameters of a single search. ``None`` or an empty list disables that filter."""

    website: str
    include_expired: bool = False
    employer_ids: Sequence[int] = ()
    min_salary: float | None = None
    max_salary: float | None = None
    salary_hourly: bool | None = None
    remote_job: bool | None = None
    max_age: timedelta | None = None
    country_ids: Sequence[int] = ()
    city_ids: Sequence[int] = ()


def lookup_ids_by_name(
    read: TableReader, dimension: Dimension, names: Sequence[str]
) -> list[int]:
    """Return each name's dimension id, or ``UNKNOWN_ID``, for use in ``Search``."""
    rows = (
        dimension.lookup(read)
        .where(F.col(dimension.name_column).isin(*names))
        .collect()
    )
    id_by_name = {name: row_id for row_id, name in rows}
    return [id_by_name.get(name, UNKNOWN_ID) for name in names]


def _is_null_or(column: str, condition: Column) -> Column:
    return F.isnull(column) | condition


def _in_date_range(expires_after: Column, published_from: Column) -> Column:
    return (F.col("expires") > expires_after) & (F.col("published") >= published_from)


def _in_salary_range(
    lower_bound: Column | float, upper_bound: Column | float
) -> Column:
    """Check ``salary_max`` against the range. Ads with a null minimum or maximum always pass."""
    in_range = F.col("salary_max").between(lower_bound, upper_bound)
    return _is_null_or("salary_min", _is_null_or("salary_max", in_range))


def filter_dates(vacancies: DataFrame, criteria: Search, now: datetime) -> DataFrame:
    """Keep ads within ``max_age``, dropping expired ones unless ``include_expired`` is set."""
    expires_after = NEVER_CHECKED if criteria.include_expired else now
    published_from = (
        datetime.min if criteria.max_age is None else now - criteria.max_age
    )
    return vacancies.where(
        _in_date_range(
            timestamp_literal(expires_after), timestamp_literal(published_from)
        )
    )


def filter_dimensions(vacancies: DataFrame, criteria: Search) -> DataFrame:
    """Filter ads by the requested employers, countries and cities."""
    ids_by_column = {
        "employer": criteria.employer_ids,
        "country": criteria.country_ids,
        "city": criteria.city_ids,
    }
    for column, ids in ids_by_column.items():
        if ids:
            vacancies = vacancies.where(_is_null_or(column, F.col(column).isin(*ids)))
    return vacancies


def filter_flags(vacancies: DataFrame, criteria: Search) -> DataFrame:
    """Filter ads by the hourly-rate and remote flags."""
    for column, expected in (
        ("is_hourly_rate", criteria.salary_hourly),
        ("remote", criteria.remote_job),
    ):
        if expected is not None:
            vacancies = vacancies.where(_is_null_or(column, F.col(column) == expected))
    return vacancies


def filter_salary(vacancies: DataFrame, criteria: Search) -> DataFrame:
    """Filter ads by the requested salary range, inclusive."""
    if criteria.min_salary is None and criteria.max_salary is None:
        return vacancies
    lower_bound = float("-inf") if criteria.min_salary is None else criteria.min_salary
    upper_bound = float("inf") if criteria.max_salary is None else criteria.max_salary
    return vacancies.where(_in_salary_range(lower_bound, upper_bound))


def filter_vacancies(
    vacancies: DataFrame, sources: DataFrame, criteria: Search, now: datetime
) -> DataFrame:
    """Return the ``vacancies`` that match ``criteria``, or no rows for an unknown website.

    All predicates compare against literals, so they are pushed down to the scan.
    """
    filtered = filter_dates(
        filter_by_board(vacancies, sources, criteria.website), criteria, now
    )
    return filter_salary(
        filter_flags(filter_dimensions(filtered, criteria), criteria), criteria
    )


def search_vacancies(
    vacancies: DataFrame, sources: DataFrame, criteria: Search, now: datetime
) -> DataFrame:
    """Return all matching ads in the client-facing schema, ordered by ascending ``db_id``."""
    matches = filter_vacancies(vacancies, sources, criteria, now)
    results = matches.drop("last_checked", "web_source", "content_seq")
    return results.withColumnsRenamed(_RESULT_COLUMN_ALIASES).orderBy("db_id")


def match_saved_searches(ads: DataFrame, searches: DataFrame, now: Column) -> DataFrame:
    """Join ``ads`` (vacancies with ``website`` and ``web_id``) to the saved searches they match.

    Saved criteria follow SQL null semantics: a comparison with a null criterion is never true, so
    only ads that are null in that field pass. The board is a low-cardinality join key, so it is
    salted to avoid skew in case ``searches`` is too large to broadcast.
    """

    def matches_ids(column: str, ids_column: str) -> Column:
        return _is_null_or(
            column,
            (F.size(ids_column) == 0) | F.array_contains(ids_column, F.col(column)),
        )

    expires_after = F.when(
        F.col("include_expired"), timestamp_literal(NEVER_CHECKED)
    ).otherwise(now)
    # Cap the age to avoid timestamp overflow. No ad is older than the cap.
    age_days = F.when(F.col("max_age_days") > 10**7, 10**7).otherwise(
        F.col("max_age_days")
    )
    is_match = (
        _in_date_range(
            expires_after, try_add_seconds(now, age_days.cast("long") * -86_400)
        )
        & _is_null_or(
            "is_hourly_rate", F.col("is_hourly_rate") == F.col("salary_hourly")
        )
        & _is_null_or("remote", F.col("remote") == F.col("remote_job"))
        & _in_salary_range(F.col("min_salary"), F.col("max_salary"))
        & matches_ids("employer", "employer_ids")
        & matches_ids("country", "country_ids")
        & matches_ids("city", "city_ids")
    )
    salts = F.sequence(F.lit(0), F.lit(_BOARD_SALT_BUCKETS - 1))
    return (
        ads.withColumn("share", F.pmod(F.hash("web_id"), F.lit(_BOARD_SALT_BUCKETS)))
        .join(searches.withColumn("share", F.explode(salts)), ["website", "share"])
        .where(is_match)
        .drop("share")
    )
