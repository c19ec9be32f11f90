"""Employer, country and city dimensions: building new rows and mapping between names and ids.

Names are matched exactly, and '' is a valid name. The joins have no hints: Spark broadcasts a
dimension while its files are small, and otherwise shuffles it and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.operators.keys import with_new_ids
from vacancylake.schemas import CITIES, COUNTRIES, EMPLOYERS, Table
from vacancylake.sources.tables import TableReader


@dataclass(frozen=True)
class Dimension:
    """A dimension table that maps surrogate ids to names.

    Attributes:
        id_column: The foreign key column in the vacancies table.
        stored_name: The name column in the dimension table.
        name_column: The name column in postings and reports.
    """

    table: Table
    id_column: str
    stored_name: str
    name_column: str

    def lookup(self, read_table: TableReader) -> DataFrame:
        """Return an ``(id_column, name_column)`` lookup table, joinable on either column."""
        return read_table(self.table).select(
            F.col("id").alias(self.id_column),
            F.col(self.stored_name).alias(self.name_column),
        )

    def listing(self, read_table: TableReader) -> DataFrame:
        """Return all names ordered by ``db_id``, for client-side resolution of search results."""
        return read_table(self.table).withColumnRenamed("id", "db_id").orderBy("db_id")

    def names(self, postings: DataFrame) -> DataFrame:
        """Return the non-null names in ``postings``, aliased to ``stored_name``."""
        return postings.select(F.col(self.name_column).alias(self.stored_name)).dropna()

    def new_rows(
        self, postings: DataFrame, existing: DataFrame, last_id: int
    ) -> DataFrame:
        """Return a row with a new id for each name in ``postings`` that is not in ``existing``."""
        new_names = (
            self.names(postings)
            .distinct()
            .join(existing, self.stored_name, "left_anti")
        )
        return with_new_ids(new_names, [self.stored_name], last_id)


EMPLOYER = Dimension(EMPLOYERS, "employer", "title", "employer_name")
COUNTRY = Dimension(COUNTRIES, "country", "country_code", "country_code")
CITY = Dimension(CITIES, "city", "city_name", "city_name")
DIMENSIONS = (EMPLOYER, COUNTRY, CITY)


def with_dimension_ids(postings: DataFrame, read_table: TableReader) -> DataFrame:
    """Add ``employer``, ``country`` and ``city``; null for a null or unknown name."""
    for dimension in DIMENSIONS:
        postings = postings.join(
            dimension.lookup(read_table), dimension.name_column, "left"
        )
    return postings


def with_dimension_names(
    vacancies: DataFrame,
    read_table: TableReader,
    dimensions: Iterable[Dimension] = DIMENSIONS,
) -> DataFrame:
    """Add ``employer_name``, ``country_code`` and ``city_name``; null for a null or unknown id."""
    for dimension in dimensions:
        vacancies = vacancies.join(
            dimension.lookup(read_table), dimension.id_column, "left"
        )
    return vacancies
