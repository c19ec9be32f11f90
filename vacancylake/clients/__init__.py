"""The store's read-only interface for SQL clients, within the caller's own session."""

from __future__ import annotations

from importlib import resources

from vacancylake.operators.dimensions import DIMENSIONS
from vacancylake.schemas import CORE_TABLES
from vacancylake.sources.tables import TableReader

_SQL_FUNCTION_FILES = ("board_id.sql", "scan_is_due.sql", "search.sql")


def register_sql_objects(read: TableReader) -> None:
    """Create temporary views and functions over one version of a store.

    The views are the six tables, and ``employer_list``, ``country_list`` and ``city_list`` in id
    order. The functions are ``board_id``, ``scan_is_due`` and ``search_vacancies``.
    """
    for table in CORE_TABLES:
        rows = read(table)
        rows.createOrReplaceTempView(table.name)
    for dimension in DIMENSIONS:
        dimension.listing(read).createOrReplaceTempView(f"{dimension.id_column}_list")
    for name in _SQL_FUNCTION_FILES:
        rows.sparkSession.sql(
            resources.files(__package__).joinpath(name).read_text("utf-8")
        )
