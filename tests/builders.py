"""Builders for small synthetic test rows, with defaults for any fields a test does not set."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vacancylake import schemas
from vacancylake.policy import NEVER_CHECKED
from vacancylake.schemas import Table
from vacancylake.sources.store import Store
from vacancylake.sources.taxonomy import MAX_INLINE_ALIASES, Taxonomy

NOW = datetime(2024, 2, 1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
NESTED_BOARD = "nested.example"
FLAT_BOARD = "flat.example"

KEYWORDS = {
    "programmingLanguages": {
        "Python": ["python"],
        "Java": ["java"],
        "JavaScript": ["javascript"],
        "SQL": ["sql"],
        "Go": ["golang", "go "],
        "C++": ["c++"],
    },
    "frameworks": {"Django": ["django"], "Next.js": ["next js"]},
    "technologies": {"Containers": ["docker", "k8s"]},
    "businessSoftware": {"Jira": ["jira"]},
    "general": {"Development": ["developer", "programmē"], "Delivery": ["ci cd"]},
}

INPUT_TABLES = (
    *schemas.CORE_TABLES,
    schemas.LISTING_PAYLOADS,
    schemas.DETAIL_PAYLOADS,
    schemas.ATTACHMENT_TEXT,
    schemas.STORE_CALLS,
    schemas.TAXONOMY_FILES,
    schemas.SAVED_SEARCHES,
)


def make_arrow_table(ddl: str, rows: Iterable[dict | tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, table: Table | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from a table definition or DDL schema. Omitted columns are null."""
    ddl = getattr(table, "ddl", table)
    return spark.createDataFrame(make_arrow_table(ddl, rows).to_pylist(), ddl)


def evaluate_on_texts(
    spark: SparkSession, column_fn: Callable[[Column], Column], texts: Iterable
) -> list:
    """Apply a column function to each text and return the results."""
    df = make_df(spark, "text string", [(text,) for text in texts])
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


def write_input_tables(folder: Path, **table_rows: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path.

    Tables not given in ``table_rows`` are empty, except for two default job boards and a taxonomy.
    """
    defaults = {
        "sources": [source(1, NESTED_BOARD), source(2, FLAT_BOARD)],
        "taxonomy_files": [
            {"revision": 1, "saved_at": NOW, "body": json.dumps(KEYWORDS)}
        ],
    }
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(
            table.ddl, (defaults | table_rows).get(table.name, [])
        )
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def make_store(spark: SparkSession, folder: Path, **table_rows: list[dict]) -> Store:
    """Create a store initialized from ``write_input_tables(folder, **table_rows)``."""
    return Store.adopt(
        spark, str(folder / "store"), write_input_tables(folder, **table_rows)
    )


def make_taxonomy(
    spark: SparkSession,
    keywords: dict | str = KEYWORDS,
    inline_limit: int = MAX_INLINE_ALIASES,
) -> Taxonomy:
    body = keywords if isinstance(keywords, str) else json.dumps(keywords)
    return Taxonomy(
        make_df(spark, "revision bigint, body string", [(1, body)]), inline_limit
    )


def by(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict keyed by the ``key`` column, asserting that it is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def source(source_id: int, website: str, **values: object) -> dict:
    state = {"scanning": False, "status_updated": NEVER_CHECKED}
    intervals = {"rescan_seconds": 259_200, "scanning_seconds": 7_200}
    return {"id": source_id, "website": website, **state, **intervals, **values}


def vacancy(vacancy_id: int, skills: Iterable[str] = (), **values: object) -> dict:
    return {
        "id": vacancy_id,
        "web_source": 1,
        "vacancy_web_id": str(vacancy_id),
        "title": "Stored title",
        "published": NOW - DAY,
        "expires": NOW + DAY,
        "last_checked": NOW,
        "summarized_description": {"technologies": list(skills)},
        **values,
    }


def queued(queue_id: int, web_id: str, **values: object) -> dict:
    row = {
        "id": queue_id,
        "web_source": 1,
        "vacancy_web_id": web_id,
        "last_checked": NEVER_CHECKED,
    }
    return row | values


def make_nested_body(
    web_id: str = "1", highlights: dict | None = None, **values: object
) -> str:
    ad = {
        "position": "Python developer",
        "employerName": "Acme",
        "settings": {"dateStart": "2024-01-10", "dateTo": "2024-02-10"},
        "highlights": {"location": {"countryId": 1, "townId": 7}, **(highlights or {})},
        **values,
    }
    towns = [
        {"id": 7, "name": "Rīga"},
        {"id": 7, "name": "Second"},
        {"id": None, "name": "None"},
    ]
    locations = {"countries": {"1": {"iso": "LV"}, "2": None}, "towns": towns}
    return json.dumps({"pageProps": {"vacancy": {web_id: ad}, "locations": locations}})


def make_flat_body(**values: object) -> str:
    dates = {"publicesanas_datums": "2024-01-10", "aktuala_lidz": "2024-02-10"}
    ad = {"profesija": "Programmētājs", "alga_no_lidz": "1200-1800"}
    return json.dumps(ad | dates | values)


def fetch(seq: int, web_id: str = "1", feed: str = "nested", **values: object) -> dict:
    """Build a detail payload row, valid by default."""
    body = make_nested_body(web_id) if feed == "nested" else make_flat_body()
    response = {"fetched_at": NOW - HOUR, "http_status": 200, "body": body}
    row = {
        "seq": seq,
        "website": f"{feed}.example",
        "feed": feed,
        "web_id": web_id,
        **response,
    }
    return row | values


def page(seq: int, ids: Iterable = (), feed: str = "nested", **values: object) -> dict:
    """Build a listing payload row that lists ``ids`` as ads in the IT category."""
    entries = [{"id": web_id, "categories": [10]} for web_id in ids]
    body = json.dumps({"vacancies": entries} if feed == "nested" else entries)
    timestamps = {"scan_started": NOW - DAY, "fetched_at": NOW - DAY}
    row = {
        "seq": seq,
        "website": f"{feed}.example",
        "feed": feed,
        "http_status": 200,
        "body": body,
    }
    return row | timestamps | values


def call(seq: int, kind: str, **values: object) -> dict:
    row = {
        "seq": seq,
        "called_at": NOW + seq * SECOND,
        "call_kind": kind,
        "website": NESTED_BOARD,
    }
    return row | values
