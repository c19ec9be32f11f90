"""Test vacancy search edge cases through the Python API, SQL and saved searches."""

import json

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    DAY,
    HOUR,
    NESTED_BOARD,
    NOW,
    SECOND,
    by,
    collect_sorted,
    make_df,
    source,
    make_store,
    vacancy,
)
from vacancylake.analytics.seekers import run_saved_searches
from vacancylake.clients import register_sql_objects
from vacancylake.jobs.exports import export_summaries, summary_json
from vacancylake.operators.dimensions import CITY
from vacancylake.operators.search import Search, lookup_ids_by_name, search_vacancies
from vacancylake.schemas import SAVED_SEARCHES, SOURCES, SUMMARY_FIELDS, VACANCIES

SAMPLE_VACANCIES = [
    vacancy(1),
    vacancy(2, salary_min=500.0, salary_max=2000.0, city=1, remote=True),
    vacancy(3, salary_min=1500.0, salary_max=2500.0, city=2, remote=False),
    vacancy(4, salary_max=9000.0, employer=1, is_hourly_rate=True),
    vacancy(5, salary_min=0.0, salary_max=0.0, published=NOW - 30 * DAY, country=1),
    vacancy(6, published=NOW - 30 * DAY - SECOND),
    vacancy(7, expires=NOW),
    vacancy(8, expires=None),
    vacancy(9, published=None),
    vacancy(10, web_source=2),
]


@pytest.fixture(scope="module")
def read(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("search")
    return (
        make_store(
            spark, store_dir, vacancies=SAMPLE_VACANCIES[::-1], cities=[(1, "Rīga")]
        )
        .current()
        .read
    )


def found(read, criteria):
    rows = search_vacancies(read(VACANCIES), read(SOURCES), criteria, NOW).collect()
    return [row.db_id for row in rows]


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ({}, [1, 2, 3, 4, 5, 6]),
        ({"include_expired": True}, [1, 2, 3, 4, 5, 6, 7]),
        ({"max_age": 30 * DAY}, [1, 2, 3, 4, 5]),
        ({"min_salary": 1000, "max_salary": 2000}, [1, 2, 4, 6]),
        ({"min_salary": 2001}, [1, 3, 4, 6]),
        ({"city_ids": [1], "employer_ids": [7], "country_ids": [7]}, [1, 2, 6]),
        ({"remote_job": False, "salary_hourly": False}, [1, 3, 5, 6]),
        ({"website": "unknown.example"}, []),
    ],
)
def test_filters(read, arguments, expected):
    assert found(read, Search(**{"website": NESTED_BOARD, **arguments})) == expected


def test_unknown_name_does_not_disable_the_filter(read):
    unknown_city_criteria = Search(
        NESTED_BOARD, city_ids=lookup_ids_by_name(read, CITY, ["rīga"])
    )
    assert found(read, unknown_city_criteria) == [1, 4, 5, 6]


def test_sql_search_matches_python_search(spark, read):
    register_sql_objects(
        lambda table: read(table).repartition(1).sortWithinPartitions(F.desc("id"))
    )
    sql_df = spark.sql("""
        SELECT * FROM search_vacancies(
            'nested.example', false, array(), 1000, 2000, false, true, INTERVAL 30 DAYS,
            array(), array(1), TIMESTAMP_NTZ '2024-02-01'
        )
        """)
    criteria = Search(
        NESTED_BOARD, False, [], 1000, 2000, False, True, 30 * DAY, [], [1]
    )
    python_df = search_vacancies(read(VACANCIES), read(SOURCES), criteria, NOW)
    assert sql_df.columns == python_df.columns
    assert sql_df.collect() == python_df.collect()
    assert sql_df.count() > 1


def test_sql_clients_get_ordered_lists_and_board_lookups(spark, tmp_path):
    sources = [
        source(1, "due", status_updated=NOW - 3 * DAY),
        source(2, "resting", status_updated=NOW - 3 * DAY + SECOND / 10**6),
        source(3, "crashed", scanning=True, status_updated=NOW - 2 * HOUR),
        source(4, "stateless", scanning=None),
        source(5, "never", rescan_seconds=2**62),
    ]
    store = make_store(
        spark, tmp_path, sources=sources, cities=[(9, ""), (2, "Rīga"), (5, "Ogre")]
    )
    register_sql_objects(store.current().read)
    cities = spark.sql("SELECT db_id, city_name FROM city_list").collect()
    assert list(map(tuple, cities)) == [(2, "Rīga"), (5, "Ogre"), (9, "")]
    result_df = spark.sql("""
        SELECT site, board_id(site), scan_is_due(site, TIMESTAMP_NTZ '2024-02-01')
        FROM (SELECT website AS site FROM sources UNION ALL SELECT 'DUE')
        """)
    assert collect_sorted(result_df) == [
        ("DUE", None, False),
        ("crashed", 3, True),
        ("due", 1, True),
        ("never", 5, False),
        ("resting", 2, False),
        ("stateless", 4, False),
    ]


def test_null_saved_search_argument_matches_only_missing_values(spark, read):
    searches = [
        {"search_id": 1, "website": NESTED_BOARD, "max_age_days": 2**31 - 1},
        {"search_id": 2, "website": NESTED_BOARD},
        {"search_id": 3, "max_age_days": 30},
    ]
    matches_df = run_saved_searches(read, make_df(spark, SAVED_SEARCHES, searches), NOW)
    assert collect_sorted(matches_df) == [(1, 1, 1), (1, 6, 2)]


def test_summaries_round_trip_through_json(spark, tmp_path):
    edge_case = {
        "languages": ['"lv"\n', None, "ā", "ā"],
        "frameworks": [],
        "year_exp": 2.5,
    }
    summaries = enumerate([edge_case, {}, None])
    ads_df = make_df(
        spark, VACANCIES, [vacancy(n, summarized_description=s) for n, s in summaries]
    )
    round_trip_df = export_summaries(ads_df, str(tmp_path))
    assert collect_sorted(round_trip_df) == collect_sorted(
        ads_df.select("id", "summarized_description")
    )

    rows_by_id = by(
        round_trip_df.withColumn("text", summary_json("summarized_description")),
        "vacancy_id",
    )
    assert json.loads(rows_by_id[0].text) == dict.fromkeys(SUMMARY_FIELDS) | edge_case
    assert rows_by_id[2].text is None
