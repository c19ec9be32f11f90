"""Tests for store compaction, dump/restore and the change feed. Edge-case strings are synthetic."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.builders import (
    DAY,
    NOW,
    collect_sorted,
    make_df,
    queued,
    source,
    make_store,
    vacancy,
    write_input_tables,
)
from vacancylake.jobs import upkeep
from vacancylake.jobs.changes import publish_changes, vacancy_changes
from vacancylake.jobs.dumps import dump_store, restore_store
from vacancylake.jobs.integrity import IntegrityError
from vacancylake.plans.upkeep.queries import compact_store
from vacancylake.schemas import CITIES, CORE_TABLES, SOURCES, VACANCIES
from vacancylake.sources.store import Store

CSV_EDGE_CASES = [
    "",
    "null",
    " a ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\",
    '\\"',
    "a\rb",
    "a\r\nb\n",
    "\r",
]
CSV_EDGE_CASES += [
    "#first",
    "e\u0301",
    "\ufeffmark",
    "nul\x00",
    "\t",
    "\n",
    "x" * 300_000,
]


def write_csv_dump(dump_dir: Path, **records: str) -> str:
    """Write a database-style CSV dump. Tables not named in ``records`` get only a header."""
    for table in CORE_TABLES:
        header = ",".join(name for name in table.columns if name != "content_seq")
        (dump_dir / table.name).mkdir(parents=True)
        (dump_dir / table.name / "rows.csv").write_text(
            f"{header}\n{records.get(table.name, '')}"
        )
    return str(dump_dir)


def test_dump_and_restore_round_trip(spark, tmp_path):
    summary = {
        "languages": ['"lv"\n', None, ""],
        "frameworks": [],
        "year_exp": float("inf"),
    }
    ads = [
        vacancy(n, title=text, description=text)
        for n, text in enumerate([*CSV_EDGE_CASES, None])
    ]
    ads += [
        vacancy(
            2**62 + 1,
            salary_min=0.1 + 0.2,
            salary_max=1e-300,
            summarized_description=summary,
        ),
        vacancy(
            90,
            published=datetime(1500, 2, 3, 4, 5, 6, 789012),
            summarized_description=None,
        ),
        vacancy(91, employer=404, salary_max=float("-inf"), summarized_description={}),
    ]
    sources = [
        source(1, "a.example"),
        source(2, "", scanning=None, status_updated=None),
    ]
    store = make_store(
        spark,
        tmp_path,
        vacancies=ads,
        sources=sources,
        cities=list(enumerate(CSV_EDGE_CASES)),
    )
    dump_store(store.current(), str(tmp_path / "dump"))

    restored_store = Store(spark, str(tmp_path / "restored"))
    assert restore_store(restored_store, str(tmp_path / "dump")) == {
        "employers.id missing": 1
    }
    for table in CORE_TABLES:
        assert collect_sorted(restored_store.read(table)) == collect_sorted(
            store.read(table)
        )
    (file,) = (tmp_path / "dump" / "sources").glob("*.csv")
    assert file.read_text().splitlines()[2] == '2,"",,,259200,7200'
    (file,) = (tmp_path / "dump" / "cities").glob("*.csv")
    assert (
        b'\n4,"say ""hi"""\n' in file.read_bytes()
        and b'\n9,"a\rb"\n' in file.read_bytes()
    )


def test_restore_accepts_abbreviated_booleans_and_duplicate_keys(spark, tmp_path):
    dump_dir = write_csv_dump(
        tmp_path / "dump", sources="1,a,t,2024-01-02 03:04:05.5,1,2\n1,b,f,,,\n"
    )
    store = Store(spark, str(tmp_path / "store"))
    assert restore_store(store, dump_dir) == {"sources.id repeated": 1}
    assert collect_sorted(store.read(SOURCES)) == [
        (1, "a", True, datetime(2024, 1, 2, 3, 4, 5, 500_000), 1, 2),
        (1, "b", False, None, None, None),
    ]


def test_restore_accepts_crlf_line_endings(spark, tmp_path):
    dump_dir = write_csv_dump(tmp_path / "dump", cities='1,Riga\n2,"a,\nb"\n3,\n4,""\n')
    for file in Path(dump_dir).glob("*/rows.csv"):
        file.write_bytes(file.read_bytes().replace(b"\n", b"\r\n"))
    store = Store(spark, str(tmp_path / "store"))
    restore_store(store, dump_dir)
    assert collect_sorted(store.read(CITIES)) == [
        (1, "Riga"),
        (2, "a,\nb"),
        (3, None),
        (4, ""),
    ]


@pytest.mark.parametrize(
    "record", ["one,Riga\n", "1\n", "1,Riga,extra\n", '1,"Ri"ga"\n']
)
def test_restore_aborts_on_malformed_record(spark, tmp_path, record):
    store = Store(spark, str(tmp_path / "store"))
    with pytest.raises((PySparkException, Py4JJavaError), match="cities"):
        restore_store(store, write_csv_dump(tmp_path / "dump", cities=record))
    assert store.current().number == 0


def test_compaction_writes_one_sorted_file_per_small_partition(spark, tmp_path):
    expiries = {1: NOW + DAY, 2: None, 3: NOW, 4: NOW - DAY}
    ads = [
        vacancy(n, expires=expires, web_source=1 + (n == 4))
        for n, expires in expiries.items()
    ]
    queue = [queued(1, "a", last_checked=NOW), queued(2, "b")]
    tables = {
        "vacancies": ads,
        "unscanned_vacancies": queue,
        "cities": [(9, ""), (7, "Rīga")],
    }
    layout_df = compact_store(spark, write_input_tables(tmp_path, **tables)).where(
        "table_name != 'sources'"
    )
    assert collect_sorted(
        layout_df.select("table_name", "folder", "file_no", "row_no", "id")
    ) == [
        ("cities", "range=first", 1, 1, 7),
        ("cities", "range=first", 1, 2, 9),
        ("unscanned_vacancies", "web_source=1/range=first", 1, 1, 2),
        ("unscanned_vacancies", "web_source=1/range=first", 1, 2, 1),
        ("vacancies", "web_source=1/range=first", 1, 1, 2),
        ("vacancies", "web_source=1/range=first", 1, 2, 3),
        ("vacancies", "web_source=1/range=first", 1, 3, 1),
        ("vacancies", "web_source=2/range=first", 2, 1, 4),
    ]


def test_compaction_handles_store_without_ads(spark, tmp_path):
    layout_df = compact_store(spark, write_input_tables(tmp_path)).select(
        "table_name", "row_no", "title"
    )
    assert collect_sorted(layout_df) == [("sources", 1, None), ("sources", 2, None)]


def test_compaction_splits_large_partition_into_multiple_files(
    spark, tmp_path, small_pieces
):
    store = Store(spark, str(tmp_path))
    ads = [
        vacancy(n, web_source=1 + (n < 10), description=str(7**n)) for n in range(600)
    ]
    with store.change() as txn:
        txn.append(VACANCIES, make_df(spark, VACANCIES, ads).repartition(20))
    upkeep.compact_tables(store, VACANCIES, file_bytes=40_000)
    file_counts = Counter(
        file.split("/")[-3] for file in store.read(VACANCIES).inputFiles()
    )
    assert file_counts["web_source=2"] == 1 < file_counts["web_source=1"] <= 4


def test_compacted_files_are_close_to_target_size(spark, tmp_path, large_sample_dir):
    store = Store.adopt(spark, str(tmp_path), large_sample_dir)
    target_bytes = 60_000
    upkeep.compact_tables(store, VACANCIES, file_bytes=target_bytes)
    sizes = sorted(
        file.stat().st_size for file in tmp_path.glob("vacancies/*/*/*/*.parquet")
    )
    assert (
        len(sizes) > 20
        and target_bytes / 2 < sizes[len(sizes) // 2] <= sizes[-1] < 2 * target_bytes
    )


def test_compaction_aborts_if_rows_change(spark, tmp_path, monkeypatch):
    store = make_store(spark, tmp_path, cities=[(1, "Rīga"), (2, None)])
    monkeypatch.setattr(upkeep, "_in_files", lambda df, *_: (df.fillna(""), 10))
    with pytest.raises(IntegrityError):
        upkeep.compact_tables(store, CITIES)
    assert store.current().number == 1


def test_change_feed_reports_change_kind_and_changed_fields(spark, tmp_path):
    def make_version(name, ads, employers):
        return make_store(
            spark, tmp_path / name, vacancies=ads, employers=employers
        ).current()

    nan = float("nan")
    old_ads = [
        vacancy(1, salary_max=nan, employer=1),
        vacancy(2, "ab"),
        vacancy(3),
        vacancy(4),
    ]
    new_ads = [
        vacancy(1, salary_max=nan, employer=8, last_checked=NOW + DAY),
        vacancy(2, "ba", title=None),
        vacancy(9, vacancy_web_id="3"),
        vacancy(5, employer=8),
    ]
    old = make_version("old", old_ads, [(1, "Acme")])
    new = make_version("new", new_ads, [(8, "Acme")])
    for _ in range(2):
        changes_df = publish_changes(old, new, str(tmp_path / "feed"))
    columns = [
        "change_kind",
        "old_id",
        "new_id",
        "changed_fields",
        "title",
        "employer_name",
    ]
    assert collect_sorted(changes_df.select(*columns)) == [
        ("deleted", 4, None, None, None, None),
        ("inserted", None, 5, None, "Stored title", "Acme"),
        ("replaced", 3, 9, "", "Stored title", None),
        ("updated", 2, 2, "title|summarized_description", None, None),
    ]
    assert spark.read.parquet(str(tmp_path / "feed" / "*")).count() == 4
    assert vacancy_changes(new, new).isEmpty()
