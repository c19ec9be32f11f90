"""Tests for publishing store versions and snapshots, and for scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.builders import (
    DAY,
    NOW,
    by,
    collect_sorted,
    fetch,
    make_df,
    page,
    queued,
    make_store,
    make_taxonomy,
    vacancy,
    write_input_tables,
)
from vacancylake.jobs.arrivals import apply_arrivals, union_arrivals
from vacancylake.jobs.integrity import IntegrityError, check_integrity, count_violations
from vacancylake.jobs.upkeep import compact_tables
from vacancylake.runtime import new_scratch_path
from vacancylake.schemas import (
    ATTACHMENT_TEXT,
    CITIES,
    DETAIL_PAYLOADS,
    EMPLOYERS,
    LISTING_PAYLOADS,
    QUEUE,
    VACANCIES,
)
from vacancylake.sources.editions import get_current_snapshot_path, publish_snapshot
from vacancylake.sources.files import OwnedFolder, IterationCheckpointer
from vacancylake.sources.store import Store


def test_multi_table_commit_is_atomic(spark, tmp_path):
    store = Store(spark, str(tmp_path))

    def append_to_both_tables(txn):
        txn.append(EMPLOYERS, make_df(spark, EMPLOYERS, [(1, "Acme")]))
        txn.append(CITIES, make_df(spark, CITIES, [(1, "Rīga")]))

    with pytest.raises(InterruptedError), store.change() as txn:
        append_to_both_tables(txn)
        raise InterruptedError
    initial_version = store.current()
    assert initial_version.read(EMPLOYERS).isEmpty()

    with store.change() as txn:
        append_to_both_tables(txn)
    assert collect_sorted(store.read(EMPLOYERS).union(store.read(CITIES))) == [
        (1, "Acme"),
        (1, "Rīga"),
    ]
    assert initial_version.read(CITIES).isEmpty()


def test_second_concurrent_commit_fails(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileExistsError), store.change(), store.change():
        pass
    assert store.current().number == 1


def test_current_returns_latest_version(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for version_number in range(1, 20):
        with store.change():
            pass
        assert store.current().number == version_number


def test_delete_rewrites_only_affected_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a store+50%"))
    large_id = 2**24
    ads = [
        vacancy(n, web_source=1 + n % 2)
        for n in (1, 2, 3, large_id, large_id + 1, large_id + 3)
    ]
    with store.change() as txn:
        txn.append(VACANCIES, make_df(spark, VACANCIES, ads))

    def delete_and_get_retained_partitions(schema, keys):
        old_files = set(store.read(VACANCIES).inputFiles())
        with store.change() as txn:
            txn.delete(VACANCIES, make_df(spark, schema, keys))
        return {
            file.split("/")[-3]
            for file in old_files & set(store.read(VACANCIES).inputFiles())
        }

    assert delete_and_get_retained_partitions(
        "id bigint, web_source bigint", [(3, 2)]
    ) == {"web_source=1"}
    assert delete_and_get_retained_partitions(
        "id bigint", [(large_id + 3,), (large_id + 3,)]
    ) == {"web_source=1"}
    assert sorted(by(store.read(VACANCIES), "id")) == [1, 2, large_id, large_id + 1]
    assert store.current().last_id(VACANCIES) == large_id + 3


def test_delete_ignores_unknown_and_null_keys(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.change() as txn:
        txn.append(
            CITIES, spark.range(0, 100, 1, 10).selectExpr("id", "id AS city_name")
        )
        txn.delete(CITIES, make_df(spark, "id bigint", [(99,), (99,), (500,), (None,)]))
    assert sorted(by(store.read(CITIES), "id")) == list(range(99))
    assert store.current().last_id(CITIES) == 99


def test_small_batch_skips_data_pages_of_unrelated_partitions(spark, tmp_path):
    old_ads = [vacancy(n * 2**24, vacancy_web_id=f"{n}00") for n in range(1, 9)]
    input_dir = write_input_tables(
        tmp_path, vacancies=[*old_ads, vacancy(9 * 2**24, vacancy_web_id="900")]
    )
    store = Store.adopt(spark, str(tmp_path / "store"), input_dir, range_bytes=1_500)
    compact_tables(store, VACANCIES)
    with store.change() as txn:
        txn.last_id(VACANCIES)
    # Deliberately corrupt the older range partitions, leaving only their Parquet footers readable.
    files = (tmp_path / "store" / "vacancies").glob("*/*/*/*.parquet")
    for file in (file for file in files if file.parent.name != f"range={9 * 2**24}"):
        content = file.read_bytes()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        file.write_bytes(
            content[:4] + bytes(footer_offset - 4) + content[footer_offset:]
        )
        file.with_name(f".{file.name}.crc").write_bytes(b"")

    fetches = [fetch(n, str(n), fetched_at=NOW + DAY) for n in (900, 901)]
    listings_df = make_df(spark, LISTING_PAYLOADS, [page(1, [901])])
    batch_df = union_arrivals(listings_df, make_df(spark, DETAIL_PAYLOADS, fetches))
    with store.change() as txn:
        apply_arrivals(
            txn,
            batch_df,
            lambda _: make_df(spark, ATTACHMENT_TEXT, []),
            make_taxonomy(spark),
        )
    recent_df = store.read(VACANCIES).where("vacancy_web_id >= '900'")[
        "vacancy_web_id", "title"
    ]
    assert collect_sorted(recent_df) == [
        ("900", "Python developer"),
        ("901", "Python developer"),
    ]


def test_compaction_preserves_rows_and_stops_referencing_external_files(
    spark, tmp_path
):
    tables = {
        "vacancies": [vacancy(1), vacancy(2)],
        "unscanned_vacancies": [queued(1, "9")],
    }
    store = make_store(spark, tmp_path, **tables)
    initial_version = store.current()
    compact_tables(store, VACANCIES, QUEUE)
    for table in (VACANCIES, QUEUE):
        assert collect_sorted(store.read(table)) == collect_sorted(
            initial_version.read(table)
        )
        assert all(
            f"{tmp_path}/store/" in file for file in store.read(table).inputFiles()
        )


def test_detects_foreign_and_unique_key_violations(spark, tmp_path):
    ads = [
        vacancy(1, employer=5),
        vacancy(2, employer=5),
        vacancy(3, vacancy_web_id="1"),
    ]
    version = make_store(spark, tmp_path, vacancies=ads).current()
    assert count_violations(version) == {
        "employers.id missing": 1,
        "vacancies(web_source, vacancy_web_id) repeated": 1,
    }
    check_integrity(version, inherited_from=version)
    with pytest.raises(IntegrityError):
        check_integrity(version)


def test_detects_null_keys(spark, tmp_path):
    ads = [vacancy(1, web_source=None), vacancy(2, web_source=None), vacancy(None)]
    version = make_store(
        spark, tmp_path, vacancies=ads, cities=[(1, None), (2, "")]
    ).current()
    assert count_violations(version) == {
        "cities(city_name) nulls": 1,
        "vacancies.id nulls": 1,
        "vacancies(web_source, vacancy_web_id) nulls": 2,
    }


def test_readers_skip_incomplete_snapshot(spark, tmp_path):
    base_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        get_current_snapshot_path(spark, base_dir)

    def publish(write_fn):
        return publish_snapshot(spark, base_dir, write_fn, spark.read.parquet)

    def write_then_fail(snapshot_path):
        spark.range(2).write.parquet(snapshot_path)
        raise InterruptedError

    publish(spark.range(1).write.parquet)
    with pytest.raises(InterruptedError):
        publish(write_then_fail)
    assert get_current_snapshot_path(spark, base_dir).endswith("1")
    assert publish(spark.range(3).write.parquet).count() == 3
    assert get_current_snapshot_path(spark, base_dir).endswith("3")


def test_only_directories_created_by_current_run_can_be_deleted(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))
    checkpointer = IterationCheckpointer("loop")
    first_df = checkpointer.finish(spark.range(3))
    (file, *_), second_df = first_df.inputFiles(), checkpointer.finish(first_df)
    assert second_df.count() == 3 and not Path(urlparse(file).path).exists()


def test_cluster_requires_shared_checkpoint_dir():
    def make_stub_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    configured_session = make_stub_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
    assert new_scratch_path(configured_session, "pages").startswith(
        "hdfs:///scratch/pages-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_stub_session({}), "pages")
