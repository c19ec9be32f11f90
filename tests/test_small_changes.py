"""Test that small changes read and rewrite a bounded part of a synthetic store of any size."""

import shutil
from functools import partial
from hashlib import md5
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    DAY,
    NESTED_BOARD,
    NOW,
    by,
    call,
    collect_sorted,
    fetch,
    make_df,
    page,
    source,
    make_taxonomy,
)
from tests.measuring import measured
from vacancylake.functions.time import timestamp_literal
from vacancylake.jobs import calls, claims, loading
from vacancylake.jobs.arrivals import apply_arrivals, union_arrivals
from vacancylake.jobs.changes import vacancy_changes
from vacancylake.jobs.serving import serve_calls
from vacancylake.jobs.upkeep import compact_tables
from vacancylake.policy import DEFAULT_POLICY, NEVER_CHECKED
from vacancylake.runtime import run_concurrently
from vacancylake.schemas import (
    ATTACHMENT_TEXT,
    DETAIL_PAYLOADS,
    EMPLOYERS,
    LISTING_PAYLOADS,
    QUEUE,
    SOURCES,
    STORE_CALLS,
    STORE_KEY,
    VACANCIES,
    VACANCY_STAMPS,
)
from vacancylake.sources.store import Store
from vacancylake.sources.tables import read_files

RANGE_BYTES = 120_000
SMALL, LARGE = 3_000, 30_000
# Make the IDs sparse so that fixed-width ranges would not partition them well.
ID_GAP = 10**13
STALE_TIMESTAMP = NOW - 9 * DAY


def web_id(number: int) -> str:
    """Hash a number into a web ID, so that web IDs are not ordered."""
    return md5(str(number).encode()).hexdigest()


def build(spark, folder: Path, size: int) -> None:
    """Write ``size`` ads and ``size`` queue rows across two boards, with even rows on board 1."""
    row_index = F.col("number")
    base_df = spark.range(2 * size).select(F.col("id").alias("number"))
    base_df = base_df.withColumns(
        {
            "id": row_index * ID_GAP,
            "web_source": row_index % 2 + 1,
            "vacancy_web_id": F.md5(row_index.cast("string")),
            "title": F.md5(row_index.cast("string")),
            "employer": row_index % (size // 2),
            "description": F.sha2(row_index.cast("string"), 256),
            "last_checked": F.when(
                row_index < size, timestamp_literal(STALE_TIMESTAMP)
            ).otherwise(timestamp_literal(NEVER_CHECKED)),
        }
    )
    ads_df = base_df.where(row_index < size).drop("title")
    tables = {
        SOURCES: make_df(
            spark, SOURCES, [source(1, NESTED_BOARD), source(2, "other.example")]
        ),
        VACANCIES: ads_df.unionByName(
            read_files(spark, VACANCIES), allowMissingColumns=True
        ),
        QUEUE: base_df.where(row_index >= size),
        EMPLOYERS: base_df.where(row_index < size // 2).withColumn("id", row_index),
    }
    with Store(spark, str(folder), RANGE_BYTES).change() as draft:
        run_concurrently(
            spark, *(partial(draft.append, *pair) for pair in tables.items())
        )
        run_concurrently(spark, *(partial(draft.last_id, table) for table in tables))


@pytest.fixture(scope="module")
def originals(spark, tmp_path_factory):
    folders = {size: tmp_path_factory.mktemp("store") for size in (SMALL, LARGE)}
    run_concurrently(
        spark,
        *(partial(build, spark, folder, size) for size, folder in folders.items()),
    )
    return folders


@pytest.fixture
def store_with(spark, originals, tmp_path):
    """Return a factory that copies the prebuilt store with the given number of ads."""

    def copy_store(size):
        folder = shutil.copytree(
            originals[size],
            tmp_path / str(size),
            ignore=shutil.ignore_patterns("*.crc"),
        )
        (manifest_path,) = (folder / "versions").iterdir()
        manifest_path.write_text(
            manifest_path.read_text().replace(str(originals[size]), str(folder))
        )
        return Store(spark, str(folder), RANGE_BYTES)

    return copy_store


def get_rewritten_folders(store, table) -> list[str]:
    """Return the table's partition folders that are in version 1 but not in the current version."""

    def get_partition_paths(version):
        return {path for part in version.parts[table.name] for path in part.paths}

    removed_paths = get_partition_paths(store.version(1)) - get_partition_paths(
        store.current()
    )
    return sorted("/".join(path.split("/")[-2:]) for path in removed_paths)


def test_range_count_grows_while_range_size_stays_bounded(store_with):
    small_version, large_version = (
        store_with(size).current() for size in (SMALL, LARGE)
    )
    for table in (VACANCIES, QUEUE, VACANCIES.index, EMPLOYERS):
        assert len(large_version.ranges(table).folders) >= 5 * len(
            small_version.ranges(table).folders
        )
        for path in (
            path for part in large_version.parts[table.name] for path in part.paths
        ):
            files = Path(urlparse(path).path).iterdir()
            assert sum(file.stat().st_size for file in files) <= RANGE_BYTES
    assert large_version.read(VACANCIES).select("id").distinct().count() == LARGE


def test_lookup_finds_every_row_by_id_and_by_natural_key(store_with):
    version = store_with(LARGE).current()
    for table, key in (
        (VACANCIES, STORE_KEY),
        (QUEUE, STORE_KEY),
        (EMPLOYERS, ["title"]),
    ):
        df = version.read(table)
        assert version.rows_for(table, df, key).count() == df.count()
        sample_df = df.where(F.xxhash64("id") % 4000 == 0)
        assert (
            collect_sorted(version.rows_for(table, sample_df, key)[table.columns])
            == collect_sorted(sample_df)
            != []
        )
        assert collect_sorted(
            version.rows_for(table, sample_df, ["id"])
        ) == collect_sorted(sample_df)


def test_payload_batch_reads_scale_sublinearly_with_store_size(spark, store_with):
    def measure_bytes_read(size):
        store = store_with(size)
        web_ids = [web_id(10), web_id(size + 10), "unseen"]
        fetches = [
            fetch(seq, ad_web_id, fetched_at=NOW + DAY)
            for seq, ad_web_id in enumerate(web_ids)
        ]
        listings_df = make_df(spark, LISTING_PAYLOADS, [page(1, web_ids)])
        batch_df = union_arrivals(listings_df, make_df(spark, DETAIL_PAYLOADS, fetches))
        with measured(spark) as metrics, store.change() as draft:
            apply_arrivals(
                draft,
                batch_df,
                lambda _: make_df(spark, ATTACHMENT_TEXT, []),
                make_taxonomy(spark),
            )
        upserted_ads = by(
            store.read(VACANCIES).dropna(subset="title"), "vacancy_web_id"
        )
        assert (
            set(upserted_ads) == set(web_ids)
            and upserted_ads[web_ids[0]].id == 10 * ID_GAP
        )
        assert (store.read(VACANCIES).count(), store.read(QUEUE).count()) == (
            size + 2,
            size - 1,
        )
        return metrics.bytes_read

    assert measure_bytes_read(LARGE) < 2 * measure_bytes_read(SMALL)


def test_call_batch_io_scales_sublinearly_with_store_size(spark, store_with):
    def measure_io(size):
        batch = [
            call(1, "update", vacancy_id=10 * ID_GAP, employer_name=web_id(7)),
            call(2, "delete", vacancy_id=801 * ID_GAP),
            call(3, "add", web_id="unseen"),
            call(4, "add", web_id=web_id(20)),
            call(5, "enqueue", web_id=web_id(size + 2)),
            call(6, "dequeue", queue_id=(size + 2) * ID_GAP),
        ]
        store = store_with(size)
        with measured(spark) as metrics:
            outcomes_df = serve_calls(store, make_df(spark, STORE_CALLS, batch))
        assert sorted(by(outcomes_df.where("outcome = 'applied'"), "seq")) == [
            1,
            2,
            3,
            6,
        ]
        assert (
            store.read(VACANCIES).where(F.col("id") == 10 * ID_GAP).first().employer
            == 7
        )
        return metrics

    small_metrics = measure_io(SMALL)
    large_metrics = measure_io(LARGE)
    assert large_metrics.bytes_read < 2 * small_metrics.bytes_read
    assert large_metrics.bytes_written < 2 * small_metrics.bytes_written


def test_claiming_stale_ads_does_not_rewrite_vacancy_partitions(spark, store_with):
    store = store_with(SMALL)
    retry_timestamp = DEFAULT_POLICY.retry_stamp(NOW)
    with measured(spark) as metrics:
        first_ids, second_ids = (
            set(by(claims.claim_stale(store, NOW), "id")) for _ in range(2)
        )
    assert (
        get_rewritten_folders(store, VACANCIES) == []
        and metrics.rows_written == 2 * 40 + 40 + 80
    )
    claimed_df = store.read(VACANCIES).where(
        F.col("last_checked") == timestamp_literal(retry_timestamp)
    )
    assert (
        set(by(claimed_df, "id")) == first_ids | second_ids
        and len(first_ids | second_ids) == 80
    )
    titles_df = store.read(VACANCIES).select("id", "title")
    assert not any(VACANCY_STAMPS.name in file for file in titles_df.inputFiles())


def test_claim_timestamp_is_overridden_by_update_and_preserved_by_compaction(
    spark, store_with
):
    store = store_with(SMALL)
    claims.claim_stale(store, NOW, 1)
    backdated_update = call(1, "update", vacancy_id=0, called_at=NEVER_CHECKED)
    calls.update_vacancies(store, make_df(spark, STORE_CALLS, [backdated_update]))
    expected = [
        (0, NEVER_CHECKED),
        (ID_GAP, DEFAULT_POLICY.retry_stamp(NOW)),
        (2 * ID_GAP, STALE_TIMESTAMP),
    ]
    before_compaction = store.current()
    compact_tables(store, VACANCIES)
    for version in (before_compaction, store.current()):
        first_ads_df = version.read(VACANCIES).where(F.col("id") <= 2 * ID_GAP)
        assert collect_sorted(first_ads_df["id", "last_checked"]) == expected
    assert not store.current().has(VACANCY_STAMPS)


def test_single_update_rewrites_one_range_and_emits_one_change_feed_row(
    spark, store_with
):
    store = store_with(LARGE)
    update = call(1, "update", vacancy_id=5001 * ID_GAP, title="New")
    with measured(spark) as metrics:
        calls.update_vacancies(store, make_df(spark, STORE_CALLS, [update]))
    assert (
        len(get_rewritten_folders(store, VACANCIES)) == 1
        and metrics.bytes_written < RANGE_BYTES
    )
    changes_df = vacancy_changes(store.version(1), store.current())
    with measured(spark) as metrics:
        assert [(row.new_id, row.title) for row in changes_df.collect()] == [
            (5001 * ID_GAP, "New")
        ]
    assert metrics.rows_shuffled < 10


def test_delete_does_not_rewrite_partitions_of_other_boards(spark, store_with):
    store = store_with(SMALL)
    ids = [1001 * ID_GAP, 2000 * ID_GAP + 1, -5]
    deletes = [call(seq, "delete", vacancy_id=key) for seq, key in enumerate(ids)]
    calls.delete_vacancies(store, make_df(spark, STORE_CALLS, deletes))
    (folder,) = get_rewritten_folders(store, VACANCIES)
    assert (
        folder.startswith("web_source=2/")
        and store.read(VACANCIES).count() == SMALL - 1
    )


def test_claims_and_dequeues_rewrite_only_affected_queue_ranges(spark, store_with):
    store = store_with(LARGE)
    with measured(spark) as metrics:
        claimed_df = claims.claim_pending(store, NOW, website=NESTED_BOARD)
    assert get_rewritten_folders(store, QUEUE) == ["web_source=1/range=first"]
    assert metrics.rows_written < LARGE / 10
    assert (
        store.read(QUEUE).where(F.col("last_checked") == timestamp_literal(NOW)).count()
        == 20
    )

    last_id_df = make_df(spark, "id bigint", [((2 * LARGE - 1) * ID_GAP,)])
    loading.dequeue(store, claimed_df.select("id").union(last_id_df))
    assert (
        len(get_rewritten_folders(store, QUEUE)) == 2
        and store.read(QUEUE).count() == LARGE - 21
    )
