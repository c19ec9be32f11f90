"""Test incremental loads of synthetic landing files: cost tracks new data, in any arrival order."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    DAY,
    FLAT_BOARD,
    HOUR,
    NESTED_BOARD,
    NOW,
    make_arrow_table,
    collect_sorted,
    fetch,
    make_nested_body,
    page,
    queued,
    source,
    make_store,
    make_taxonomy,
    vacancy,
)
from tests.measuring import measured
from vacancylake.jobs import boards, claims, loading
from vacancylake.jobs.backfill import backfill_image_texts
from vacancylake.jobs.boards import SCANNED_PAGES, UNREADABLE_PAGES, discover_listings
from vacancylake.jobs.landed import LATEST_FETCHES, update_landing_indexes
from vacancylake.policy import DEFAULT_POLICY
from vacancylake.schemas import (
    ATTACHMENT_TEXT,
    DETAIL_PAYLOADS,
    LISTING_PAYLOADS,
    QUEUE,
    VACANCIES,
)
from vacancylake.sources.tables import Landing

STALE_TIMESTAMP = NOW - 9 * DAY
ARCHIVED_ROW_COUNT = 20_000


@pytest.fixture
def landing(tmp_path):
    folders = [
        tmp_path / "landed +50%" / name
        for name in ("listings", "details", "attachments")
    ]
    for folder in folders:
        folder.mkdir(parents=True)
    return Landing(*map(str, folders))


def write_landing_files(landing, name, *, pages=None, fetches=None, readings=None):
    for folder, table, rows in (
        (landing.listings, LISTING_PAYLOADS, pages),
        (landing.details, DETAIL_PAYLOADS, fetches),
        (landing.attachments, ATTACHMENT_TEXT, readings),
    ):
        if rows is not None:
            pq.write_table(
                make_arrow_table(table.ddl, rows), Path(folder, f"{name}.parquet")
            )


def archive():
    """Return historical fetches for 10,000 ads, with a third of the rows skewed to one ad."""
    return [
        fetch(seq, str(seq // 2 if seq % 3 else 0), fetched_at=STALE_TIMESTAMP - DAY)
        for seq in range(ARCHIVED_ROW_COUNT)
    ]


def make_fetch_with_title(seq, web_id, title, fetched_at):
    return fetch(
        seq,
        web_id,
        body=make_nested_body(web_id, position=title),
        fetched_at=fetched_at,
    )


def collect_titles(store):
    return collect_sorted(store.read(VACANCIES)["vacancy_web_id", "title"])


def test_ingest_shuffle_size_scales_with_batch_size(spark, tmp_path, landing):
    write_landing_files(landing, "old", fetches=archive())

    def measure_ingest(batch_size):
        queue = [queued(n, str(n)) for n in range(5_000)]
        store = make_store(spark, tmp_path / str(batch_size), unscanned_vacancies=queue)
        with measured(spark) as metrics:
            outcomes_df = loading.ingest_pending(
                store, landing, make_taxonomy(spark), NOW, batch_size
            )
        assert collect_sorted(outcomes_df.groupBy("outcome").count()) == [
            ("inserted", batch_size)
        ]
        return metrics

    small_batch = measure_ingest(20)
    large_batch = measure_ingest(5_000)
    assert (
        small_batch.rows_shuffled < 20 * 15
        and small_batch.actions == large_batch.actions
    )


def test_second_refresh_reads_only_new_files(spark, tmp_path, landing):
    store = make_store(
        spark,
        tmp_path,
        vacancies=[vacancy(n, last_checked=STALE_TIMESTAMP) for n in (1, 2, 3)],
    )
    write_landing_files(
        landing,
        "old",
        fetches=[*archive(), make_fetch_with_title(90_000, "1", "First", NOW - DAY)],
    )
    loading.refresh_stale(store, landing, make_taxonomy(spark), NOW)

    # Out-of-order arrival: these sequence numbers are lower than one already processed.
    late_fetches = [
        make_fetch_with_title(50_001, "2", "Newer", NOW),
        make_fetch_with_title(50_002, "2", "Older", NOW - HOUR),
    ]
    write_landing_files(landing, "new", fetches=late_fetches)
    old_file = Path(landing.details, "old.parquet")
    corrupt_file_preserving_metadata(old_file)
    outcomes_df = loading.refresh_stale(
        store, landing, make_taxonomy(spark), NOW + 2 * HOUR
    )
    assert collect_sorted(outcomes_df["id", "outcome"]) == [
        (2, "refreshed"),
        (3, "no_payload"),
    ]
    assert collect_titles(store) == [
        ("1", "First"),
        ("2", "Newer"),
        ("3", "Stored title"),
    ]
    index_df = store.read(LATEST_FETCHES.table)
    assert index_df.count() == ARCHIVED_ROW_COUNT // 2
    assert collect_sorted(
        index_df.where("newest.seq > 50000").select("newest.seq")
    ) == [(50_001,), (90_000,)]


def test_refresh_scans_new_files_for_latest_fetches_once(spark, tmp_path, landing):
    store = make_store(
        spark,
        tmp_path,
        vacancies=[vacancy(n, last_checked=STALE_TIMESTAMP) for n in (1, 2)],
    )
    unrelated_fetches = [
        fetch(seq, f"other-{seq % 10}", body="{}") for seq in range(ARCHIVED_ROW_COUNT)
    ]
    write_landing_files(
        landing,
        "all",
        fetches=[*unrelated_fetches, make_fetch_with_title(90_000, "1", "Fresh", NOW)],
    )
    with measured(spark) as metrics:
        loading.refresh_stale(store, landing, make_taxonomy(spark), NOW)
    assert collect_titles(store) == [("1", "Fresh"), ("2", "Stored title")]
    # Expect two scans: one to build the index and one to read the payload bodies.
    assert metrics.rows_read < 2.1 * ARCHIVED_ROW_COUNT


@pytest.mark.parametrize("digest", [False, True])
def test_edge_case_fetches_load_identically_with_and_without_index(
    spark, tmp_path, landing, digest
):
    queue = [queued(n, web_id) for n, web_id in enumerate(["1", "2", "3", "", None], 1)]
    store = make_store(
        spark, tmp_path, vacancies=[vacancy(1)], unscanned_vacancies=queue
    )
    successful_fetches = [
        make_fetch_with_title(n, web_id, "Fresh", NOW)
        for n, web_id in enumerate(["1", "2", None], 1)
    ]
    write_landing_files(
        landing,
        "first",
        fetches=[*successful_fetches, *successful_fetches, fetch(4, "3", body=None)],
    )
    write_landing_files(landing, "again", fetches=successful_fetches)
    write_landing_files(landing, "empty", fetches=[])
    claimed_df = claims.claim_pending(store, NOW)
    taxonomy = make_taxonomy(spark)
    with store.change() as txn:
        outcomes_df = loading.load(
            txn, landing, taxonomy, NOW, queued=claimed_df, digest=digest
        )
    expected = [
        "already_stored",
        "inserted",
        "fetch_failed",
        "no_payload",
        "no_payload",
    ]
    assert collect_sorted(outcomes_df["id", "outcome"]) == list(enumerate(expected, 1))


def corrupt_file_preserving_metadata(path: Path) -> None:
    """Zero out a file so that any read fails, preserving its size and modification time."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_ingest_skips_indexed_files_without_latest_claimed_fetches(
    spark, tmp_path, landing
):
    store = make_store(
        spark, tmp_path, unscanned_vacancies=[queued(1, "a"), queued(2, "b")]
    )
    write_landing_files(
        landing,
        "others",
        fetches=[make_fetch_with_title(1, "a", "Old", STALE_TIMESTAMP), fetch(2, "z")],
    )
    write_landing_files(
        landing,
        "wanted",
        fetches=[
            make_fetch_with_title(3, "a", "Digested", NOW),
            make_fetch_with_title(4, "b", "Old", STALE_TIMESTAMP),
        ],
    )
    update_landing_indexes(store, landing)
    write_landing_files(
        landing,
        "new",
        fetches=[
            make_fetch_with_title(5, "b", "New", NOW),
            make_fetch_with_title(3, "a", "Digested", NOW),
        ],
    )
    corrupt_file_preserving_metadata(Path(landing.details, "others.parquet"))
    loading.ingest_pending(store, landing, make_taxonomy(spark), NOW)
    assert collect_titles(store) == [("a", "Digested"), ("b", "New")]


def test_index_is_rebuilt_when_landing_file_is_overwritten(spark, tmp_path, landing):
    store = make_store(spark, tmp_path)
    write_landing_files(
        landing, "only", fetches=[fetch(1, "a"), fetch(2, "a"), fetch(3, "b")]
    )
    update_landing_indexes(store, landing)
    write_landing_files(landing, "only", fetches=[fetch(1, "a")])
    update_landing_indexes(store, landing)
    assert collect_sorted(store.read(LATEST_FETCHES.table)["web_id", "newest.seq"]) == [
        ("a", 1)
    ]


def test_refresh_does_not_reinsert_ad_deleted_after_claim(spark, tmp_path, landing):
    store = make_store(
        spark,
        tmp_path,
        vacancies=[vacancy(n, last_checked=STALE_TIMESTAMP) for n in (1, 2)],
    )
    claimed_df = claims.claim_stale(store, NOW)
    write_landing_files(
        landing,
        "new",
        fetches=[make_fetch_with_title(n, str(n), "Fresh", NOW) for n in (1, 2)],
    )
    with store.change() as txn:
        txn.delete(VACANCIES, claimed_df.where("id = 1").select("id"))
    loading.refresh_claimed(store, claimed_df, landing, make_taxonomy(spark), NOW)
    assert collect_sorted(store.read(VACANCIES)["id", "title", "last_checked"]) == [
        (2, "Fresh", NOW)
    ]


def test_page_is_processed_exactly_once_when_board_is_due(
    spark, tmp_path, landing, monkeypatch
):
    sources = [source(1, NESTED_BOARD), source(2, FLAT_BOARD, status_updated=NOW - DAY)]
    store = make_store(spark, tmp_path, sources=sources)
    write_landing_files(
        landing, "nested", pages=[page(5, [1, 2]), page(6, body="<html>")]
    )
    write_landing_files(landing, "mixed", pages=[page(7, [3]), page(8, [4], "flat")])

    def run_discovery(now):
        return collect_sorted(
            discover_listings(store, landing, now)["web_source", "vacancy_web_id"]
        )

    assert run_discovery(NOW) == [(1, "1"), (1, "2"), (1, "3")]
    loading.dequeue(store, store.read(QUEUE))
    corrupt_file_preserving_metadata(Path(landing.listings, "nested.parquet"))
    write_landing_files(
        landing,
        "late",
        pages=[page(1, [2, 9]), page(5, [1, 2]), page(6, body="<html>")],
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(boards, "enqueue", raise_interrupted)
        run_discovery(NOW + 3 * DAY)
    assert run_discovery(NOW + 3 * DAY) == [(1, "2"), (1, "9"), (2, "4")]
    for name in ("mixed", "late"):
        corrupt_file_preserving_metadata(Path(landing.listings, f"{name}.parquet"))
    assert run_discovery(NOW + 6 * DAY) == []
    assert collect_sorted(store.read(SCANNED_PAGES).select("seq")) == [
        (1,),
        (5,),
        (6,),
        (7,),
        (8,),
    ]
    assert collect_sorted(store.read(UNREADABLE_PAGES).select("seq")) == [(6,)]


def test_backfill_of_late_image_text_is_idempotent(spark, tmp_path, landing):
    def make_image_fetch(seq, web_id, file_id, fetched_at=STALE_TIMESTAMP):
        details = {
            "standardDetails": [{"content": "<p>See"}],
            "fileDetails": {"fileId": file_id},
        }
        return fetch(
            seq,
            web_id,
            body=make_nested_body(web_id, details=details),
            fetched_at=fetched_at,
        )

    escaped_fetch = make_image_fetch(1, "1", "read")
    escaped_fetch["body"] = escaped_fetch["body"].replace(
        "fileId", rf"file\u{ord('I'):04x}d"
    )
    fetches = [
        escaped_fetch,
        escaped_fetch,
        fetch(2, "1", http_status=500, fetched_at=STALE_TIMESTAMP),
    ]
    fetches += [
        make_image_fetch(3, "2", "unread"),
        make_image_fetch(4, "3", "read"),
        fetch(5, "3"),
    ]
    fetches += [
        make_image_fetch(6, "4", "read", NOW + HOUR),
        make_image_fetch(7, "5", "read"),
    ]
    image_texts = [
        (1, "read", "Jav a"),
        (2, "read", "Java"),
        (3, "unread", "x"),
        (4, "unread", None),
    ]
    write_landing_files(landing, "all", fetches=fetches, readings=image_texts)
    ads = [
        vacancy(1, last_checked=STALE_TIMESTAMP),
        *map(vacancy, (2, 3, 4)),
        vacancy(5, last_checked=None),
    ]
    store = make_store(spark, tmp_path, vacancies=ads)
    claims.claim_stale(store, NOW)

    unaffected_rows = collect_sorted(store.read(VACANCIES).where("id > 1"))
    files_per_run = []
    for _ in range(2):
        outcomes_df = backfill_image_texts(store, landing, make_taxonomy(spark))
        assert collect_sorted(outcomes_df["id", "outcome"]) == [
            (1, "filled"),
            (2, "waiting"),
        ]
        backfilled = store.read(VACANCIES).where("id = 1").first()
        assert (backfilled.title, backfilled.description) == (
            "Stored title",
            "See  Java",
        )
        assert backfilled.summarized_description.programming_languages == [
            "Python",
            "Java",
        ]
        assert backfilled.last_checked == DEFAULT_POLICY.retry_stamp(NOW)
        assert collect_sorted(store.read(VACANCIES).where("id > 1")) == unaffected_rows
        files_per_run.append(store.read(VACANCIES).inputFiles())
    assert files_per_run[0] == files_per_run[1]
