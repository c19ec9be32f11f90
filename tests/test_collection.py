"""Tests for scheduling, work claims and the collection cycle, using small stores."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from tests.builders import (
    DAY,
    FLAT_BOARD,
    HOUR,
    NESTED_BOARD,
    NOW,
    SECOND,
    by,
    collect_sorted,
    fetch,
    make_df,
    make_nested_body,
    page,
    queued,
    source,
    make_store,
    make_taxonomy,
    vacancy,
    write_input_tables,
)
from vacancylake.jobs import claims, loading, upkeep
from vacancylake.jobs.arrivals import bootstrap_store
from vacancylake.jobs.boards import UNREADABLE_PAGES, register_sources
from vacancylake.jobs.cycle import run_cycle
from vacancylake.jobs.integrity import check_integrity
from vacancylake.operators import freshness
from vacancylake.plans.collection.queries import SERVED_BOARD, single_board_worker
from vacancylake.policy import NEVER_CHECKED
from vacancylake.schemas import (
    CORE_TABLES,
    EMPLOYERS,
    QUARANTINE,
    QUEUE,
    SOURCES,
    VACANCIES,
)
from vacancylake.sources.tables import Landing

STALE_TIMESTAMP = NOW - 5 * DAY

INITIAL_TABLES = {
    "vacancies": [
        vacancy(1, last_checked=STALE_TIMESTAMP, salary_max=5.0),
        vacancy(2, last_checked=STALE_TIMESTAMP),
        vacancy(3, last_checked=STALE_TIMESTAMP),
        vacancy(4),
    ],
    "unscanned_vacancies": [queued(1, "4"), queued(2, "claimed", last_checked=NOW)],
    "listing_payloads": [
        page(1, [1, "new", "new", "unfetched", "withdrawn"]),
        page(2, feed="flat", http_status=503),
    ],
    "detail_payloads": [
        fetch(1, "1", body=make_nested_body("1", position=None)),
        fetch(2, "2", body="{}"),
        fetch(3, "3", fetched_at=STALE_TIMESTAMP),
        fetch(4, "4", body=make_nested_body("4", employerName="Named by a stored ad")),
        fetch(5, "new"),
        fetch(6, "withdrawn", http_status=404),
        fetch(7, "withdrawn", fetched_at=NOW - DAY),
        fetch(8, "claimed"),
    ],
}


def get_due_ids(spark, table, rows, is_due):
    return sorted(by(make_df(spark, table, rows).where(is_due), "id"))


def test_scan_is_due(spark):
    rows = [
        source(1, "idle", status_updated=NOW - 3 * DAY),
        source(2, "idle", status_updated=NOW - 3 * DAY + SECOND),
        source(3, "crashed", scanning=True, status_updated=NOW - 2 * HOUR),
        source(4, "busy", scanning=True, status_updated=NOW - 2 * HOUR + SECOND),
        source(5, "unknown", scanning=None),
        source(6, "paused", rescan_seconds=None),
    ]
    assert get_due_ids(spark, SOURCES, rows, freshness.scan_is_due(NOW)) == [1, 3]


def test_refresh_is_due(spark):
    rows = [
        vacancy(1, last_checked=STALE_TIMESTAMP, expires=NOW - DAY),
        vacancy(2, last_checked=STALE_TIMESTAMP, expires=NOW - DAY - SECOND),
        vacancy(3, last_checked=STALE_TIMESTAMP, expires=None),
        vacancy(4, last_checked=STALE_TIMESTAMP + SECOND),
        vacancy(5, last_checked=None),
    ]
    assert get_due_ids(spark, VACANCIES, rows, freshness.refresh_is_due(NOW)) == [1, 3]


@pytest.mark.parametrize("reserve", [claims.claim_pending, claims.claim_stale])
def test_claims_are_exclusive_until_they_expire(spark, tmp_path, reserve):
    vacancies = [vacancy(n, last_checked=STALE_TIMESTAMP) for n in range(25)]
    queue = [queued(n, f"q{n}") for n in range(25)]
    store = make_store(spark, tmp_path, vacancies=vacancies, unscanned_vacancies=queue)
    claim_times = NOW, NOW, NOW + 2 * HOUR - SECOND, NOW + 2 * HOUR
    claimed_ids = [
        sorted(by(reserve(store, claim_time), "id")) for claim_time in claim_times
    ]
    assert claimed_ids == [list(range(20)), list(range(20, 25)), [], list(range(20))]


@pytest.fixture(scope="module")
def cycled(spark, tmp_path_factory):
    """Run one cycle over ``INITIAL_TABLES`` and return the store, landing zone and cycle report."""
    base_dir = tmp_path_factory.mktemp("cycle")
    store = make_store(spark, base_dir, **INITIAL_TABLES)
    landing = Landing.under(str(base_dir))
    return store, landing, run_cycle(store, landing, make_taxonomy(spark), NOW)


def test_cycle_determines_outcome_from_latest_payload(cycled):
    _, _, report = cycled
    assert dict(report.outcomes.select("vacancy_web_id", "outcome").collect()) == {
        "1": "refreshed",
        "2": "id_not_in_payload",
        "3": "no_payload",
        "4": "already_stored",
        "new": "inserted",
        "unfetched": "no_payload",
        "withdrawn": "fetch_failed",
    }


def test_cycle_writes_all_tables(cycled):
    store, _, _ = cycled
    vacancies = by(store.read(VACANCIES), "vacancy_web_id")
    assert (vacancies["1"].id, vacancies["1"].title, vacancies["1"].last_checked) == (
        1,
        None,
        NOW,
    )
    assert (vacancies["2"].title, vacancies["2"].last_checked) == (
        "Stored title",
        NOW - 118 * HOUR,
    )
    assert vacancies["4"].title == "Stored title"
    assert vacancies["new"].id > 4
    assert vacancies["new"].summarized_description.programming_languages == ["Python"]
    assert set(by(store.read(QUEUE), "vacancy_web_id")) == {"claimed"}
    assert set(by(store.read(EMPLOYERS), "title")) == {"Acme", "Named by a stored ad"}
    assert by(store.read(QUARANTINE), "web_id")["2"].body == "{}"
    assert set(by(store.read(UNREADABLE_PAGES), "website")) == {FLAT_BOARD}
    assert (
        collect_sorted(store.read(SOURCES).select("scanning", "status_updated"))
        == [(False, NOW)] * 2
    )
    check_integrity(store.current())


def test_cycle_is_idempotent(spark, cycled):
    store, landing, _ = cycled
    snapshot = store.current()
    run_cycle(store, landing, make_taxonomy(spark), NOW)
    for table in (*CORE_TABLES, QUARANTINE):
        assert collect_sorted(store.read(table)) == collect_sorted(snapshot.read(table))


def test_rerun_after_failure_matches_uninterrupted_cycle(
    spark, cycled, tmp_path, monkeypatch
):
    store = make_store(spark, tmp_path, **INITIAL_TABLES)
    landing = Landing.under(str(tmp_path))
    with pytest.raises(AnalysisException):
        run_cycle(
            store,
            replace(landing, details=str(tmp_path / "gone")),
            make_taxonomy(spark),
            NOW,
        )
    assert store.current().number == 1

    # With inline_limit=0, the rerun also exercises the tagging path for large taxonomies.
    run_cycle(store, landing, make_taxonomy(spark, inline_limit=0), NOW)
    for table in CORE_TABLES:
        assert collect_sorted(store.read(table)) == collect_sorted(
            cycled[0].read(table)
        )


def test_vacancy_without_payload_is_quarantined_once(spark, tmp_path):
    store = make_store(
        spark, tmp_path, vacancies=[vacancy(1, last_checked=STALE_TIMESTAMP)]
    )
    for now in (NOW, NOW + 2 * HOUR):
        landing = Landing.under(str(tmp_path))
        outcomes_df = loading.refresh_stale(store, landing, make_taxonomy(spark), now)
        assert collect_sorted(outcomes_df.select("outcome")) == [("no_payload",)]
    assert collect_sorted(store.read(QUARANTINE).select("web_id", "reason")) == [
        ("1", "no_payload")
    ]


@pytest.mark.parametrize("website", [FLAT_BOARD, "unknown.example"])
def test_website_filter_leaves_other_boards_unchanged(spark, tmp_path, website):
    vacancies = [
        vacancy(n, web_source=1 + n % 2, last_checked=STALE_TIMESTAMP) for n in range(4)
    ]
    queue = [queued(n, f"new{n}", web_source=1 + n % 2) for n in range(4)]
    store = make_store(spark, tmp_path, vacancies=vacancies, unscanned_vacancies=queue)
    snapshot = store.current()
    landing = Landing.under(str(tmp_path))
    taxonomy = make_taxonomy(spark)
    result_dfs = [
        claims.claim_pending(store, NOW, 1, website=website),
        claims.claim_stale(store, NOW, 1, website=website),
        loading.ingest_pending(store, landing, taxonomy, NOW, website=website),
        loading.refresh_stale(store, landing, taxonomy, NOW, website=website),
    ]
    ids = [list(by(df, "id")) for df in result_dfs]
    assert ids == ([[1], [1], [3], [3]] if website == FLAT_BOARD else [[]] * 4)
    for table in (VACANCIES, QUEUE):
        other_boards_filter = "web_source = 1" if website == FLAT_BOARD else "true"
        actual, expected = (
            collect_sorted(state.read(table).where(other_boards_filter))
            for state in (store, snapshot)
        )
        assert actual == expected


def test_worker_skips_rows_claimed_by_another_worker(spark, tmp_path):
    tables_dir = write_input_tables(
        tmp_path,
        sources=[source(1, SERVED_BOARD), source(2, FLAT_BOARD)],
        vacancies=[
            vacancy(n, web_source=1 + (n == 0), last_checked=STALE_TIMESTAMP)
            for n in range(23)
        ],
        unscanned_vacancies=[
            queued(n, f"q{n}", web_source=1 + (n == 0)) for n in range(23)
        ],
        listing_payloads=[
            page(1, ["new"], website=SERVED_BOARD),
            page(2, ["other"], feed="flat"),
        ],
        detail_payloads=[
            fetch(seq, web_id, website=SERVED_BOARD)
            for seq, web_id in enumerate(["20", "21", "q20", "q21", "new"])
        ],
    )
    rows = by(single_board_worker(spark, tables_dir), "vacancy_web_id")
    assert {
        web_id: (row.outcome, row.last_checked) for web_id, row in rows.items()
    } == {
        "0": ("untouched", STALE_TIMESTAMP),
        "q0": ("untouched", NEVER_CHECKED),
        **{str(n): ("reserved", STALE_TIMESTAMP + 2 * HOUR) for n in range(1, 21)},
        **{f"q{n}": ("reserved", NOW) for n in range(1, 21)},
        "21": ("refreshed", NOW),
        "22": ("deferred", STALE_TIMESTAMP + 2 * HOUR),
        "q21": ("inserted", NOW),
        "new": ("inserted", NOW),
    }
    assert [rows[web_id].title for web_id in ("20", "21", "q20")] == [
        "Stored title",
        "Python developer",
        None,
    ]


def test_register_sources_is_idempotent(spark, tmp_path):
    details = [fetch(1, website=NESTED_BOARD.upper(), http_status=None), fetch(2)]
    store = make_store(spark, tmp_path, detail_payloads=details)
    landing = Landing.under(str(tmp_path))
    assert set(by(register_sources(store, landing), "website")) == {
        NESTED_BOARD.upper()
    }
    assert register_sources(store, landing).isEmpty()


def test_bootstrap_rejects_existing_store(spark, cycled):
    store, landing, _ = cycled
    with pytest.raises(ValueError, match="already holds a store"):
        bootstrap_store(store, landing, make_taxonomy(spark))


def test_retagging_is_idempotent_and_determines_purged_rows(spark, tmp_path):
    vacancies = [
        vacancy(1, title="Java developer", summarized_description=None),
        vacancy(2, ["Outdated"], title="Accountant"),
    ]
    store = make_store(spark, tmp_path, vacancies=vacancies)
    upkeep.retag_vacancies(store, make_taxonomy(spark))
    first_run_rows = collect_sorted(store.read(VACANCIES))
    upkeep.retag_vacancies(store, make_taxonomy(spark))
    assert collect_sorted(store.read(VACANCIES)) == first_run_rows

    upkeep.purge_irrelevant(store)
    assert list(by(store.read(VACANCIES), "id")) == [1]
    assert store.current().last_id(VACANCIES) == 2
