"""Tests for applying workers' store calls in bulk."""

import random

import pytest

from tests.builders import (
    NESTED_BOARD,
    NOW,
    SECOND,
    by,
    call,
    collect_sorted,
    make_df,
    queued,
    make_store,
    vacancy,
)
from vacancylake.jobs import calls
from vacancylake.jobs.integrity import check_integrity
from vacancylake.schemas import EMPLOYERS, QUEUE, STORE_CALLS, VACANCIES


def test_bulk_merge_matches_sequential_execution(spark, tmp_path):
    rng = random.Random(1)
    call_log = [
        call(
            seq,
            rng.choice(["add", "add", "update", "update", "delete"]),
            called_at=NOW + rng.randrange(20) * SECOND,
            website=rng.choice([NESTED_BOARD] * 5 + ["unknown.example"]),
            web_id=rng.choice([None, *map(str, range(60))]),
            vacancy_id=rng.choice([None, *range(60)]),
            title=rng.choice([None, f"call {seq}", f"call {seq}"]),
            employer_name=rng.choice([None, "", "Acme", "acme"]),
        )
        for seq in range(200)
    ]
    expected = {str(n): (n, "Stored title", NOW) for n in range(40)}
    for entry in sorted(call_log, key=lambda row: (row["called_at"], row["seq"])):
        values = (entry["title"], entry["called_at"])
        target_id = entry["vacancy_id"]
        if entry["call_kind"] == "add":
            if entry["web_id"] and entry["website"] == NESTED_BOARD:
                expected.setdefault(entry["web_id"], ("new", *values))
        elif str(target_id) in expected and expected[str(target_id)][0] == target_id:
            del expected[str(target_id)]
            if entry["call_kind"] == "update":
                expected[str(target_id)] = (target_id, *values)

    store = make_store(spark, tmp_path, vacancies=[vacancy(n) for n in range(40)])
    calls.merge_calls(store, make_df(spark, STORE_CALLS, call_log + call_log[:20]))
    assert expected == {
        web_id: (row.id if row.id < 40 else "new", row.title, row.last_checked)
        for web_id, row in by(store.read(VACANCIES), "vacancy_web_id").items()
    }
    check_integrity(store.current())


def test_adding_existing_vacancy_only_inserts_dimension_rows(spark, tmp_path):
    call_log = [
        call(1, "add", web_id="1", title="Ignored", employer_name="Acme"),
        call(2, "add", web_id=None, employer_name="Unaddressed"),
        call(3, "add", web_id="2", website="unknown.example"),
    ]
    store = make_store(spark, tmp_path, vacancies=[vacancy(1)])
    calls.insert_vacancies(store, make_df(spark, STORE_CALLS, call_log * 2))
    assert collect_sorted(store.read(VACANCIES).select("title")) == [("Stored title",)]
    assert list(by(store.read(EMPLOYERS), "title")) == ["Acme"]
    rejected_df = store.read(calls.REJECTED_CALLS).select("seq", "reason")
    assert collect_sorted(rejected_df) == [(2, "no_web_id"), (3, "unknown_website")]


@pytest.mark.parametrize(
    "job", [calls.insert_vacancies, calls.update_vacancies, calls.delete_vacancies]
)
def test_replaying_calls_is_idempotent(spark, tmp_path, job):
    call_log = [
        call(1, "add", web_id="new", employer_name="Acme"),
        call(2, "add", web_id=None),
        call(3, "update", vacancy_id=1, employer_name=""),
        call(4, "delete", vacancy_id=2),
    ]
    store = make_store(spark, tmp_path, vacancies=[vacancy(1), vacancy(2)])
    job(store, make_df(spark, STORE_CALLS, call_log))
    first_snapshot = store.current()
    job(store, make_df(spark, STORE_CALLS, call_log))
    for table in (VACANCIES, EMPLOYERS, calls.REJECTED_CALLS):
        assert collect_sorted(store.read(table)) == collect_sorted(
            first_snapshot.read(table)
        )


def test_dequeued_vacancy_is_requeued_with_new_id(spark, tmp_path):
    store = make_store(spark, tmp_path, unscanned_vacancies=[queued(10**9, "again")])
    call_log = [call(1, "enqueue", web_id="again"), call(2, "dequeue", queue_id=10**9)]
    calls.maintain_queue(store, make_df(spark, STORE_CALLS, call_log))
    assert by(store.read(QUEUE), "vacancy_web_id")["again"].id > 10**9
