"""Test batch serving of synthetic calls against a sequential Python reference implementation."""

import random

import pytest

from tests.builders import (
    FLAT_BOARD,
    HOUR,
    NESTED_BOARD,
    NOW,
    by,
    call,
    collect_sorted,
    make_df,
    queued,
    make_store,
    vacancy,
    write_input_tables,
)
from tests.comparing import assert_matches_sql
from vacancylake.jobs import serving
from vacancylake.jobs.serving import CALL_OUTCOMES, serve_calls
from vacancylake.plans.calls.queries import serve_store_calls
from vacancylake.schemas import CORE_TABLES, STORE_CALLS, VACANCIES

BOARD_IDS = {NESTED_BOARD: 1, FLAT_BOARD: 2}
CALL_KINDS = [
    "add",
    "update",
    "delete",
    "dequeue",
    "scan_start",
    "scan_end",
    "ping",
] + ["enqueue"] * 2


def replay_calls_sequentially(ads, queue, call_log):
    """Return each call's outcome and target, each stored ad's title, and the queued ad keys."""
    ad_keys_by_id, queue_keys_by_id = (
        {row["id"]: (row["web_source"], row["vacancy_web_id"]) for row in rows}
        for rows in (ads, queue)
    )
    titles = dict.fromkeys(ad_keys_by_id.values(), "Stored title")
    queued_keys = set(queue_keys_by_id.values())
    outcomes, removed = {}, set()
    for row in call_log:
        kind = row["call_kind"]
        board_id = BOARD_IDS.get(row["website"])
        target, should_apply = None, True
        if kind in ("update", "delete"):
            target = ad_keys_by_id.get(row["vacancy_id"])
            should_apply = ("delete", target) not in removed
        elif kind == "dequeue":
            target = queue_keys_by_id.get(row["queue_id"])
            should_apply = ("dequeue", target) not in removed
        elif board_id and kind.startswith("scan_"):
            target = (board_id, None)
        elif board_id and row["web_id"] and kind in ("add", "enqueue"):
            target = (board_id, row["web_id"])
            should_apply = target not in titles and (
                kind == "add" or target not in queued_keys
            )
        if target is None:
            outcomes[row["seq"]] = ("no_target", None, None)
            continue
        outcomes[row["seq"]] = ("applied" if should_apply else "ignored", *target)
        if should_apply and kind in ("add", "update"):
            titles[target] = row["title"]
        elif should_apply and kind == "enqueue":
            queued_keys.add(target)
        elif should_apply and kind in ("delete", "dequeue"):
            removed.add((kind, target))
            (titles.pop if kind == "delete" else queued_keys.remove)(target)
    return outcomes, titles, queued_keys


def test_batch_results_match_sequential_replay(spark, tmp_path):
    rng = random.Random(5)
    ads = [vacancy(n, web_source=1 + n % 2) for n in range(20)]
    queue = [queued(n, str(n + 10), web_source=1 + n % 2) for n in range(20)]

    def make_random_call(seq):
        target_id = rng.choice([None, 12, 12, *rng.choices(range(34), k=5)])
        return call(
            seq,
            rng.choice(CALL_KINDS),
            called_at=NOW + rng.randrange(5) * HOUR,
            website=rng.choice([*BOARD_IDS, *BOARD_IDS, "Nested.example"]),
            web_id=None if target_id is None else str(target_id),
            vacancy_id=target_id,
            queue_id=target_id and target_id - 10,
            title=f"Call {seq}",
            employer_name=rng.choice([None, "", "Acme"]),
        )

    call_log = [make_random_call(seq) for seq in range(450)]
    input_dir = write_input_tables(
        tmp_path,
        vacancies=ads,
        unscanned_vacancies=queue,
        store_calls=call_log[::-1] + call_log[::7],
    )
    result_df = serve_store_calls(spark, input_dir)
    expected_outcomes, titles, queued_keys = replay_calls_sequentially(
        ads, queue, call_log
    )
    rows_by_seq = by(result_df, "seq")
    assert rows_by_seq.keys() == expected_outcomes.keys()
    for seq, row in rows_by_seq.items():
        target = (row.web_source, row.vacancy_web_id)
        assert (row.outcome, *target) == expected_outcomes[seq]
        assert (row.title, bool(row.is_queued)) == (
            titles.get(target),
            target in queued_keys,
        )
    assert_matches_sql(result_df, "serve_store_calls", input_dir)


def test_serving_a_batch_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    store = make_store(
        spark, tmp_path, vacancies=[vacancy(1)], unscanned_vacancies=[queued(1, "5")]
    )
    call_log = [
        call(1, "dequeue", queue_id=1),
        call(2, "enqueue", web_id="5"),
        call(3, "scan_start"),
    ]
    call_log += [call(4, "add", web_id="1"), call(5, "delete", vacancy_id=1)]
    batch_df = make_df(spark, STORE_CALLS, call_log)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(serving, "_write_queue", raise_interrupted)
        serve_calls(store, batch_df)
    assert store.current().number == 1

    assert (
        serve_calls(store, batch_df).count() == 5
        and serve_calls(store, batch_df).count() == 0
    )
    for table in (*CORE_TABLES, CALL_OUTCOMES):
        assert collect_sorted(store.read(table)) == collect_sorted(
            store.version(2).read(table)
        )
    assert store.read(VACANCIES).isEmpty()


def test_new_id_is_a_target_only_if_visible_in_the_worker_snapshot(spark, tmp_path):
    store = make_store(spark, tmp_path)
    serve_calls(store, make_df(spark, STORE_CALLS, [call(1, "add", web_id="1")]))
    new_id = store.read(VACANCIES).first().id
    for seq, snapshot, expected_outcome in (
        (2, store.version(1), "no_target"),
        (3, None, "applied"),
    ):
        delete_df = make_df(
            spark, STORE_CALLS, [call(seq, "delete", vacancy_id=new_id)]
        )
        assert (
            serve_calls(store, delete_df, snapshot).first().outcome == expected_outcome
        )
