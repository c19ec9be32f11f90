"""Tests that streams match batch results regardless of order, batching, duplicates and restarts."""

import os
import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    HOUR,
    NOW,
    SECOND,
    by,
    collect_sorted,
    fetch,
    make_df,
    page,
    make_store,
    make_taxonomy,
)
from tests.comparing import assert_matches_sql
from vacancylake.jobs.integrity import check_integrity
from vacancylake.plans import inputs
from vacancylake.plans.streams.queries import get_ad_statuses
from vacancylake.schemas import (
    DETAIL_PAYLOADS,
    LISTING_PAYLOADS,
    QUARANTINE,
    QUEUE,
    SAVED_SEARCHES,
    STORE_CALLS,
    VACANCIES,
)
from vacancylake.sources.store import Store
from vacancylake.sources.tables import Landing, read_table, table_path
from vacancylake.streaming import ingest, market, monitoring
from vacancylake.streaming.runner import Pace

# Stream name -> (function that starts the stream, function that reads its result from the store).
STREAMS = {
    "stream_ingest": (
        ingest.stream_ingest,
        lambda store: get_ad_statuses(store.version(1), store),
    ),
    "stream_apply_updates": (ingest.stream_apply_updates, inputs.named_vacancies),
    "stream_discover": (
        ingest.stream_discover,
        lambda store: store.read(ingest.DISCOVERED_ADS),
    ),
    "stream_normalize": (ingest.stream_normalize, ingest.normalized_fetches),
    "stream_fetch_health": (monitoring.stream_fetch_health, monitoring.fetch_health),
    "stream_fetch_lag": (monitoring.stream_fetch_lag, monitoring.fetch_lag),
    "stream_retry_sessions": (
        monitoring.stream_retry_sessions,
        monitoring.retry_sessions,
    ),
    "stream_search_alerts": (market.stream_search_alerts, market.search_alerts),
    "stream_skill_trends": (
        market.stream_skill_trends,
        lambda store: store.read(market.SKILL_TRENDS),
    ),
}


class CrashAfterPublishStore(Store):
    """A store that simulates a crash after a micro-batch is published but before Spark commits it."""

    def _publish(self, version):
        super()._publish(version)
        raise InterruptedError("stopped by the test")


def write_shuffled_files(table, sample_dir, folder):
    """Shuffle a table's rows into three files. For log tables, duplicate some rows in every file."""
    arrow_table = pq.read_table(table_path(sample_dir, table))
    shuffled_indices = random.Random(1).sample(
        range(len(arrow_table)), len(arrow_table)
    )
    duplicate_indices = shuffled_indices[:60] if "seq" in table.fields else []
    output_dir = Path(table_path(folder, table))
    output_dir.mkdir()
    for part in range(3):
        pq.write_table(
            arrow_table.take(shuffled_indices[part::3] + duplicate_indices),
            output_dir / f"{part}.parquet",
        )


def run_with_a_stop(spark, name, sample_dir, landed, folder):
    """Run a stream one file per batch, crash and restart it after the first, and check its result."""
    trigger = Pace(files_per_batch=1)
    calls_path = table_path(landed, STORE_CALLS)
    landing = replace(
        Landing.under(landed), attachments=Landing.under(sample_dir).attachments
    )
    store = Store.adopt(spark, folder, sample_dir)
    initial_version = store.current()
    start_stream, read_result = STREAMS[name]
    stream_args = {
        "stream_ingest": [landing, inputs.taxonomy(spark, sample_dir)],
        "stream_apply_updates": [calls_path],
        "stream_search_alerts": [
            calls_path,
            read_table(spark, sample_dir, SAVED_SEARCHES),
        ],
        "stream_skill_trends": [table_path(landed, VACANCIES)],
    }.get(name, [landing])

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        start_stream(
            CrashAfterPublishStore(spark, folder), *stream_args, trigger
        ).awaitTermination()
    start_stream(store, *stream_args, trigger).awaitTermination()

    assert store.current().number == initial_version.number + 3
    assert_matches_sql(read_result(store), name, sample_dir)
    return store


@pytest.fixture(scope="module")
def runs(request, spark, sample_dir, tmp_path_factory):
    """Yield a future per selected stream. They run concurrently as each leaves most cores idle."""
    landing_dir = str(tmp_path_factory.mktemp("landed"))
    for table in (LISTING_PAYLOADS, DETAIL_PAYLOADS, STORE_CALLS, VACANCIES):
        write_shuffled_files(table, sample_dir, landing_dir)
    selected_tests = [
        item for item in request.session.items if "runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                run_with_a_stop,
                spark,
                name,
                sample_dir,
                landing_dir,
                os.path.join(landing_dir, name),
            )
            for name in (item.callspec.params["name"] for item in selected_tests)
        }


@pytest.mark.parametrize("name", STREAMS)
def test_restarted_stream_matches_batch_result(runs, name):
    store = runs[name].result()
    if store.current().has(QUARANTINE):
        assert by(store.read(QUARANTINE), "seq")
    if name in ("stream_ingest", "stream_apply_updates", "stream_discover"):
        check_integrity(store.current())


def test_ingest_buffers_payload_until_listed_and_preserves_ad_id(spark, tmp_path):
    store = make_store(spark, tmp_path)
    attachments = Landing.under(str(tmp_path)).attachments
    landing = Landing(
        str(tmp_path / "listings"), str(tmp_path / "details"), attachments
    )

    def ingest_batch(pages, fetches):
        make_df(spark, LISTING_PAYLOADS, pages).write.mode("append").parquet(
            landing.listings
        )
        make_df(spark, DETAIL_PAYLOADS, fetches).write.mode("append").parquet(
            landing.details
        )
        ingest.stream_ingest(store, landing, make_taxonomy(spark)).awaitTermination()
        return by(store.read(VACANCIES), "vacancy_web_id"), by(
            store.read(QUEUE), "vacancy_web_id"
        )

    ads, queue = ingest_batch(
        [page(1, ["listed", "both"])], [fetch(1, "early"), fetch(5, "both")]
    )
    assert (set(ads), set(queue)) == ({"both"}, {"listed"})

    updated_ads, queue = ingest_batch(
        [page(2, ["early"])], [fetch(2, "listed"), fetch(6, "both")]
    )
    assert (set(updated_ads), set(queue)) == ({"both", "early", "listed"}, set())
    assert (updated_ads["both"].id, updated_ads["both"].content_seq) == (
        ads["both"].id,
        6,
    )


def test_late_fetch_merges_two_sessions(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    landing = Landing.under(str(tmp_path))

    def process_batch(*fetches):
        make_df(spark, DETAIL_PAYLOADS, fetches).write.mode("append").parquet(
            landing.details
        )
        monitoring.stream_retry_sessions(store, landing).awaitTermination()
        return collect_sorted(
            monitoring.retry_sessions(store).drop("website", "web_id")
        )

    first = fetch(1, fetched_at=NOW)
    last = fetch(2, fetched_at=NOW + 6 * HOUR, http_status=None)
    assert (
        process_batch(first, last, fetch(3, fetched_at=NOW + 9 * HOUR + SECOND)) == []
    )
    assert process_batch(fetch(4, fetched_at=NOW + 3 * HOUR), first) == [
        (NOW, NOW + 6 * HOUR, 3, 1, None)
    ]


def test_stream_is_exactly_once_after_checkpoint_loss(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    landing = Landing.under(str(tmp_path))
    make_df(spark, DETAIL_PAYLOADS, [fetch(1)]).write.parquet(landing.details)
    monitoring.stream_fetch_health(store, landing).awaitTermination()

    shutil.copytree(tmp_path / "store" / "versions", tmp_path / "restored" / "versions")
    restored_store = Store(spark, str(tmp_path / "restored"))
    make_df(spark, DETAIL_PAYLOADS, [fetch(2)]).write.mode("append").parquet(
        landing.details
    )
    monitoring.stream_fetch_health(restored_store, landing).awaitTermination()
    assert collect_sorted(
        monitoring.fetch_health(restored_store).select("fetches")
    ) == [(2,)]
