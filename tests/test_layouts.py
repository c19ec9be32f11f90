"""Test that job output does not depend on the file layout or partitioning of adopted tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import NOW, collect_sorted
from vacancylake.jobs import calls, claims, upkeep
from vacancylake.jobs.cycle import run_cycle
from vacancylake.jobs.integrity import count_violations
from vacancylake.plans import inputs
from vacancylake.schemas import CORE_TABLES, QUEUE, STORE_CALLS, VACANCIES
from vacancylake.sources.store import Store
from vacancylake.sources.tables import Landing, read_table, table_path
from vacancylake.streaming.ingest import stream_ingest

LAYOUT_WRITERS = {
    "one file": lambda df: df.coalesce(1).write,
    "fifty files": lambda df: df.repartition(50).write,
    "folders by board": lambda df: df.repartition(3).write.partitionBy("web_source"),
}


def wrap_call_job(job):
    return lambda store, data_dir: job(
        store, read_table(store.spark, data_dir, STORE_CALLS)
    )


def claim_and_compact(store, data_dir):
    claims.claim_stale(store, NOW)
    claims.claim_pending(store, NOW)
    upkeep.compact_tables(store, VACANCIES, QUEUE)
    claims.claim_stale(store, NOW)


def insert_and_delete(store, data_dir):
    wrap_call_job(calls.insert_vacancies)(store, data_dir)
    wrap_call_job(calls.delete_vacancies)(store, data_dir)


def cycle(store, data_dir):
    run_cycle(
        store, Landing.under(data_dir), inputs.taxonomy(store.spark, data_dir), NOW
    )


def stream(store, data_dir):
    taxonomy = inputs.taxonomy(store.spark, data_dir)
    stream_ingest(store, Landing.under(data_dir), taxonomy).awaitTermination()


JOBS = {
    "insert": insert_and_delete,
    "update": wrap_call_job(calls.update_vacancies),
    "delete": wrap_call_job(calls.delete_vacancies),
    "claim": claim_and_compact,
    "cycle": cycle,
    "stream": stream,
}


@pytest.fixture(scope="module")
def table_folders(spark, sample_dir, tmp_path_factory):
    folders = {
        layout: str(tmp_path_factory.mktemp("tables")) for layout in LAYOUT_WRITERS
    }
    for layout, folder in folders.items():
        for table in CORE_TABLES:
            make_writer = LAYOUT_WRITERS[
                layout if table in (VACANCIES, QUEUE) else "one file"
            ]
            make_writer(read_table(spark, sample_dir, table)).parquet(
                table_path(folder, table)
            )
    return folders


@pytest.mark.parametrize("job", JOBS)
def test_job_output_is_independent_of_file_layout(
    spark, sample_dir, table_folders, tmp_path, job
):
    def run_with_layout(layout):
        store = Store.adopt(spark, str(tmp_path / layout), table_folders[layout])
        JOBS[job](store, sample_dir)
        assert count_violations(store.current()) == {}
        return [collect_sorted(store.read(table)) for table in (VACANCIES, QUEUE)]

    with ThreadPoolExecutor() as pool:
        baseline, *other_results = pool.map(run_with_layout, LAYOUT_WRITERS)
    assert [] != baseline[0] != collect_sorted(read_table(spark, sample_dir, VACANCIES))
    assert other_results == [baseline, baseline]
