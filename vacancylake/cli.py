"""Command-line interface with one subcommand per scheduled or ad hoc job."""

from __future__ import annotations

from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from vacancylake.jobs import (
    arrivals,
    backfill,
    boards,
    calls,
    claims,
    cycle,
    dumps,
    integrity,
    landed,
    loading,
    serving,
    upkeep,
)
from vacancylake.jobs.changes import vacancy_changes
from vacancylake.jobs.exports import publish_parquet
from vacancylake.operators.search import Search, search_vacancies
from vacancylake.plans.catalog import discover_queries
from vacancylake.policy import CLAIM_BATCH_SIZE
from vacancylake.runtime import build_session
from vacancylake.schemas import CORE_TABLES, QUARANTINE, SOURCES, STORE_CALLS, VACANCIES
from vacancylake.sources.bodies import FLAT_FEED, NESTED_FEED
from vacancylake.sources.store import TARGET_RANGE_BYTES, Store
from vacancylake.sources.tables import Landing, read_files
from vacancylake.sources.taxonomy import Taxonomy
from vacancylake.streaming import ingest, market, monitoring
from vacancylake.streaming.runner import Pace

STORE_TABLES = (
    *CORE_TABLES,
    QUARANTINE,
    arrivals.UNLISTED_POSTINGS,
    backfill.ADS_WITH_IMAGES,
    calls.REJECTED_CALLS,
    claims.CLAIMS,
    loading.FETCH_OUTCOMES,
    *boards.TABLES,
    *landed.TABLES,
    *serving.TABLES,
    *ingest.TABLES,
    *monitoring.TABLES,
    *market.TABLES,
)


@dataclass(frozen=True)
class _Run:
    """Parsed CLI options and the shared objects that commands build from them."""

    options: Namespace

    @property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @property
    def new_or_existing_store(self) -> Store:
        return Store(self.spark, self.options.store, self.options.range_mib << 20)

    @property
    def store(self) -> Store:
        """The existing store. Exits if missing, so a mistyped path isn't read as an empty store."""
        store = self.new_or_existing_store
        if not store.current().number:
            raise SystemExit(f"There is no store in {self.options.store}")
        return store

    @property
    def landing(self) -> Landing:
        return Landing(
            *(getattr(self.options, field.name) for field in fields(Landing))
        )

    @property
    def taxonomy(self) -> Taxonomy:
        return Taxonomy.from_file(self.spark, self.options.taxonomy)

    def deliver(self, df: DataFrame) -> None:
        if self.options.output:
            publish_parquet(df, self.options.output)
        else:
            df.show(truncate=40)


def _adopt(run: _Run) -> None:
    """Initialize a store from a folder of existing tables."""
    Store.adopt(run.spark, run.options.store, run.options.tables)


def _bootstrap(run: _Run) -> None:
    """Build a store from an archive of landed payloads."""
    arrivals.bootstrap_store(run.new_or_existing_store, run.landing, run.taxonomy)


def _register(run: _Run) -> None:
    """Register every board seen in the landed payloads."""
    boards.register_sources(run.new_or_existing_store, run.landing).show(truncate=False)


def _cycle(run: _Run) -> None:
    """Discover new ads, ingest the queue and refresh stale ads."""
    options = run.options
    report = cycle.run_cycle(
        run.store,
        run.landing,
        run.taxonomy,
        options.now,
        options.feed,
        website=options.website,
    )
    _show_outcomes(report.outcomes)


def _load(run: _Run) -> None:
    """Ingest the queue, or refresh stale ads."""
    options = run.options
    job = loading.refresh_stale if options.stale else loading.ingest_pending
    _show_outcomes(
        job(run.store, run.landing, run.taxonomy, options.now, website=options.website)
    )


def _show_outcomes(outcomes: DataFrame) -> None:
    outcomes.groupBy("outcome").count().orderBy("outcome").show(truncate=False)


def _stream(run: _Run) -> None:
    """Stream payloads into the store as they land."""
    trigger = Pace(run.options.every, run.options.files_per_batch)
    ingest.stream_ingest(
        run.store, run.landing, run.taxonomy, trigger
    ).awaitTermination()


def _claim(run: _Run) -> None:
    """Reserve queued or stale ads for a fetch worker."""
    claim_ads = claims.claim_stale if run.options.stale else claims.claim_pending
    run.deliver(
        claim_ads(
            run.store, run.options.now, run.options.size, website=run.options.website
        )
    )


def _apply_calls(run: _Run) -> None:
    """Apply a log of worker calls to the ads, the queue and the boards."""
    call_log = read_files(run.spark, STORE_CALLS, run.options.calls)
    for job in (calls.merge_calls, calls.maintain_queue, calls.mark_source_scanning):
        job(run.store, call_log)


def _serve(run: _Run) -> None:
    """Process a batch of worker calls in arrival order and report each outcome."""
    batch = read_files(run.spark, STORE_CALLS, run.options.calls)
    run.deliver(serving.serve_calls(run.store, batch))


def _digest(run: _Run) -> None:
    """Index the latest payload per ad and the latest text per image to speed up loading."""
    landed.update_landing_indexes(run.store, run.landing)


def _backfill(run: _Run) -> None:
    """Backfill stored ads with late-arriving OCR text."""
    _show_outcomes(backfill.backfill_image_texts(run.store, run.landing, run.taxonomy))


def _retag(run: _Run) -> None:
    """Retag all stored ads after a taxonomy change."""
    upkeep.retag_vacancies(run.store, run.taxonomy)


def _purge(run: _Run) -> None:
    """Delete ads that are not IT jobs."""
    upkeep.purge_irrelevant(run.store)


def _compact(run: _Run) -> None:
    """Compact the store's tables into fewer, sorted files."""
    upkeep.compact_tables(
        run.store, *STORE_TABLES, file_bytes=run.options.file_mib << 20
    )


def _dump(run: _Run) -> None:
    """Write the store as CSV files for a relational database."""
    dumps.dump_store(run.store.current(), run.options.dump)


def _restore(run: _Run) -> None:
    """Load a new store from a CSV dump and report key constraint violations."""
    for rule, count in dumps.restore_store(
        run.new_or_existing_store, run.options.dump
    ).items():
        print(f"{rule}: {count}")


def _changes(run: _Run) -> None:
    """List the ads that changed since an earlier version of the store."""
    run.deliver(
        vacancy_changes(run.store.version(run.options.since), run.store.current())
    )


def _check(run: _Run) -> None:
    """Fail unless all keys are present and unique and all foreign keys resolve."""
    integrity.check_integrity(run.store.current())


def _search(run: _Run) -> None:
    """Search one board's ads."""
    criteria = Search(
        **{field.name: getattr(run.options, field.name) for field in fields(Search)}
    )
    read_table = run.store.current().read
    run.deliver(
        search_vacancies(
            read_table(VACANCIES), read_table(SOURCES), criteria, run.options.now
        )
    )


def _queries(_: _Run) -> None:
    """List the built-in queries and their descriptions."""
    lines = (
        f"{name}: {query.__doc__.splitlines()[0]}\n"
        for name, query in discover_queries().items()
    )
    print("".join(lines), end="")


def _query(run: _Run) -> None:
    """Run a built-in query on a folder of tables."""
    run.deliver(discover_queries()[run.options.name](run.spark, run.options.tables))


def _days(text: str) -> timedelta:
    return timedelta(days=float(text))


def _build_parser() -> ArgumentParser:
    store = {"--store": {"required": True, "help": "the store's folder"}}
    store["--range-mib"] = {
        "type": int,
        "default": TARGET_RANGE_BYTES >> 20,
        "help": "the size at which a folder of a table is cut",
    }
    tables = {"--tables": {"required": True, "help": "a folder of <table>.parquet"}}
    taxonomy = {"--taxonomy": {"required": True, "help": "the keyword file"}}
    output = {
        "--output": {"help": "a folder for all rows; without it the first are printed"}
    }
    landing = {
        f"--{name}": {"required": True, "help": f"the landing folder of {name}"}
        for name in ("listings", "details", "attachments")
    }
    landing["--file-format"] = {
        "choices": ("parquet", "json"),
        "default": Landing.file_format,
    }
    now = {
        "--now": {"type": datetime.fromisoformat, "default": datetime.now(timezone.utc)}
    }
    id_list_kwargs = {"type": int, "nargs": "*", "default": ()}
    search = {
        "website": {},
        "--include-expired": {"action": "store_true"},
        "--employer-ids": id_list_kwargs,
        "--min-salary": {"type": float},
        "--max-salary": {"type": float},
        "--salary-hourly": {"action": BooleanOptionalAction},
        "--remote-job": {"action": BooleanOptionalAction},
        "--max-age": {"type": _days, "metavar": "DAYS"},
        "--country-ids": id_list_kwargs,
        "--city-ids": id_list_kwargs,
    }
    trigger = {
        "--every": {
            "help": "such as '1 minute'; without it the stream catches up and stops"
        },
        "--files-per-batch": {"type": int, "default": Pace.files_per_batch},
    }
    size = {"--size": {"type": int, "default": CLAIM_BATCH_SIZE}}
    dump = {"--dump": {"required": True, "help": "the dump's folder"}}
    call_log = {"--calls": {"required": True, "help": "the folder of calls"}}
    since = {"--since": {"type": int, "required": True, "metavar": "VERSION"}}
    board = {"--website": {"help": "the only board to work for"}}
    stale = {
        "--stale": {"action": "store_true", "help": "stored ads instead of queued ones"}
    }
    commands: dict[Callable[[_Run], None], dict[str, dict]] = {
        _adopt: store | tables,
        _bootstrap: store | landing | taxonomy,
        _register: store | landing,
        _cycle: store
        | landing
        | taxonomy
        | now
        | board
        | {"--feed": {"choices": (NESTED_FEED, FLAT_FEED)}},
        _load: store | landing | taxonomy | now | board | stale,
        _stream: store | landing | taxonomy | trigger,
        _claim: store | now | board | stale | output | size,
        _apply_calls: store | call_log,
        _serve: store | call_log | output,
        _digest: store | landing,
        _backfill: store | landing | taxonomy,
        _retag: store | taxonomy,
        _purge: store,
        _compact: store
        | {"--file-mib": {"type": int, "default": upkeep.TARGET_FILE_BYTES >> 20}},
        _dump: store | dump,
        _restore: store | dump,
        _changes: store | since | output,
        _check: store,
        _search: store | search | now | output,
        _queries: {},
        _query: {"name": {"choices": sorted(discover_queries()), "metavar": "NAME"}}
        | tables
        | output,
    }

    parser = ArgumentParser(prog="vacancylake")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arguments in commands.items():
        name = command.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag, kwargs in arguments.items():
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand, reusing the active Spark session if there is one."""
    options = _build_parser().parse_args(argv)
    options.command(_Run(options))
