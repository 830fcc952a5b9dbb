"""Run the warehouse's jobs from a shell or a scheduler: ``python -m ledger_marts --help``."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from ledger_marts.controls.postings import summarize_daily_controls
from ledger_marts.ledger.books import Books
from ledger_marts.period import Period
from ledger_marts.plans.close import build_marts, close_period
from ledger_marts.plans.exchange import (
    control_totals,
    export_form101,
    import_form101,
    reimport_form101,
)
from ledger_marts.plans.load import load_sources_with_summary
from ledger_marts.plans.marts import (
    extend_marts,
    repair_marts,
    require_opening_snapshot,
)
from ledger_marts.plans.related_feeds import load_related
from ledger_marts.plans.run_log import RunLog
from ledger_marts.plans.setup import ALL_TABLES, describe_tables, set_up_warehouse
from ledger_marts.queries.catalogue import QUERIES
from ledger_marts.session import build_session
from ledger_marts.sources import tables
from ledger_marts.sources.database import Database
from ledger_marts.sources.extract import Extract
from ledger_marts.sources.feeds import DETAIL_FEEDS, Feed
from ledger_marts.sources.folders import release_scratch
from ledger_marts.sources.manifest import parse_manifest
from ledger_marts.sources.text_lines import stream_lines
from ledger_marts.sources.warehouse import Warehouse
from ledger_marts.streaming.booking import start_booking
from ledger_marts.streaming.ingest import start_posting_ingest

Job = Callable[[Warehouse, Namespace], DataFrame | None]


def create(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Create missing tables and optionally load existing data from an extract."""
    set_up_warehouse(
        warehouse, Extract(warehouse.spark, args.extract).read if args.extract else None
    )
    return describe_tables(warehouse)


def load(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load delivered CSV files into the detail tables."""
    log = _create_run_log(warehouse, args)
    return load_sources_with_summary(
        warehouse, _get_source_paths(args), _span(args.delivered), log, args.strict
    )


def manifest(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load the feeds defined in a manifest and report record outcomes."""
    sources = parse_manifest(args.file.read_text("utf-8"))
    log = _create_run_log(warehouse, args)
    outcomes = load_related(warehouse, sources, args.deliveries, log, args.strict)
    return (
        outcomes if args.output else outcomes.groupBy("source_table", "outcome").count()
    )


def ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest each line of the posting files in the inbox folder exactly once."""
    lines = stream_lines(warehouse.spark, args.inbox)
    start_posting_ingest(
        warehouse, lines, **_get_trigger_options(args)
    ).awaitTermination()


def book(warehouse: Warehouse, args: Namespace) -> None:
    """Stream posting files from the inbox folder into the postings table and both marts."""
    books = _read_books(warehouse, args)
    lines = stream_lines(warehouse.spark, args.inbox)
    periods = Period(*args.open_days), Period(*args.period)
    start_booking(
        warehouse, books, *periods, lines, **_get_trigger_options(args)
    ).awaitTermination()


def controls(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Count each day's untimed, late, duplicate and unlisted postings for the daily sign-off."""
    input_dfs = map(warehouse.read, (tables.POSTINGS, tables.ACCOUNTS))
    return summarize_daily_controls(*input_dfs, Period(*args.period))


def marts(warehouse: Warehouse, args: Namespace) -> None:
    """Build the turnover, balance and Form 101 marts for a period."""
    period = Period(*args.period)
    log = _create_run_log(warehouse, args)
    build_marts(
        warehouse, args.opening_date, period, log, args.from_mart, args.from_zero
    )


def nightly(warehouse: Warehouse, args: Namespace) -> None:
    """Extend the turnover and balance marts by one day."""
    books = _read_books(warehouse, args)
    log = _create_run_log(warehouse, args)
    log.run(
        "extend_marts",
        tables.BALANCE_MART,
        lambda: extend_marts(warehouse, books, args.day),
    )


def repair(warehouse: Warehouse, args: Namespace) -> None:
    """Correct the turnover and balance marts for back-dated postings."""
    books = _read_books(warehouse, args)
    period = Period(*args.period)
    late_postings = books.postings.filter(
        f"(date(entered_at) < DATE '{args.entered_since}') IS NOT TRUE"
    )
    with _create_run_log(warehouse, args).step(
        "repair_marts", tables.BALANCE_MART
    ) as outcome:
        outcome.rows_written = repair_marts(
            warehouse, books, late_postings, period
        ).count()


def export(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Export Form 101 as CSV and show its control totals."""
    with _create_run_log(warehouse, args).step("export_form101", None) as outcome:
        outcome.rows_written = export_form101(warehouse, args.folder, _span(args.only))
    return control_totals(warehouse.spark, args.folder)


def reimport(warehouse: Warehouse, args: Namespace) -> None:
    """Import an export of Form 101 into the second report table, and verify it."""
    with _create_run_log(warehouse, args).step(
        "import_form101", tables.FORM101_IMPORTED
    ) as outcome:
        outcome.rows_written = reimport_form101(
            warehouse, args.folder, _span(args.only)
        )


def receive(warehouse: Warehouse, args: Namespace) -> None:
    """Validate external Form 101 files and store them in the second report table."""
    with _create_run_log(warehouse, args).step(
        "receive_form101", tables.FORM101_IMPORTED
    ) as outcome:
        outcome.rows_written = import_form101(warehouse, args.folder, args.strict)


def close(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run the month-end close, from delivered files to a verified export of Form 101."""
    close_period(
        warehouse,
        _get_source_paths(args),
        delivered=_span(args.delivered),
        opening_date=args.opening_date,
        period=Period(*args.period),
        export_folder=args.folder,
        log=_create_run_log(warehouse, args),
        from_mart=args.from_mart,
        from_zero=args.from_zero,
    )
    return control_totals(warehouse.spark, args.folder)


def publish(warehouse: Warehouse, args: Namespace) -> None:
    """Copy a table to a relational database, overwriting the target table of the same name."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    table = _TABLES[args.table]
    with _create_run_log(warehouse, args).step("publish", table) as outcome:
        outcome.rows_written = Database(args.url, properties).write(
            table, warehouse.read(table)
        )


def _create_run_log(warehouse: Warehouse, args: Namespace) -> RunLog:
    log = RunLog(warehouse, args.run_id)
    print(f"run id: {log.run_id}")
    return log


def _get_source_paths(args: Namespace) -> dict[Feed, str]:
    return {feed: path for feed in DETAIL_FEEDS if (path := getattr(args, feed.name))}


def _span(date_range: list[date] | None) -> Period | None:
    return Period(*date_range) if date_range else None


def _read_books(warehouse: Warehouse, args: Namespace) -> Books:
    if not args.from_zero:
        require_opening_snapshot(warehouse, args.opening_date)
    return Books(warehouse.read, args.opening_date)


def _get_trigger_options(args: Namespace) -> dict[str, object]:
    return {"processingTime": args.every} if args.every else {"availableNow": True}


_DATE_ARG = {"type": date.fromisoformat, "metavar": "DATE"}
_DATE_RANGE_ARG = {**_DATE_ARG, "nargs": 2, "metavar": ("FIRST", "LAST")}
_TABLES = {table.name: table for table in ALL_TABLES}
_OPTIONS = {
    **{
        f.name: {"metavar": "PATH", "help": f"files for {f.table.name}"}
        for f in DETAIL_FEEDS
    },
    "warehouse": {"required": True, "help": "root folder of the warehouse"},
    "extract": {"help": "folder with one <table>.parquet per table"},
    "folder": {"required": True, "help": "folder of Form 101 files"},
    "inbox": {"required": True, "help": "folder in which posting files arrive"},
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, and look this often: '5 minutes'",
    },
    "delivered": {
        **_DATE_RANGE_ARG,
        "help": "days of which the posting files hold all postings",
    },
    "period": {**_DATE_RANGE_ARG, "required": True, "help": "days to compute"},
    "opening-date": {
        **_DATE_ARG,
        "required": True,
        "help": "date of the opening snapshot",
    },
    "from-mart": {
        "action": "store_true",
        "help": "continue from the stored day before the period",
    },
    "from-zero": {
        "action": "store_true",
        "help": "accept an opening date without a snapshot",
    },
    "open-days": {
        **_DATE_RANGE_ARG,
        "required": True,
        "help": "days that may still be posted to",
    },
    "only": {
        **_DATE_RANGE_ARG,
        "help": "the one stored period of Form 101; by default all",
    },
    "file": {
        "type": Path,
        "required": True,
        "help": "TOML file that describes the feeds",
    },
    "deliveries": {
        "required": True,
        "help": "folder under which the manifest's paths lie",
    },
    "output": {"help": "new folder for the result as Parquet; else it is shown"},
    "day": {**_DATE_ARG, "required": True, "help": "day to add"},
    "entered-since": {
        **_DATE_ARG,
        "required": True,
        "help": "first entry day missing in the marts",
    },
    "table": {"required": True, "choices": _TABLES},
    "url": {"required": True, "help": "JDBC address"},
    "properties": {
        "type": Path,
        "help": "JSON file of connection properties, such as the user",
    },
    "strict": {"action": "store_true", "help": "fail on any bad record"},
    "run-id": {"help": "name of the run; repeat it to resume a stopped run"},
}
_DELIVERY_OPTIONS = (*(feed.name for feed in DETAIL_FEEDS), "delivered")
_OPENING_OPTIONS = ("opening-date", "from-zero")
_JOB_OPTIONS: dict[Job, tuple[str, ...]] = {
    create: ("extract",),
    load: (*_DELIVERY_OPTIONS, "strict", "run-id"),
    manifest: ("file", "deliveries", "strict", "output", "run-id"),
    ingest: ("inbox", "every"),
    book: ("inbox", "every", *_OPENING_OPTIONS, "open-days", "period"),
    controls: ("period", "output"),
    marts: (*_OPENING_OPTIONS, "period", "from-mart", "run-id"),
    nightly: (*_OPENING_OPTIONS, "day", "run-id"),
    repair: (*_OPENING_OPTIONS, "period", "entered-since", "run-id"),
    export: ("folder", "only", "run-id"),
    reimport: ("folder", "only", "run-id"),
    receive: ("folder", "strict", "run-id"),
    close: (
        *_DELIVERY_OPTIONS,
        *_OPENING_OPTIONS,
        "period",
        "from-mart",
        "folder",
        "run-id",
    ),
    publish: ("table", "url", "properties", "run-id"),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="ledger-marts", description="A bank's ledger warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; omit under spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    for job, options in _JOB_OPTIONS.items():
        command = commands.add_parser(job.__name__, help=inspect.getdoc(job))
        command.set_defaults(job=job)
        for option in ("warehouse", *options):
            command.add_argument(f"--{option}", **_OPTIONS[option])
    query = commands.add_parser("query", help="Run a ready-made query on an extract.")
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument("--extract", required=True, **_OPTIONS["extract"])
    query.add_argument("--output", **_OPTIONS["output"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session(args.master)
    if args.command == "query":
        result = QUERIES[args.name](spark, args.extract)
    else:
        result = args.job(Warehouse(spark, args.warehouse), args)
    if getattr(args, "output", None):
        result.write.parquet(args.output)
    elif result is not None:
        result.orderBy(*result.columns).show(50, truncate=False)
    release_scratch(spark)
