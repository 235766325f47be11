"""Report service orders not covered by any contract and maintain the supporting tables."""

from __future__ import annotations

import argparse
import inspect
import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gapsight.functions.dates import DayRange
from gapsight.identity.item_master import build_item_master
from gapsight.loads.contract_merge import merge_contract_changes
from gapsight.loads.current_orders import upsert_orders
from gapsight.loads.extracts import ingest_extracts
from gapsight.loads.gap_cases import merge_gap_cases
from gapsight.loads.orders_by_day import load_orders
from gapsight.models.gap_risk import score_bookings, train_gap_risk
from gapsight.quality.validation import validate_inputs
from gapsight.queries import NAMED_QUERIES
from gapsight.reports.catch_up import run_catch_up
from gapsight.reports.daily import run_backfill, run_daily_report
from gapsight.reports.history import load_report_history
from gapsight.reports.moments import build_point_in_time_reports
from gapsight.reports.partners import run_partner_reports
from gapsight.reports.restatement import run_restatement
from gapsight.reports.retention import purge_customers
from gapsight.schemas import conform_to_schema
from gapsight.sinks.archive import REPORT_DATE, REPORT_PREFIX, ReportArchive
from gapsight.sources.database import CONNECTIONS, Database
from gapsight.sources.tables import ReportInputs, read_source
from gapsight.storage.versioned import VersionedTable
from gapsight.streaming.contract_state import start_contract_state
from gapsight.streaming.episodes import start_gap_episodes
from gapsight.streaming.gap_report import start_gap_report
from gapsight.streaming.job import StreamJob, read_stream
from gapsight.streaming.open_gaps import start_open_gaps
from gapsight.streaming.unit_counts import start_unit_counts

Command = Callable[[SparkSession, Namespace], None]

_MAX_DISPLAY_ROWS = 100
_TABLE_ARG_SPEC = {
    "required": True,
    "metavar": "SOURCE",
    "help": "a Parquet path or a qualified table name",
}
_DATE_ARG_SPEC = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

_OPTIONS = {
    "--service-orders": _TABLE_ARG_SPEC,
    "--product-contracts": _TABLE_ARG_SPEC,
    "--customer-contracts": _TABLE_ARG_SPEC,
    "--product-contract-changes": _TABLE_ARG_SPEC,
    "--order-extract-lines": _TABLE_ARG_SPEC,
    "--partner-programs": _TABLE_ARG_SPEC,
    "--jdbc-options": {
        "type": Path,
        "metavar": "FILE",
        "help": "JDBC options as JSON; the sources are then tables or queries in that database",
    },
    "--connections": {
        "type": int,
        "default": CONNECTIONS,
        "help": "JDBC connections per source",
    },
    "--predicates": {
        "type": Path,
        "metavar": "FILE",
        "help": "JSON that gives some JDBC sources a list of SQL conditions, one per connection",
    },
    "--keyword": {
        "required": True,
        "help": "the text that marks the partner's call types",
    },
    "--output": {
        "required": True,
        "metavar": "FOLDER",
        "help": "where the job keeps its output",
    },
    "--prefix": {"default": REPORT_PREFIX, "help": "the name of the reports"},
    "--single-file": {
        "action": "store_true",
        "help": "write each day as one dated file",
    },
    "--as-of": {**_DATE_ARG_SPEC, "help": "the day of the run; by default today"},
    "--first-day": {**_DATE_ARG_SPEC, "required": True},
    "--last-day": {**_DATE_ARG_SPEC, "required": True},
    "--day": {
        **_DATE_ARG_SPEC,
        "required": True,
        "help": "the day that the report is about",
    },
    "--cutoff": {
        **_DATE_ARG_SPEC,
        "required": True,
        "help": "the first day that keeps a customer",
    },
    "--moments": {"required": True, "nargs": "+", "type": datetime.fromisoformat},
    "--table": {"required": True},
    "--model": {"required": True, "metavar": "FOLDER"},
    "--export": {
        "metavar": "FOLDER",
        "help": "write all rows to this new folder as Parquet",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch per e.g. '5 minutes'",
    },
    "--files-per-batch": {"type": int, "metavar": "N"},
}
_JDBC_OPTIONS = ("--jdbc-options", "--connections", "--predicates")
_INPUT_OPTIONS = (
    "--service-orders",
    "--product-contracts",
    "--customer-contracts",
    *_JDBC_OPTIONS,
)
_CHANGES_OPTION = "--product-contract-changes"
_ARCHIVE_OPTIONS = ("--output", "--prefix", "--single-file")
_DATE_RANGE_OPTIONS = ("--first-day", "--last-day")
_ORDER_COVERAGE_OPTIONS = ("--service-orders", "--product-contracts", "--keyword")
_STREAM_OPTIONS = ("--output", "--every", "--files-per-batch")

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _read_input_table(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    return conform_to_schema(read_source(spark, getattr(args, name)), name)


def _read_input_stream(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    return read_stream(spark, getattr(args, name), name, args.files_per_batch)


def _load_report_inputs(spark: SparkSession, args: Namespace) -> ReportInputs:
    sources = (args.service_orders, args.product_contracts, args.customer_contracts)
    if args.jdbc_options is None:
        return ReportInputs.read(spark, *sources)
    options = json.loads(args.jdbc_options.read_text())
    predicates = json.loads(args.predicates.read_text()) if args.predicates else {}
    return Database(spark, options, args.connections, predicates).report_inputs(
        *sources
    )


def _build_archive(args: Namespace) -> ReportArchive:
    return ReportArchive(args.output, args.prefix, args.single_file)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _show_or_export(df: DataFrame, args: Namespace) -> None:
    if args.export:
        df.write.parquet(args.export)
    else:
        _show(df)


def _await_termination(job: StreamJob) -> None:
    print(job.table.path)
    job.query.awaitTermination()


@_register_command("daily", *_INPUT_OPTIONS, "--keyword", *_ARCHIVE_OPTIONS, "--as-of")
def _write_daily_report(spark: SparkSession, args: Namespace) -> None:
    """Write yesterday's gap report as a dated CSV and print its path."""
    print(
        run_daily_report(
            _load_report_inputs(spark, args),
            args.keyword,
            _build_archive(args),
            args.as_of,
        ).path
    )


@_register_command(
    "partners", *_INPUT_OPTIONS, "--partner-programs", *_ARCHIVE_OPTIONS, "--as-of"
)
def _write_partner_reports(spark: SparkSession, args: Namespace) -> None:
    """Write yesterday's gap report for every partner program."""
    programs = _read_input_table(spark, args, "partner_programs")
    print(
        run_partner_reports(
            _load_report_inputs(spark, args), programs, _build_archive(args), args.as_of
        ).path
    )


@_register_command(
    "backfill", *_INPUT_OPTIONS, "--keyword", *_ARCHIVE_OPTIONS, *_DATE_RANGE_OPTIONS
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Write or overwrite the reports for a date range."""
    date_range = (args.first_day, args.last_day)
    print(
        run_backfill(
            _load_report_inputs(spark, args),
            args.keyword,
            _build_archive(args),
            *date_range,
        ).path
    )


@_register_command(
    "catch-up", *_INPUT_OPTIONS, "--keyword", *_ARCHIVE_OPTIONS, *_DATE_RANGE_OPTIONS
)
def _backfill_missing(spark: SparkSession, args: Namespace) -> None:
    """Backfill only the missing or partially written reports in a date range."""
    date_range = (args.first_day, args.last_day)
    summary = run_catch_up(
        _load_report_inputs(spark, args),
        args.keyword,
        _build_archive(args),
        *date_range,
    )
    _show(summary.orderBy(REPORT_DATE, ascending=False))


@_register_command(
    "restate", *_INPUT_OPTIONS, "--keyword", *_ARCHIVE_OPTIONS, *_DATE_RANGE_OPTIONS
)
def _restate(spark: SparkSession, args: Namespace) -> None:
    """Rewrite published reports affected by late-arriving data."""
    date_range = (args.first_day, args.last_day)
    summary = run_restatement(
        _load_report_inputs(spark, args),
        args.keyword,
        _build_archive(args),
        *date_range,
    )
    _show(summary.orderBy(REPORT_DATE, ascending=False))


@_register_command(
    "as-known",
    *_INPUT_OPTIONS,
    _CHANGES_OPTION,
    "--keyword",
    "--day",
    "--moments",
    "--export",
)
def _rebuild_as_of(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a daily report from the data available as of each timestamp in --moments."""
    inputs = _load_report_inputs(spark, args)
    changes = _read_input_table(spark, args, "product_contract_changes")
    _show_or_export(
        build_point_in_time_reports(
            inputs, changes, args.keyword, args.day, args.moments
        ),
        args,
    )


@_register_command("purge", *_INPUT_OPTIONS, *_ARCHIVE_OPTIONS, "--cutoff", "--table")
def _purge(spark: SparkSession, args: Namespace) -> None:
    """Purge expired customers from the reports and write the purged inputs under --table."""
    _show(
        purge_customers(
            _load_report_inputs(spark, args),
            _build_archive(args),
            args.cutoff,
            args.table,
        )
    )


@_register_command("load-history", *_ARCHIVE_OPTIONS, "--table")
def _load_history(spark: SparkSession, args: Namespace) -> None:
    """Load the CSV reports in --output into one typed table in the --table directory."""
    load_report_history(spark, _build_archive(args), args.table)


@_register_command("validate", *_INPUT_OPTIONS, "--output")
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate the report inputs, write the invalid rows and show their counts."""
    _show(validate_inputs(_load_report_inputs(spark, args), args.output))


@_register_command("ingest-extracts", "--order-extract-lines", "--output")
def _ingest_extracts(spark: SparkSession, args: Namespace) -> None:
    """Parse raw order extracts into a typed table and quarantine invalid lines."""
    lines = ingest_extracts(
        _read_input_table(spark, args, "order_extract_lines"), args.output
    )
    _show(lines.groupBy("line_status").count())


@_register_command("load-orders", "--service-orders", "--table")
def _load_orders(spark: SparkSession, args: Namespace) -> None:
    """Load a batch of orders into a catalog table partitioned by creation date."""
    load_orders(_read_input_table(spark, args, "service_orders"), args.table)


@_register_command("upsert-orders", "--service-orders", "--output")
def _upsert_orders(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of order versions into the current orders table."""
    upsert_orders(_read_input_table(spark, args, "service_orders"), args.output)


@_register_command(
    "merge-changes", "--product-contracts", "--product-contract-changes", "--output"
)
def _merge_changes(spark: SparkSession, args: Namespace) -> None:
    """Apply contract changes and print the path of the merged contract table."""
    contracts = _read_input_table(spark, args, "product_contracts")
    changes = _read_input_table(spark, args, "product_contract_changes")
    print(merge_contract_changes(contracts, changes, args.output))


@_register_command("merge-cases", *_ORDER_COVERAGE_OPTIONS, "--output")
def _merge_cases(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of orders and contracts into the gap cases table."""
    orders, contracts = (
        _read_input_table(spark, args, name)
        for name in ("service_orders", "product_contracts")
    )
    merge_gap_cases(orders, contracts, args.keyword, args.output)


@_register_command("build-item-master", "--service-orders", "--table")
def _build_item_master(spark: SparkSession, args: Namespace) -> None:
    """Write one master record per customer item to the --table directory."""
    build_item_master(_read_input_table(spark, args, "service_orders"), args.table)


@_register_command("train-gap-risk", *_ORDER_COVERAGE_OPTIONS, "--model")
def _train_gap_risk(spark: SparkSession, args: Namespace) -> None:
    """Train the gap risk model on historical orders and save it."""
    orders, contracts = (
        _read_input_table(spark, args, name)
        for name in ("service_orders", "product_contracts")
    )
    train_gap_risk(orders, contracts, args.keyword, args.model)


@_register_command(
    "score-bookings", "--service-orders", "--keyword", "--model", "--export"
)
def _score_bookings(spark: SparkSession, args: Namespace) -> None:
    """Predict the gap probability of new orders using a saved model."""
    orders = _read_input_table(spark, args, "service_orders")
    _show_or_export(score_bookings(orders, args.keyword, args.model), args)


@_register_command(
    "stream-report", *_ORDER_COVERAGE_OPTIONS, "--customer-contracts", *_STREAM_OPTIONS
)
def _stream_report(spark: SparkSession, args: Namespace) -> None:
    """Report gaps as order files arrive in the --service-orders directory."""
    inputs = ReportInputs(
        _read_input_stream(spark, args, "service_orders"),
        _read_input_table(spark, args, "product_contracts"),
        _read_input_table(spark, args, "customer_contracts"),
    )
    _await_termination(start_gap_report(inputs, args.keyword, args.output, args.every))


@_register_command("stream-unit-counts", *_ORDER_COVERAGE_OPTIONS, *_STREAM_OPTIONS)
def _stream_unit_counts(spark: SparkSession, args: Namespace) -> None:
    """Count records and gaps per service unit and day as order files arrive."""
    orders = _read_input_stream(spark, args, "service_orders")
    contracts = _read_input_table(spark, args, "product_contracts")
    _await_termination(
        start_unit_counts(orders, contracts, args.keyword, args.output, args.every)
    )


@_register_command("stream-episodes", *_ORDER_COVERAGE_OPTIONS, *_STREAM_OPTIONS)
def _stream_episodes(spark: SparkSession, args: Namespace) -> None:
    """Track items with repeated gaps as order files arrive."""
    orders = _read_input_stream(spark, args, "service_orders")
    contracts = _read_input_table(spark, args, "product_contracts")
    _await_termination(
        start_gap_episodes(orders, contracts, args.keyword, args.output, args.every)
    )


@_register_command("stream-open-gaps", *_ORDER_COVERAGE_OPTIONS, *_STREAM_OPTIONS)
def _stream_open_gaps(spark: SparkSession, args: Namespace) -> None:
    """Maintain the open gaps table as order and contract files arrive."""
    orders = _read_input_stream(spark, args, "service_orders")
    contracts = _read_input_stream(spark, args, "product_contracts")
    _await_termination(
        start_open_gaps(orders, contracts, args.keyword, args.output, args.every)
    )


@_register_command(
    "stream-contract-state", "--product-contract-changes", *_STREAM_OPTIONS
)
def _stream_contract_state(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest state of each contract line as change files arrive."""
    changes = _read_input_stream(spark, args, "product_contract_changes")
    _await_termination(start_contract_state(changes, args.output, args.every))


@_register_command("show-table", "--table", "--export")
def _show_table(spark: SparkSession, args: Namespace) -> None:
    """Show the current snapshot of the versioned table in the --table directory."""
    _show_or_export(VersionedTable.open(spark, args.table).read(), args)


@_register_command("compact-table", "--table")
def _compact_table(spark: SparkSession, args: Namespace) -> None:
    """Compact a versioned table into one commit and print the directories no longer referenced."""
    print(*VersionedTable.open(spark, args.table).compact(), sep="\n")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory and preview or export the result."""
    _show_or_export(
        NAMED_QUERIES[args.name](spark, args.data, **_query_parameters(args)), args
    )


def _query_parameters(args: Namespace) -> dict[str, object]:
    date_range = DayRange(*args.days) if args.days else None
    params = {"keyword": args.keyword, "as_of": args.as_of, "days": date_range}
    params = {name: value for name, value in params.items() if value is not None}
    unsupported = (
        params.keys() - inspect.signature(NAMED_QUERIES[args.name]).parameters.keys()
    )
    if unsupported:
        raise SystemExit(f"{args.name} takes no {' and no '.join(sorted(unsupported))}")
    return params


def _add_query_command(subparsers: argparse._SubParsersAction) -> None:
    query_help = "\n".join(
        f"  {name}\n      {query.__doc__}" for name, query in NAMED_QUERIES.items()
    )
    parser = subparsers.add_parser(
        "query",
        help=_query.__doc__,
        description=_query.__doc__,
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=NAMED_QUERIES, metavar="NAME")
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="holds <table>.parquet"
    )
    parser.add_argument("--export", **_OPTIONS["--export"])
    parser.add_argument("--keyword")
    parser.add_argument("--as-of", **_DATE_ARG_SPEC)
    parser.add_argument(
        "--days", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    parser.set_defaults(run=_query)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="gapsight", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(run=handler)
    _add_query_command(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the command-line arguments."""
    args = build_parser().parse_args(argv)
    args.run(
        SparkSession.builder.appName(f"gapsight {args.command}").getOrCreate(), args
    )
