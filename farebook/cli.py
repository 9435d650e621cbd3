"""CLI with one subcommand per job, for use from a shell, ``spark-submit`` or a scheduler."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from farebook.catalog import named_queries
from farebook.operators.views import TRIPS_VIEW, run_sql
from farebook.plans import (
    backfill,
    csv_import,
    layout,
    monthly,
    nightly,
    restart,
    stages,
)
from farebook.plans.amendments import merge_amendments
from farebook.plans.compaction import compact_months
from farebook.plans.curation import curate_trips
from farebook.plans.publishing import publish_issues
from farebook.quality.validation import validate_trips
from farebook.schema import FLEET_TIMES
from farebook.session import get_spark_session
from farebook.sources.csv_lines import read_csv_lines
from farebook.sources.dataset import trip_amendments, yellow_issues
from farebook.sources.lake import MONTH_PLACEHOLDER
from farebook.sources.parquet import read_table, write_table
from farebook.sources.paths import require_disjoint_paths
from farebook.sources.warehouse import CatalogTable, JdbcTable, WarehouseTable
from farebook.streaming import feeds, intake, rollups
from farebook.streaming.amendments import keep_current_amendments, pair_amendments

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

_OPTIONS = {
    "source": {"help": "file, folder or glob to read"},
    "target": {"help": "folder to write"},
    "root": {"help": "root folder of the lake"},
    "data": {"help": "folder with the publisher's tables as <name>.parquet"},
    "month": {"metavar": "YYYY-MM"},
    "months": {"nargs": "+", "metavar": "YYYY-MM"},
    "table": {"help": "name of the warehouse table"},
    "warehouse": {"help": "the table's folder, or a jdbc: URL"},
    "jdbc-properties": {
        "help": "JSON file with connection properties such as user and password"
    },
    "journal": {"help": "folder that records the finished stages"},
    "load-log": {"help": "folder that records the loaded issues"},
    "audit-log": {"help": "folder that records the outcome of each offered issue"},
    "rows-per-file": {
        "type": int,
        "default": 1_000_000,
        "help": "most rows in one file",
    },
    "run-date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "quarantine": {"help": "folder for the rows that are set aside"},
    "amendments": {"help": "Parquet amendments"},
    "zones": {"help": "Parquet zone list"},
    "name": {"help": "a query as shown by the list command"},
    "statement": {"help": f"SQL over the view {TRIPS_VIEW}, with :name markers"},
    "parameters": {
        "type": json.loads,
        "help": 'values for the markers, such as {"lo": 5}',
    },
    "output": {
        "help": "write the result here as Parquet instead of showing its first rows"
    },
    "checkpoint": {"help": "shared folder for the stream's progress and state"},
    "every": {
        "help": "keep running at this interval, such as '5 minutes', instead of catching up"
    },
    "max-bytes": {"type": int, "help": "most bytes of input per batch"},
    "schema": {
        "help": "the columns that the landing files store, as 'name type, name type'"
    },
    "fleet": {
        "choices": list(FLEET_TIMES),
        "default": "yellow",
        "help": "whose files are landing",
    },
}

# Options shared by all commands that stream trip files.
_TRIP_STREAM = "every max-bytes schema fleet"

# Options that specify input and output paths.
_INPUTS = ("source", "amendments", "zones", "data")
_OUTPUTS = (
    "target quarantine output checkpoint journal load_log audit_log warehouse".split()
)

_COMMANDS: dict[str, tuple[Command, list[str], list[str]]] = {}


def _register_command(
    name: str, required: str, optional: str = ""
) -> Callable[[Command], Command]:
    """Return a decorator that registers a subcommand. Option names are space-separated."""

    def register(command: Command) -> Command:
        _COMMANDS[name] = (command, required.split(), optional.split())
        return command

    return register


@_register_command("ingest", "source root months")
def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest monthly source files into the raw zone unchanged."""
    stages.run_ingest(spark, args.source, args.root, args.months)


@_register_command("transform", "source target")
def _transform(spark: SparkSession, args: Arguments) -> None:
    """Clean raw trips and write the 13-column trip table."""
    stages.run_transform(spark, args.source, args.target)


@_register_command("compute", "source target")
def _compute(spark: SparkSession, args: Arguments) -> None:
    """Aggregate cleaned trips by day of month."""
    stages.run_compute(spark, args.source, args.target)


@_register_command("load", "source table warehouse", "months jdbc-properties")
def _load(spark: SparkSession, args: Arguments) -> None:
    """Append computed totals to a warehouse table."""
    stages.run_load(spark, args.source, _get_warehouse_table(spark, args), args.months)


@_register_command("run", "source root months table warehouse", "jdbc-properties")
def _run(spark: SparkSession, args: Arguments) -> None:
    """Run all four stages for the given months, overwriting their previous output."""
    monthly.run_months(
        spark, args.source, args.root, args.months, _get_warehouse_table(spark, args)
    )


@_register_command(
    "resume", "source root months table warehouse journal", "jdbc-properties"
)
def _resume(spark: SparkSession, args: Arguments) -> None:
    """Run the pipeline, retrying failed stages and skipping those the journal marks complete."""
    table = _get_warehouse_table(spark, args)
    restart.resume_months(
        spark, args.source, args.root, args.months, table, args.journal
    )


@_register_command(
    "nightly", "run-date data table warehouse load-log", "jdbc-properties"
)
def _nightly(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load new or republished monthly files."""
    file_versions = yellow_issues(spark, args.data)
    nightly.run_nightly(
        args.run_date, file_versions, _get_warehouse_table(spark, args), args.load_log
    )


@_register_command("publish", "data table warehouse audit-log", "jdbc-properties")
def _publish(spark: SparkSession, args: Arguments) -> None:
    """Audit new file versions and load daily totals for those that pass."""
    publish_issues(
        yellow_issues(spark, args.data),
        _get_warehouse_table(spark, args),
        args.audit_log,
    )


@_register_command("compact", "target months", "rows-per-file")
def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact small files in closed monthly partitions, sorting by pickup time."""
    compact_months(spark, args.target, args.months, args.rows_per_file)


@_register_command("backfill", "source months target")
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill months with different schemas into one cleaned table; use {month} in the source."""
    if len(args.months) > 1 and MONTH_PLACEHOLDER not in args.source:
        raise ValueError(f"the source of several months must hold {MONTH_PLACEHOLDER}")
    sources = {
        month: args.source.replace(MONTH_PLACEHOLDER, month) for month in args.months
    }
    backfill.backfill_months(spark, sources, args.target)


@_register_command("import-csv", "source month target quarantine")
def _import_csv(spark: SparkSession, args: Arguments) -> None:
    """Parse one month of CSV files and load the typed rows into the trip table."""
    lines = read_csv_lines(spark, args.source, args.month)
    csv_import.import_csv(lines, args.target, args.quarantine, [args.month])


@_register_command("validate", "source target quarantine")
def _validate(spark: SparkSession, args: Arguments) -> None:
    """Validate raw trips and split them into accepted and quarantined records."""
    validate_trips(spark, args.source, args.target, args.quarantine)


@_register_command("relayout", "source target")
def _relayout(spark: SparkSession, args: Arguments) -> None:
    """Write raw trips partitioned by their actual pickup date."""
    layout.store_by_pickup_date(spark, args.source, args.target)


@_register_command("amend", "source amendments target quarantine")
def _amend(spark: SparkSession, args: Arguments) -> None:
    """Merge amendments into a copy of a raw trip table partitioned by month."""
    merge_amendments(
        read_table(spark, args.amendments), args.source, args.target, args.quarantine
    )


@_register_command("curate", "data target")
def _curate(spark: SparkSession, args: Arguments) -> None:
    """Build the curated trip table with an audit trail of differences from the source files."""
    curate_trips(
        yellow_issues(spark, args.data), trip_amendments(spark, args.data), args.target
    )


@_register_command("sql", "source statement", "parameters output")
def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL query against a cleaned trip table."""
    views = {TRIPS_VIEW: read_table(spark, args.source)}
    _show_or_write(run_sql(spark, args.statement, views, args.parameters), args.output)


@_register_command("query", "name data", "output")
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query."""
    query = named_queries().get(args.name)
    if query is None:
        raise ValueError(
            f"there is no query named {args.name}; the list command shows them all"
        )
    _show_or_write(query(spark, args.data), args.output)


@_register_command("stream-transform", "source target checkpoint", _TRIP_STREAM)
def _stream_transform(spark: SparkSession, args: Arguments) -> None:
    """Clean trip files as they arrive."""
    _run_stream(
        args,
        intake.clean_continuously(_trips(spark, args), args.target, args.checkpoint),
    )


@_register_command("stream-dedupe", "source target checkpoint", _TRIP_STREAM)
def _stream_dedupe(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate billing records in the trip stream."""
    _run_stream(
        args, intake.dedupe_bills(_trips(spark, args), args.target, args.checkpoint)
    )


@_register_command("stream-route", "source target checkpoint", _TRIP_STREAM)
def _stream_route(spark: SparkSession, args: Arguments) -> None:
    """Route incoming trips to on-time, late and quarantine outputs."""
    _run_stream(
        args,
        intake.route_by_lateness(_trips(spark, args), args.target, args.checkpoint),
    )


@_register_command(
    "stream-totals",
    "source table warehouse checkpoint",
    f"{_TRIP_STREAM} jdbc-properties",
)
def _stream_totals(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update daily totals in a warehouse table."""
    writer = rollups.keep_daily_totals(
        _trips(spark, args), _get_warehouse_table(spark, args), args.checkpoint
    )
    _run_stream(args, writer)


@_register_command("stream-windows", "source zones target checkpoint", _TRIP_STREAM)
def _stream_windows(spark: SparkSession, args: Arguments) -> None:
    """Maintain one-hour sliding window aggregates per borough."""
    trips = _trips(spark, args)
    zones = read_table(spark, args.zones)
    _run_stream(
        args, rollups.keep_borough_windows(trips, zones, args.target, args.checkpoint)
    )


@_register_command("stream-spells", "source target checkpoint", _TRIP_STREAM)
def _stream_sessions(spark: SparkSession, args: Arguments) -> None:
    """Maintain session windows of pickups per zone."""
    _run_stream(
        args,
        rollups.keep_zone_spells(_trips(spark, args), args.target, args.checkpoint),
    )


@_register_command(
    "stream-amendments", "amendments target checkpoint", "every max-bytes"
)
def _stream_amendments(spark: SparkSession, args: Arguments) -> None:
    """Maintain the latest amendment for each trip."""
    amendments = feeds.read_amendment_stream(spark, args.amendments, args.max_bytes)
    _run_stream(args, keep_current_amendments(amendments, args.target, args.checkpoint))


@_register_command("stream-pairs", "source amendments target checkpoint", _TRIP_STREAM)
def _stream_pairs(spark: SparkSession, args: Arguments) -> None:
    """Join the amendment stream with the trip stream."""
    amendments = feeds.read_amendment_stream(spark, args.amendments, args.max_bytes)
    _run_stream(
        args,
        pair_amendments(_trips(spark, args), amendments, args.target, args.checkpoint),
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``. Exit with an error (status 2) on invalid arguments or input."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:28}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farebook").setLevel(logging.INFO)
    try:
        spark = get_spark_session(f"farebook {args.command}")
        _check_paths(spark, args)
        args.run(spark, args)
    except (ValueError, AnalysisException) as error:
        parser.exit(2, f"farebook {args.command}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farebook", description="Jobs on taxi trip records."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (command, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(run=command)
        for option in required + optional:
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
    subparsers.add_parser("list", help="Show the named queries.")
    return parser


def _check_paths(spark: SparkSession, args: Arguments) -> None:
    """Validate that output paths do not overlap with input paths or with each other."""

    def get_paths(options: Sequence[str]) -> list[str]:
        values = [vars(args).get(option) for option in options]
        return [path for path in values if path and not path.startswith("jdbc:")]

    for source in get_paths(_INPUTS):
        require_disjoint_paths(spark, source, *get_paths(_OUTPUTS))


def _get_warehouse_table(spark: SparkSession, args: Arguments) -> WarehouseTable:
    if not args.warehouse.startswith("jdbc:"):
        return CatalogTable(spark, args.table, args.warehouse)
    properties = (
        json.loads(Path(args.jdbc_properties).read_text())
        if args.jdbc_properties
        else {}
    )
    return JdbcTable(spark, args.table, args.warehouse, properties)


def _show_or_write(df: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        df.show(50, truncate=False)
    else:
        write_table(df, output_path)


def _trips(spark: SparkSession, args: Arguments) -> DataFrame:
    return feeds.read_trip_stream(
        spark, args.source, args.max_bytes, args.schema, args.fleet
    )


def _run_stream(args: Arguments, writer: DataStreamWriter) -> None:
    if args.every is None:
        feeds.drain(writer)
    else:
        feeds.run_until_stopped(writer, args.every)
