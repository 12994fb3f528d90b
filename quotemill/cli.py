"""Command-line interface. Commands exit with 1 if the quality gate or data checks fail, so a scheduler can react."""

from __future__ import annotations

import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import (
    checks,
    imports,
    instruments,
    loads,
    marts,
    refresh,
    reporting,
)
from quotemill.jobs.runlog import utc_now
from quotemill.operators.indicators import DEFAULT_WINDOWS, Windows
from quotemill.operators.pages import LOOKBACK_DAYS
from quotemill.plans.catalog import QUERIES
from quotemill.session import build_session
from quotemill.sources.files import scan_table, table_path
from quotemill.sources.imports import read_export, read_response_files
from quotemill.sources.warehouse import BASE_TABLES, Warehouse
from quotemill.streaming import ingest, monitors, prices, ratings
from quotemill.streaming.runner import Pace

_REBUILDING_STREAMS = {
    "refresh": ingest.stream_refresh,
    "rating-changes": ratings.stream_rating_changes,
}
_STREAMS = {
    "ingest": ingest.stream_ingest,
    **_REBUILDING_STREAMS,
    "latest-prices": prices.stream_latest_prices,
    "indicators": prices.stream_indicators,
    "quality-windows": monitors.stream_quality_windows,
    "run-durations": monitors.stream_run_durations,
}


def _windows(text: str) -> Windows:
    return Windows(*map(int, text.split(",")))


_ARGUMENTS: dict[str, dict] = {
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--landing": {
        "required": True,
        "help": "folder of the landed responses, extracts, requests and logs",
    },
    "--input": {
        "required": True,
        "help": "folder that holds each table as NAME.parquet",
    },
    "--date": {
        "type": date.fromisoformat,
        "help": "the run date; today in UTC by default",
    },
    "--start": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first day to load",
    },
    "--days": {
        "type": int,
        "default": loads.BACKFILL_DAYS,
        "help": "days of history to load",
    },
    "--tickers": {"nargs": "+", "required": True},
    "--fallback": {
        "nargs": "*",
        "default": (),
        "help": "tickers to load if none is active",
    },
    "--windows": {
        "type": _windows,
        "default": DEFAULT_WINDOWS,
        "metavar": "SHORT,LONG,VOLATILITY,RSI",
    },
    "--only-missing": {"action": "store_true", "help": "never change a stored bar"},
    "--foreign-key": {
        "action": "store_true",
        "help": "refuse bars of tickers that have no metadata",
    },
    "--lookback": {"type": int, "default": LOOKBACK_DAYS},
    "--ticker": {"help": "show one ticker only"},
    "--files-per-batch": {"type": int},
    "--every": {
        "help": "keep running and look for files at this interval, such as '5 minutes'"
    },
    "--output": {
        "help": "write the result to this new folder instead of showing its first rows"
    },
    "--format": {"default": "parquet", "choices": ("parquet", "orc", "csv", "json")},
    "path": {},
    "table": {"choices": BASE_TABLES},
    "tables": {"nargs": "+", "choices": BASE_TABLES},
    "stream": {"choices": _STREAMS},
    "report": {
        "choices": reporting.REPORT_NAMES,
        "metavar": "REPORT",
        "help": "one of %(choices)s",
    },
    "query": {"choices": QUERIES, "metavar": "QUERY", "help": "one of %(choices)s"},
    "statement": {},
}

Command = Callable[[SparkSession, Namespace], object]
_COMMANDS: dict[Command, tuple[str, ...]] = {}


def _register_command(*arg_names: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command] = arg_names
        return command

    return register


@_register_command("tables", "--warehouse", "--input", "--foreign-key")
def _adopt(spark: SparkSession, args: Namespace) -> None:
    """copy existing Parquet data into new base tables, and quarantine the rows that they cannot hold"""
    imports.adopt_warehouse(
        Warehouse(spark, args.warehouse), args.input, args.foreign_key, args.tables
    )


@_register_command("tables", "--warehouse", "--input")
def _adopt_in_place(spark: SparkSession, args: Namespace) -> None:
    """start base tables from existing Parquet data without copying it, if it has no faults"""
    imports.adopt_in_place(Warehouse(spark, args.warehouse), args.input, args.tables)


@_register_command("table", "path", "--warehouse", "--format")
def _import(spark: SparkSession, args: Namespace) -> None:
    """add the rows of a database export to a base table"""
    imports.import_rows(
        Warehouse(spark, args.warehouse),
        args.table,
        read_export(spark, args.table, args.path, args.format),
    )


@_register_command("path", "--landing")
def _land_responses(spark: SparkSession, args: Namespace) -> None:
    """append responses that were saved as TICKER.json to the landing area"""
    read_response_files(spark, args.path).write.mode("append").parquet(
        table_path(args.landing, "quote_payloads")
    )


@_register_command("--warehouse", "--landing")
def _add_instruments(spark: SparkSession, args: Namespace) -> None:
    """create missing base tables and apply the landed 'add' requests"""
    instruments.init_warehouse(
        Warehouse(spark, args.warehouse),
        scan_table(spark, args.landing, "ticker_requests"),
    )


@_register_command("--warehouse", "--landing")
def _delete_instruments(spark: SparkSession, args: Namespace) -> None:
    """apply the landed 'delete' requests to instruments and their bars"""
    requests = instruments.filter_requests_by_action(
        scan_table(spark, args.landing, "ticker_requests"), "delete"
    )
    instruments.cascade_delete(Warehouse(spark, args.warehouse), requests)


@_register_command("--warehouse", "--landing", "--date", "--windows")
def _refresh_watchlist(spark: SparkSession, args: Namespace) -> None:
    """apply each ticker's newest request, backfill the requested tickers and rebuild the marts"""
    requests = scan_table(spark, args.landing, "ticker_requests")
    instruments.watchlist_refresh(
        Warehouse(spark, args.warehouse),
        args.landing,
        requests,
        args.date,
        args.windows,
    )


@_register_command("--warehouse", "--landing", "--date", "--fallback", "--windows")
def _setup(spark: SparkSession, args: Namespace) -> None:
    """create the tables, backfill, build the marts and run the checks"""
    warehouse = Warehouse(spark, args.warehouse)
    checks.raise_for_failures(
        refresh.bootstrap_warehouse(
            warehouse, args.landing, args.date, args.fallback, args.windows
        )
    )


@_register_command("--warehouse", "--landing", "--date", "--windows")
def _refresh(spark: SparkSession, args: Namespace) -> refresh.RefreshSummary:
    """the weekday run: load, gate, marts and checks"""
    return refresh.run_daily_refresh(
        Warehouse(spark, args.warehouse), args.landing, args.date, args.windows
    )


@_register_command("--warehouse", "--landing", "--date")
def _load(spark: SparkSession, args: Namespace) -> loads.LoadSummary:
    """load the active tickers' last week"""
    return loads.incremental_load(
        Warehouse(spark, args.warehouse), args.landing, args.date
    )


@_register_command("--warehouse", "--landing", "--date", "--days", "--fallback")
def _backfill(spark: SparkSession, args: Namespace) -> str:
    """load the active tickers' history"""
    bar_count = loads.run_backfill(
        Warehouse(spark, args.warehouse),
        args.landing,
        args.date,
        args.days,
        args.fallback,
    )
    return f"{bar_count} bars offered"


@_register_command(
    "--warehouse", "--landing", "--tickers", "--start", "--date", "--foreign-key"
)
def _load_tickers(spark: SparkSession, args: Namespace) -> str:
    """load a date range for some tickers, tracked or not"""
    warehouse = Warehouse(spark, args.warehouse)
    bar_count = loads.run_manual_load(
        warehouse,
        args.landing,
        args.tickers,
        args.start,
        args.date,
        foreign_key=args.foreign_key,
    )
    return f"{bar_count} bars offered"


@_register_command("--warehouse", "--landing", "--only-missing", "--foreign-key")
def _load_extracts(spark: SparkSession, args: Namespace) -> str:
    """merge the landed extracts, row by row"""
    warehouse = Warehouse(spark, args.warehouse)
    extracts = scan_table(spark, args.landing, "price_extracts")
    if args.only_missing:
        return f"{loads.insert_missing_bars(warehouse, extracts, foreign_key=args.foreign_key)} bars appended"
    return f"{loads.upsert_extracts(warehouse, extracts, foreign_key=args.foreign_key)} bars offered"


@_register_command("--warehouse", "--landing", "--foreign-key", "--output", "--format")
def _load_batches(spark: SparkSession, args: Namespace) -> DataFrame:
    """merge the landed extracts, each batch wholly or not at all"""
    extracts = scan_table(spark, args.landing, "price_extracts")
    return loads.load_batches_atomically(
        Warehouse(spark, args.warehouse), extracts, foreign_key=args.foreign_key
    )


@_register_command("--warehouse", "--landing")
def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """log what each day's landed responses held"""
    return loads.audit_landed_responses(Warehouse(spark, args.warehouse), args.landing)


@_register_command("--warehouse", "--date")
def _gate(spark: SparkSession, args: Namespace) -> dict:
    """test whether the last week of prices is fit for the marts"""
    return checks.enforce_quality_gate(
        Warehouse(spark, args.warehouse), args.date
    ).asDict()


@_register_command("--warehouse", "--date", "--windows")
def _build_marts(spark: SparkSession, args: Namespace) -> None:
    """rebuild the three marts"""
    marts.build_marts(Warehouse(spark, args.warehouse), args.date, args.windows)


@_register_command("--warehouse", "--output", "--format")
def _update_indicators(spark: SparkSession, args: Namespace) -> DataFrame:
    """apply the loads since the last build to the indicator mart, and show the changed rows"""
    return marts.update_indicators(Warehouse(spark, args.warehouse))


@_register_command("--warehouse")
def _update_marts(spark: SparkSession, args: Namespace) -> None:
    """apply the loads since the last build to all three marts, without a full rebuild"""
    marts.update_marts(Warehouse(spark, args.warehouse))


@_register_command("tables", "--warehouse")
def _compact(spark: SparkSession, args: Namespace) -> str:
    """rewrite base tables into fresh folders, and list the folders that they no longer use"""
    warehouse = Warehouse(spark, args.warehouse)
    for name in args.tables:
        warehouse.table(name).compact()
    return "\n".join(
        folder for name in args.tables for folder in warehouse.unused_folders(name)
    )


@_register_command("--warehouse")
def _check(spark: SparkSession, args: Namespace) -> str:
    """run the declared data checks, and test the stored keys"""
    warehouse = Warehouse(spark, args.warehouse)
    checks.enforce_unique_keys(warehouse)
    return (
        f"{len(checks.enforce_checks(warehouse))} checks passed, and no key is repeated"
    )


@_register_command("--warehouse", "--output", "--format")
def _repeated_keys(spark: SparkSession, args: Namespace) -> DataFrame:
    """list the keys that the price and index tables hold more than once"""
    return checks.find_duplicate_keys(Warehouse(spark, args.warehouse))


@_register_command(
    "stream",
    "--warehouse",
    "--landing",
    "--files-per-batch",
    "--every",
    "--date",
    "--windows",
)
def _stream(spark: SparkSession, args: Namespace) -> object:
    """run or resume a stream; the date and the windows are for those that rebuild the marts"""
    mart_kwargs = (
        {"run_date": args.date, "windows": args.windows}
        if args.stream in _REBUILDING_STREAMS
        else {}
    )
    trigger = Pace(args.files_per_batch, args.every)
    return _STREAMS[args.stream](
        Warehouse(spark, args.warehouse), args.landing, pace=trigger, **mart_kwargs
    )


@_register_command("path", "--warehouse", "--date", "--lookback")
def _publish_reports(spark: SparkSession, args: Namespace) -> str:
    """write all dashboard reports into a folder, from one build of the marts"""
    published = reporting.publish_reports(
        Warehouse(spark, args.warehouse), args.path, args.date, args.lookback
    )
    return f"{len(published)} reports published"


@_register_command(
    "report", "--warehouse", "--date", "--lookback", "--ticker", "--output", "--format"
)
def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """serve a report from the written marts"""
    return reporting.serve_report(
        Warehouse(spark, args.warehouse),
        args.report,
        args.date,
        args.lookback,
        args.ticker,
    )


@_register_command("statement", "--warehouse", "--output", "--format")
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """run Spark SQL over the warehouse's tables and views"""
    marts.register_sql_views(Warehouse(spark, args.warehouse))
    return spark.sql(args.statement)


@_register_command("query", "--input", "--output", "--format")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """run a ready-made query on a folder of input tables"""
    return QUERIES[args.query](spark, args.input)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="quotemill", description="Jobs for a warehouse of daily share prices."
    )
    parser.set_defaults(output=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.strip("_").replace("_", "-"), help=command.__doc__
        )
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
        # A stream can run for days, so it resolves the run date per micro-batch unless --date is given.
        subparser.set_defaults(
            command=command, date=None if command is _stream else utc_now().date()
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except (checks.QualityFailure, loads.NoActiveTickers) as exc:
        print(exc, file=sys.stderr)
        return 1
    if isinstance(result, DataFrame) and args.output:
        result.write.format(args.format).option("header", True).save(args.output)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif isinstance(result, str):
        print(result)
    elif result is not None:
        print(
            json.dumps(
                result if isinstance(result, dict) else asdict(result), default=str
            )
        )
    return int(
        isinstance(result, refresh.RefreshSummary) and result.status != refresh.SUCCESS
    )
