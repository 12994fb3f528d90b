"""Queries that run the warehouse write jobs, each against a scratch warehouse seeded from the input tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.sql import case_when, literal, aliased_columns
from quotemill.jobs import imports, instruments, loads, marts, refresh
from quotemill.plans import inputs
from quotemill.plans.inputs import RUN_DATE, load_time, loaded_prices
from quotemill.sources.warehouse import (
    BASE_TABLES,
    INDICATORS,
    METADATA,
    PORTFOLIO,
    PRICES,
    quarantine_table_name,
)

# Tickers to backfill when there are no active instruments.
FALLBACK_TICKERS = ("ZOVQIX",)


def incremental_load(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily load of the last week of bars for active tickers and return the price table."""
    warehouse = inputs.create_scratch_warehouse(spark, folder, PRICES, METADATA)
    loads.incremental_load(warehouse, folder, run_date, load_time(run_date))
    return loaded_prices(warehouse)


def backfill_load(
    spark: SparkSession,
    folder: str,
    as_of: date = RUN_DATE,
    days: int = loads.BACKFILL_DAYS,
    fallback: Sequence[str] = FALLBACK_TICKERS,
) -> DataFrame:
    """Backfill gaps and corrections older than the daily load's lookback window, and return the price table."""
    warehouse = inputs.create_scratch_warehouse(spark, folder, PRICES, METADATA)
    loads.run_backfill(warehouse, folder, as_of, days, fallback, load_time(as_of))
    return loaded_prices(warehouse)


def manual_load(
    spark: SparkSession,
    folder: str,
    end: date = RUN_DATE,
    days: int = loads.MANUAL_LOOKBACK_DAYS,
) -> DataFrame:
    """Load the last ``days`` days (default: a month) for tickers with an add request and return the price table."""
    requested_tickers = instruments.filter_requests_by_action(
        inputs.read_ticker_requests(spark, folder), "add"
    )
    warehouse = inputs.create_scratch_warehouse(spark, folder, PRICES)
    loads.run_manual_load(
        warehouse, folder, requested_tickers, end - timedelta(days), end, load_time(end)
    )
    return loaded_prices(warehouse)


def upsert_extracts(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Upsert the latest version of each extracted bar and return the price table."""
    warehouse = inputs.create_scratch_warehouse(spark, folder, PRICES)
    loads.upsert_extracts(
        warehouse, inputs.read_extracts(spark, folder), load_time(run_date)
    )
    return loaded_prices(warehouse)


def foreign_key_load(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load each extract batch and return its outcome. An invalid bar or unknown ticker rolls back the whole batch."""
    warehouse = inputs.create_scratch_warehouse(spark, folder, PRICES, METADATA)
    return loads.load_batches_atomically(
        warehouse,
        inputs.read_extracts(spark, folder),
        load_time(run_date),
        foreign_key=True,
    )


def insert_missing_bars(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Insert the first version of each extracted bar that is not yet stored and return the price table."""
    warehouse = inputs.create_scratch_warehouse(spark, folder, PRICES)
    loads.insert_missing_bars(
        warehouse, inputs.read_extracts(spark, folder), load_time(run_date)
    )
    return loaded_prices(warehouse)


def init_warehouse(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Add the requested instruments and return the dimension table with inserted rows flagged."""
    warehouse = inputs.create_scratch_warehouse(spark, folder, METADATA)
    existing_tickers = warehouse.read(METADATA).selectExpr("ticker", "true AS known")
    instruments.init_warehouse(
        warehouse, inputs.read_ticker_requests(spark, folder), load_time(run_date)
    )
    dimension = warehouse.read(METADATA)
    return dimension.join(existing_tickers, "ticker", "left").selectExpr(
        *dimension.columns, "known IS NULL AS inserted"
    )


def _count_rows_per_ticker(**tables: DataFrame) -> DataFrame:
    tagged = reduce(
        DataFrame.union,
        (df.selectExpr("ticker", f"'{name}' AS name") for name, df in tables.items()),
    )
    return tagged.groupBy("ticker").agg(
        *aliased_columns(**{name: f"count_if(name = '{name}')" for name in tables})
    )


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the requested instruments and their bars, and return each ticker's state before and after."""
    warehouse = inputs.create_scratch_warehouse(spark, folder, PRICES, METADATA)
    snapshots = {
        "bars_before": warehouse.read(PRICES),
        "known_before": warehouse.read(METADATA),
    }
    instruments.cascade_delete(
        warehouse,
        instruments.filter_requests_by_action(
            inputs.read_ticker_requests(spark, folder), "delete"
        ),
    )
    snapshots |= {
        "bars_after": warehouse.read(PRICES),
        "known_after": warehouse.read(METADATA),
    }
    return _count_rows_per_ticker(**snapshots).selectExpr(
        "ticker",
        "known_before > known_after AS deleted",
        "known_after > 0 AS has_metadata",
        "bars_before",
        "bars_after",
    )


def watchlist_refresh(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Apply the latest watchlist requests, backfill, build the marts and return the changes per instrument."""
    warehouse = inputs.create_scratch_warehouse(spark, folder, PRICES, METADATA)
    before = {
        "bars_before": warehouse.read(PRICES),
        "known_before": warehouse.read(METADATA),
    }
    instruments.watchlist_refresh(
        warehouse,
        folder,
        inputs.read_ticker_requests(spark, folder),
        as_of,
        now=load_time(as_of),
    )
    after = {
        "bars_after": PRICES,
        "known_after": METADATA,
        "indicator_rows": INDICATORS,
    }
    counts = _count_rows_per_ticker(
        **before, **{name: warehouse.read(table) for name, table in after.items()}
    )
    change_type = case_when(
        {"added": "known_before = 0", "deleted": "known_after = 0"}, "kept"
    )
    return (
        counts.filter("known_before + known_after > 0")
        .join(warehouse.read(PORTFOLIO), "ticker", "left")
        .selectExpr(
            "ticker",
            f"{change_type} AS change_type",
            *("bars_before", "bars_after", "indicator_rows"),
            *(
                "sector",
                "current_price",
                "return_20d",
                "excess_return_20d",
                "recommendation",
            ),
        )
    )


def adopt_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Import the four base tables, enforcing the foreign key, and return ``stored`` or a quarantine reason per row."""
    warehouse = inputs.create_scratch_warehouse(spark, folder)
    imports.adopt_warehouse(warehouse, folder, foreign_key=True)
    outcome_dfs = (
        warehouse.read(table).selectExpr(
            f"'{name}' AS table_name", f"{key} AS row_key", f"{outcome} AS outcome"
        )
        for name, key in (
            dict.fromkeys(BASE_TABLES, "id") | {METADATA: "ticker"}
        ).items()
        for table, outcome in (
            (name, "'stored'"),
            (quarantine_table_name(name), "reason"),
        )
    )
    return reduce(DataFrame.union, outcome_dfs)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the run log entries for each day with landed responses."""
    entries = loads.audit_landed_responses(
        inputs.create_scratch_warehouse(spark, folder, METADATA), folder
    )
    return entries.selectExpr(
        "job_name",
        "execution_date",
        "status",
        "records_processed",
        "tickers_processed",
        "error_message",
    )


def incremental_indicators(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Incrementally update the indicator mart after the daily load and return the changed rows."""
    warehouse = inputs.create_scratch_warehouse(spark, folder, PRICES, METADATA)
    marts.build_indicators(warehouse, run_date)
    loads.load_last_week(warehouse, folder, run_date, load_time(run_date))
    return marts.update_indicators(warehouse)


def daily_refresh(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the full weekday pipeline (load, quality gate, marts and checks) and return its summary."""
    warehouse = inputs.create_scratch_warehouse(spark, folder, PRICES, METADATA)
    summary = refresh.run_daily_refresh(
        warehouse, folder, run_date, now=load_time(run_date)
    )

    def build_count_exprs(*names: str) -> dict[str, str]:
        return {name: f"bigint({literal(getattr(summary, name))})" for name in names}

    return warehouse.read(PRICES).agg(
        *aliased_columns(
            run_date=literal(run_date),
            **build_count_exprs("tickers_processed", "records_extracted"),
            stored_rows="count(*)",
            **build_count_exprs(
                "validated_records",
                "validated_tickers",
                "indicator_rows",
                "performance_rows",
                "portfolio_rows",
            ),
            **build_count_exprs("strong_buys", "failed_checks"),
            status=literal(summary.status),
        )
    )


def first_time_setup(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Bootstrap a new warehouse with backfilled bars only and return its portfolio mart."""
    warehouse = inputs.create_scratch_warehouse(spark, folder, METADATA)
    refresh.bootstrap_warehouse(
        warehouse, folder, as_of, FALLBACK_TICKERS, now=load_time(as_of)
    )
    return warehouse.read(PORTFOLIO)
