"""Shared inputs for the predefined queries, derived from a folder of base tables."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.indicators import (
    DEFAULT_WINDOWS,
    Windows,
    fct_technical_indicators,
)
from quotemill.operators.merge import load_outcomes
from quotemill.operators.performance import (
    PERFORMANCE_COLUMNS,
    daily_metrics,
    enrich_with_metadata,
    fct_daily_performance,
)
from quotemill.operators.portfolio import current_metrics, with_ratings
from quotemill.operators.staging import active_instruments, clean_bars, stg_stock_prices
from quotemill.session import scratch_folder, materialize
from quotemill.sources.files import scan_table
from quotemill.sources.table import FIRST_COMMIT
from quotemill.sources.warehouse import METADATA, PRICES, Warehouse

# Default run date and as-of date for the queries.
RUN_DATE = date(2024, 6, 27)


def load_time(run_date: date) -> datetime:
    """Return the creation timestamp for new rows, fixed at the end of the run date so results are reproducible."""
    return datetime.combine(run_date + timedelta(days=1), time.min)


def create_scratch_warehouse(
    spark: SparkSession, folder: str, *tables: str
) -> Warehouse:
    """Create a scratch warehouse seeded with the given base tables from ``folder``."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    warehouse.adopt(folder, *tables)
    return warehouse


def loaded_prices(warehouse: Warehouse) -> DataFrame:
    """Read a scratch warehouse's price table, labelling each bar as inserted, updated or kept since the first commit."""
    return load_outcomes(warehouse.read(PRICES), FIRST_COMMIT)


def read_raw_prices(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, folder, PRICES)


def read_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, folder, METADATA)


def read_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, folder, "price_extracts")


def read_quote_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, folder, "quote_payloads")


def read_ticker_requests(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, folder, "ticker_requests")


def read_corporate_actions(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, folder, "corporate_actions")


def read_active_instruments(spark: SparkSession, folder: str) -> DataFrame:
    return active_instruments(read_metadata(spark, folder))


def clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_bars(read_raw_prices(spark, folder))


def build_staged_prices(spark: SparkSession, folder: str) -> DataFrame:
    return stg_stock_prices(read_raw_prices(spark, folder))


def build_indicators(
    spark: SparkSession,
    folder: str,
    as_of: date,
    windows: Windows = DEFAULT_WINDOWS,
    first_day: date | None = None,
) -> DataFrame:
    return fct_technical_indicators(
        build_staged_prices(spark, folder), as_of, windows, first_day
    )


def build_daily_mart(
    spark: SparkSession, folder: str, as_of: date, first_day: date | None = None
) -> DataFrame:
    """Build the daily mart, optionally limited to rows on or after ``first_day``."""
    indicators = build_indicators(
        spark, folder, as_of, first_day=first_day and date(first_day.year, 1, 1)
    )
    projected = indicators.select(
        "close",
        *(column for column in indicators.columns if column in PERFORMANCE_COLUMNS),
    )
    return fct_daily_performance(
        materialize(projected),
        read_active_instruments(spark, folder),
        first_day or date.min,
    )


def build_unranked_daily_mart(
    spark: SparkSession, folder: str, as_of: date
) -> DataFrame:
    """Build the daily mart without rank columns, so it requires only one shuffle."""
    return enrich_with_metadata(
        daily_metrics(build_indicators(spark, folder, as_of)),
        read_active_instruments(spark, folder),
    )


def build_ticker_metrics(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    """Compute the portfolio mart's per-ticker metrics without building the two upstream marts."""
    metrics = current_metrics(build_staged_prices(spark, folder), as_of)
    enriched = enrich_with_metadata(metrics, read_active_instruments(spark, folder))
    return enriched.selectExpr("ticker", "company_name", "sector", *metrics.columns[1:])


def build_rated_portfolio(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    """Build the portfolio mart without sector benchmarks, which most reports do not use."""
    return with_ratings(build_ticker_metrics(spark, folder, as_of))
