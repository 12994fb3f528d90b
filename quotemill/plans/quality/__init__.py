"""Data quality checks on stored tables. These queries only report; `quotemill.jobs.checks` also raises on failure."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs.loads import DAILY_LOOKBACK_DAYS
from quotemill.operators import calendar, quality, repairs, runs, staging
from quotemill.plans import inputs
from quotemill.plans.inputs import RUN_DATE
from quotemill.sources.files import scan_table
from quotemill.sources.warehouse import INDICES, RUN_LOG


def _relations(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return quality.checked_relations(
        inputs.read_raw_prices(spark, folder), inputs.read_metadata(spark, folder)
    )


def quality_gate(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Check whether the last week of prices passes the quality gate for building the marts."""
    return quality.quality_gate(inputs.read_raw_prices(spark, folder), run_date)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the failures for each of the 15 declared checks."""
    return quality.quality_report(_relations(spark, folder))


def check_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bars that fail a data quality check."""
    return quality.check_failures(_relations(spark, folder))


def stored_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in the price and index tables, with a total for each table."""
    return quality.stored_key_check(
        inputs.read_raw_prices(spark, folder), scan_table(spark, folder, INDICES)
    )


def rejected_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw bars that staging rejects, with the rejection reason."""
    return staging.rejected_bars(inputs.read_raw_prices(spark, folder))


def bar_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored bars per ticker and in total, to verify a load."""
    return quality.bar_counts(inputs.read_raw_prices(spark, folder))


def orphan_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Find tickers that have bars but no metadata."""
    return quality.orphan_tickers(
        inputs.read_raw_prices(spark, folder), inputs.read_metadata(spark, folder)
    )


def ticker_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphan tickers that are misspellings of known ones, and the bars that correcting them would recover."""
    return repairs.ticker_aliases(
        inputs.read_raw_prices(spark, folder), inputs.read_metadata(spark, folder)
    )


def trading_halts(spark: SparkSession, folder: str) -> DataFrame:
    """Find consecutive bars with unchanged prices, which make a ticker appear risk-free."""
    return repairs.trading_halts(inputs.clean(spark, folder))


def price_freshness(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Report how far each active ticker's clean bars lag the trading calendar, and the load type needed to catch up."""
    bars = inputs.clean(spark, folder)
    sessions = scan_table(spark, folder, INDICES)
    return calendar.price_freshness(
        bars,
        inputs.read_active_instruments(spark, folder),
        sessions,
        as_of,
        DAILY_LOOKBACK_DAYS,
    )


def missing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Find consecutive trading days with no clean bar. Window frames that span such a gap cover a longer period."""
    return calendar.missing_sessions(
        inputs.clean(spark, folder), scan_table(spark, folder, INDICES)
    )


def run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final run status for each loader and day."""
    return runs.run_outcomes(scan_table(spark, folder, RUN_LOG))


def loader_reliability(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Report the trading days on which each loader succeeded, failed or logged no run."""
    return calendar.loader_reliability(
        run_outcomes(spark, folder), scan_table(spark, folder, INDICES), as_of
    )
