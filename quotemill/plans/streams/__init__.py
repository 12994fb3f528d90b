"""Streaming jobs, each run against a scratch warehouse until all available input is processed."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs.refresh import GATE_FAILED
from quotemill.operators.indicators import Windows
from quotemill.plans import inputs
from quotemill.plans.inputs import RUN_DATE, load_time, loaded_prices
from quotemill.plans.marts import FASTER_WINDOWS
from quotemill.sources.warehouse import METADATA, PORTFOLIO, PRICES
from quotemill.streaming import ingest, monitors, prices, ratings
from quotemill.streaming.runner import AVAILABLE_NOW, Pace


def stream_ingest(
    spark: SparkSession,
    folder: str,
    pace: Pace = AVAILABLE_NOW,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Stream the landed payloads into the price table and return its contents."""
    warehouse = inputs.create_scratch_warehouse(spark, folder, PRICES, METADATA)
    ingest.stream_ingest(warehouse, folder, pace, load_time(run_date))
    return loaded_prices(warehouse)


def stream_refresh(
    spark: SparkSession,
    folder: str,
    pace: Pace = AVAILABLE_NOW,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the streaming refresh and return the portfolio mart.

    Returns no rows if the last quality gate failed, since the mart is then stale.
    """
    warehouse = inputs.create_scratch_warehouse(spark, folder, PRICES, METADATA)
    last_result = ingest.stream_refresh(
        warehouse, folder, run_date, pace, now=load_time(run_date)
    )
    portfolio_df = warehouse.read(PORTFOLIO)
    return portfolio_df.limit(0) if last_result.status == GATE_FAILED else portfolio_df


def stream_rating_changes(
    spark: SparkSession,
    folder: str,
    pace: Pace = AVAILABLE_NOW,
    run_date: date = RUN_DATE + timedelta(1),
    windows: Windows = FASTER_WINDOWS,
) -> DataFrame:
    """Return recommendation, grade, risk category and trend changes from the streamed loads, using ``windows``."""
    warehouse = inputs.create_scratch_warehouse(spark, folder, PRICES, METADATA)
    return ratings.stream_rating_changes(
        warehouse, folder, run_date, pace, windows, load_time(run_date)
    )


def stream_latest_prices(
    spark: SparkSession, folder: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Return the latest bar in the streamed extracts for each known instrument."""
    return prices.stream_latest_prices(
        inputs.create_scratch_warehouse(spark, folder, METADATA), folder, pace
    )


def stream_indicators(
    spark: SparkSession, folder: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Compute each ticker's current moving averages, RSI and trend using only the streamed extracts."""
    return prices.stream_indicators(
        inputs.create_scratch_warehouse(spark, folder), folder, pace
    )


def stream_quality_windows(
    spark: SparkSession, folder: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Compute the quality gate's four counts per fetch date from the streamed extracts."""
    return monitors.stream_quality_windows(
        inputs.create_scratch_warehouse(spark, folder), folder, pace
    )


def stream_run_durations(
    spark: SparkSession, folder: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Return the outcome and duration of each attempt in the streamed run log."""
    return monitors.stream_run_durations(
        inputs.create_scratch_warehouse(spark, folder), folder, pace
    )
