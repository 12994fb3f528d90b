"""Queries for the staging layer, the three marts and their intermediate results."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.sql import literal, aliased_columns
from quotemill.jobs import marts
from quotemill.operators import indicators, performance, portfolio, staging
from quotemill.operators.indicators import DEFAULT_WINDOWS, Windows
from quotemill.plans import inputs
from quotemill.plans.inputs import RUN_DATE
from quotemill.sources.warehouse import (
    INDICATORS,
    LATEST_PRICES,
    MARTS,
    METADATA,
    PERFORMANCE,
    PORTFOLIO,
    PRICES,
    STAGED_METADATA,
    STAGED_PRICES,
)

FASTER_WINDOWS = Windows(short=10, long=40, volatility=15, rsi=7)

_DATE_AND_PRICE = {
    STAGED_PRICES: ("date", "close"),
    STAGED_METADATA: ("date(NULL)", "decimal(NULL)"),
    INDICATORS: ("date", "close"),
    PERFORMANCE: ("date", "price"),
    PORTFOLIO: ("analysis_date", "current_price"),
}


def staged_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return clean bars with their intraday return, range and zero-volume flag."""
    return inputs.build_staged_prices(spark, folder)


def active_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active instruments."""
    return inputs.read_active_instruments(spark, folder)


def latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each known instrument's latest stored bar, registered as the temp view ``vw_latest_prices``."""
    latest = staging.latest_prices(
        inputs.read_raw_prices(spark, folder), inputs.read_metadata(spark, folder)
    )
    latest.createOrReplaceTempView(LATEST_PRICES)
    return spark.table(LATEST_PRICES)


def technical_indicators(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Write the indicator mart and read it back."""
    return marts.build_indicators(
        inputs.create_scratch_warehouse(spark, folder, PRICES), as_of
    )


def custom_window_indicators(
    spark: SparkSession,
    folder: str,
    as_of: date = RUN_DATE,
    windows: Windows = FASTER_WINDOWS,
) -> DataFrame:
    """Build the indicator mart with custom lengths for its four windows."""
    return inputs.build_indicators(spark, folder, as_of, windows)


def gain_loss(spark: SparkSession, folder: str, as_of: date = RUN_DATE) -> DataFrame:
    """Return the RSI's intermediate gain and loss values for the indicator mart's date range."""
    retained = indicators.retain_recent(
        indicators.gain_loss(inputs.build_staged_prices(spark, folder)), as_of
    )
    output_columns = (
        "ticker",
        "date",
        "close",
        "prev_close",
        "gain",
        "loss",
        "avg_gain",
        "avg_loss",
    )
    return performance.with_previous_close(retained).selectExpr(*output_columns)


def daily_performance(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Write the daily mart and read it back."""
    return inputs.create_scratch_warehouse(spark, folder).materialize(
        inputs.build_daily_mart(spark, folder, as_of), PERFORMANCE
    )


def period_metrics(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each ticker's latest snapshot and trailing 90-day metrics."""
    return inputs.build_ticker_metrics(spark, folder, as_of)


def sector_performance(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute the sector averages used as benchmarks in the portfolio mart."""
    return portfolio.sector_performance(
        inputs.build_ticker_metrics(spark, folder, as_of)
    )


def portfolio_analytics(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Write the portfolio mart and read it back."""
    mart = portfolio.with_benchmarks_and_ratings(
        inputs.build_ticker_metrics(spark, folder, as_of)
    )
    return inputs.create_scratch_warehouse(spark, folder).materialize(mart, PORTFOLIO)


def portfolio_history(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Build a point-in-time snapshot of the portfolio mart for each month end."""
    return portfolio.portfolio_history(
        inputs.build_unranked_daily_mart(spark, folder, as_of)
    )


def build_marts(
    spark: SparkSession,
    folder: str,
    as_of: date = RUN_DATE,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Publish the two staging views and the three marts, and return control totals read from each."""

    def compute_control_totals(name: str, df: DataFrame) -> DataFrame:
        date_expr, price_expr = _DATE_AND_PRICE[name]
        return df.agg(
            *aliased_columns(
                relation_name=literal(name),
                kind=literal("table" if name in MARTS else "view"),
                row_count="count(*)",
                ticker_count="count(DISTINCT ticker)",
                first_date=f"min({date_expr})",
                last_date=f"max({date_expr})",
                price_sum=f"CAST(sum({price_expr}) AS DECIMAL(38, 4))",
            )
        )

    published = marts.build_marts(
        inputs.create_scratch_warehouse(spark, folder, PRICES, METADATA), as_of, windows
    )
    return reduce(
        DataFrame.union,
        (compute_control_totals(name, df) for name, df in published.items()),
    )
