"""Reports computed from the base tables. With a warehouse, pass the materialized marts to the operators instead."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import marts, reporting
from quotemill.operators import pages, reports
from quotemill.operators.pages import LOOKBACK_DAYS
from quotemill.operators.portfolio import with_benchmarks_and_ratings
from quotemill.plans import inputs
from quotemill.plans.inputs import RUN_DATE
from quotemill.session import checkpoint, materialize
from quotemill.sources.warehouse import METADATA, PRICES


def _materialize_portfolio(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    """Checkpoint the rated portfolio for reports that read it more than once."""
    return checkpoint(inputs.build_rated_portfolio(spark, folder, as_of))


def portfolio_leaderboard(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the portfolio ordered by 20-day return, with nulls replaced by defaults."""
    mart = with_benchmarks_and_ratings(
        inputs.build_ticker_metrics(spark, folder, as_of)
    )
    return reports.portfolio_leaderboard(checkpoint(mart))


def portfolio_overview(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Report the mean return, mean volatility, strong-buy count and top performer."""
    return reports.portfolio_overview(
        inputs.build_rated_portfolio(spark, folder, as_of)
    )


def sector_summary(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute the mean return, mean volatility and ticker count per sector."""
    return reports.sector_summary(inputs.build_ticker_metrics(spark, folder, as_of))


def holdings_report(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the holdings table formatted for display."""
    return reports.holdings_report(_materialize_portfolio(spark, folder, as_of))


def top_movers(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE, count: int = 10
) -> DataFrame:
    """Return the top gainers and losers over 20 bars."""
    return reports.top_movers(_materialize_portfolio(spark, folder, as_of), count)


def top_sharpe(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE, count: int = 15
) -> DataFrame:
    """Return the tickers with the highest risk-adjusted return."""
    return reports.top_sharpe(inputs.build_ticker_metrics(spark, folder, as_of), count)


def recommendation_lists(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the strong-buy, buy and sell ticker lists."""
    return reports.recommendation_lists(_materialize_portfolio(spark, folder, as_of))


def risk_distribution(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Count the tickers in each risk category."""
    return reports.risk_distribution(inputs.build_rated_portfolio(spark, folder, as_of))


def fallback_risk_categories(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the fallback risk categories that reports assign to unrated ticker metrics."""
    classified = reports.fallback_risk_category(
        inputs.build_ticker_metrics(spark, folder, as_of)
    )
    return classified.selectExpr("ticker", "volatility_30d", "risk_category")


def risk_return_quadrants(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Assign each ticker to a quadrant, split at median volatility and zero return."""
    return reports.risk_return_quadrants(_materialize_portfolio(spark, folder, as_of))


def high_risk_screen(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE, quantile: float = 0.75
) -> DataFrame:
    """Return the portfolio's most volatile tickers (default: the top quartile)."""
    return reports.high_risk_screen(
        _materialize_portfolio(spark, folder, as_of), quantile
    )


def available_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the options for the ticker selector."""
    return pages.available_tickers(inputs.read_active_instruments(spark, folder))


def ticker_snapshots(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE, ticker: str | None = None
) -> DataFrame:
    """Return the summary card for each active ticker, optionally filtered to ``ticker``."""
    return pages.ticker_snapshot(
        inputs.build_rated_portfolio(spark, folder, as_of),
        inputs.read_active_instruments(spark, folder),
        ticker,
    )


def indicator_history(
    spark: SparkSession,
    folder: str,
    as_of: date = RUN_DATE,
    days: int = LOOKBACK_DAYS,
    ticker: str | None = None,
) -> DataFrame:
    """Return the chart time series for each active ticker, optionally filtered to ``ticker``."""
    indicators = inputs.build_indicators(
        spark, folder, as_of, first_day=as_of - timedelta(days)
    )
    return pages.indicator_history(
        indicators, inputs.read_active_instruments(spark, folder), as_of, days, ticker
    )


def recent_indicators(
    spark: SparkSession,
    folder: str,
    as_of: date = RUN_DATE,
    days: int = LOOKBACK_DAYS,
    ticker: str | None = None,
) -> DataFrame:
    """Return the latest ten indicator rows for each active ticker, optionally filtered to ``ticker``."""
    indicators = inputs.build_indicators(
        spark, folder, as_of, first_day=as_of - timedelta(days)
    )
    return pages.recent_indicators(
        indicators, inputs.read_active_instruments(spark, folder), as_of, days, ticker
    )


def recent_performance(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the daily leaderboards for the last ``days`` days, newest first. Only those days are ranked."""
    return pages.daily_leaderboard(
        materialize(
            inputs.build_daily_mart(spark, folder, as_of, as_of - timedelta(days))
        )
    )


def last_sessions(
    spark: SparkSession,
    folder: str,
    as_of: date = RUN_DATE,
    count: int = 90,
    ticker: str | None = None,
) -> DataFrame:
    """Return the latest ``count`` daily mart rows for each ticker, optionally filtered to ``ticker``."""
    return pages.last_sessions(
        inputs.build_daily_mart(spark, folder, as_of), count, ticker
    )


def publish_reports(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Build the marts, publish all dashboard reports and return the identifying columns of each published row."""
    warehouse = inputs.create_scratch_warehouse(spark, folder, PRICES, METADATA)
    marts.build_marts(warehouse, as_of)
    entry_columns = {
        "sector_summary": "sector",
        "risk_distribution": "risk_category",
        "portfolio_overview": "top_ticker",
    }
    report_dfs = (
        df.selectExpr(
            f"'{name}' AS report_name",
            "line_number",
            f"{entry_columns.get(name, 'ticker')} AS entry",
            "date" if "date" in df.columns else "date(NULL) AS date",
        )
        for name, df in reporting.publish_reports(
            warehouse, f"{warehouse.folder}/reports", as_of, days
        ).items()
    )
    return reduce(DataFrame.union, report_dfs)
