"""The portfolio mart: one row per ticker with 90-day metrics, sector benchmarks and ratings.

The portfolio consists of all tickers with recent bars, equally weighted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from quotemill.functions import exact, labels, metrics
from quotemill.functions.sql import literal, aliased_columns, with_columns
from quotemill.operators.indicators import (
    latest_indicators,
    retain_recent,
    retention_start,
)
from quotemill.operators.skew import join_summary
from quotemill.operators.staging import latest_trading_date, filter_since
from quotemill.session import checkpoint

PERIOD_DAYS = 90

SECTOR_MEANS = {
    "sector_return_1d": "return_1d",
    "sector_return_20d": "return_20d",
    "sector_volatility": "volatility_30d",
    "sector_sharpe_ratio": "sharpe_ratio",
}


def trailing_period(daily_df: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Filter to rows within ``days`` of the latest date across all tickers, adding that date as ``analysis_date``."""
    latest_date = latest_trading_date(daily_df)
    return with_columns(
        filter_since(daily_df, latest_date, days),
        analysis_date=f"date({literal(latest_date)})",
    )


def month_end_periods(daily_df: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Return the trailing period for each month's last weekday with data. Rows appear once per matching period."""
    weekdays_df = daily_df.filter("weekday(date) < 5").selectExpr(
        "trunc(date, 'month') AS month", "date"
    )
    month_ends_df = weekdays_df.groupBy("month").agg(
        *aliased_columns(analysis_date="max(date)")
    )
    calendar_df = month_ends_df.selectExpr(
        "analysis_date", f"explode(sequence(0, {days:d})) AS age"
    )
    calendar_df = calendar_df.selectExpr(
        "analysis_date", "date_sub(analysis_date, age) AS date"
    )
    # Safe to broadcast: the calendar has days + 1 rows per month, regardless of the number of tickers.
    return daily_df.join(broadcast(calendar_df), "date")


def period_metrics(period_df: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Compute the latest snapshot and period metrics for each ticker and period in a single aggregation."""
    metadata_columns = [
        column for column in ("company_name", "sector") if column in period_df.columns
    ]
    aggregations = aliased_columns(
        **metrics.latest_snapshot(), **metrics.period_figures(days)
    )
    return period_df.groupBy("ticker", *metadata_columns, "analysis_date").agg(
        *aggregations
    )


def current_metrics(
    bars_df: DataFrame, as_of: date, days: int = PERIOD_DAYS
) -> DataFrame:
    """Compute `period_metrics` for the trailing period directly from staged bars, without company metadata.

    Use this when the daily mart is unavailable. Indicators are computed only for the last day, as no others are needed.
    """
    latest_date_expr = (
        f"date({literal(latest_trading_date(retain_recent(bars_df, as_of)))})"
    )
    in_period = f"date >= greatest({retention_start(as_of)}, date_sub({latest_date_expr}, {days:d}))"
    in_year = (
        f"date >= greatest({retention_start(as_of)}, trunc({latest_date_expr}, 'year'))"
    )
    metric_exprs = metrics.period_figures(days, in_period)
    ticker_metrics_df = latest_indicators(
        with_columns(bars_df, price="close", analysis_date=latest_date_expr),
        year_base=f"min_by(close, date) FILTER (WHERE {in_year})",
        **metric_exprs,
    )
    derived_exprs = {
        "price": "close",
        "ytd_return_pct": exact.percent_change(
            exact.to_ticks("close"), exact.to_ticks("year_base")
        ),
    }
    snapshot_exprs = (
        f"if(date = {latest_date_expr}, {derived_exprs.get(column, column)}, NULL) AS {name}"
        for name, column in metrics.SNAPSHOT_COLUMNS.items()
    )
    return ticker_metrics_df.filter(in_period).selectExpr(
        "ticker", f"{latest_date_expr} AS analysis_date", *snapshot_exprs, *metric_exprs
    )


def sector_performance(ticker_metrics_df: DataFrame) -> DataFrame:
    """Compute ticker counts and mean metrics by sector and analysis date. Tickers with a null sector form one group."""
    mean_exprs = {
        name: exact.rounded_mean(metric) for name, metric in SECTOR_MEANS.items()
    }
    return ticker_metrics_df.groupBy("sector", "analysis_date").agg(
        *aliased_columns(stocks_in_sector="count(*)", **mean_exprs)
    )


def sector_excess_returns(
    ticker_metrics_df: DataFrame, sectors_df: DataFrame
) -> DataFrame:
    """Add sector means and each ticker's excess returns over them. All are null for tickers without a sector."""
    excess_return_exprs = (
        f"({exact.to_hundredths(name)} - {exact.to_hundredths(f'sector_{name}')}) / 100D AS excess_{name}"
        for name in ("return_1d", "return_20d")
    )
    benchmarked_df = join_summary(
        ticker_metrics_df,
        sectors_df,
        ["sector", "analysis_date"],
        spread_by="ticker",
        how="left",
    )
    return benchmarked_df.selectExpr(
        *ticker_metrics_df.columns, *SECTOR_MEANS, *excess_return_exprs
    )


def with_ratings(ticker_metrics_df: DataFrame) -> DataFrame:
    """Add grade, risk category and recommendation. A ticker without a current bar gets F, High Risk and Hold."""
    return with_columns(
        ticker_metrics_df,
        performance_grade=labels.performance_grade(),
        risk_category=labels.portfolio_risk_category(),
        recommendation=labels.recommendation(),
    )


def with_benchmarks_and_ratings(ticker_metrics_df: DataFrame) -> DataFrame:
    """Add sector benchmarks and ratings. Uses a join because a window would put a whole sector in one partition."""
    ticker_metrics_df = checkpoint(ticker_metrics_df)
    return with_ratings(
        sector_excess_returns(ticker_metrics_df, sector_performance(ticker_metrics_df))
    )


def fct_portfolio_analytics(daily_df: DataFrame) -> DataFrame:
    """Build the portfolio mart as of the daily mart's latest date. The daily rank columns are not required."""
    return with_benchmarks_and_ratings(period_metrics(trailing_period(daily_df)))


def portfolio_history(daily_df: DataFrame) -> DataFrame:
    """Build all month-end snapshots of the portfolio mart in a single pass."""
    return with_benchmarks_and_ratings(period_metrics(month_end_periods(daily_df)))
