"""Queries for the single-stock page and the daily leaderboard.

Each function processes all tickers by default. If ``ticker`` is given, the filter is pushed down to the scan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from quotemill.functions import labels
from quotemill.functions.frames import BAR_NUMBER_DESC
from quotemill.functions.sql import literal, aliased_columns, with_columns
from quotemill.operators.reports import fill_portfolio_defaults
from quotemill.operators.staging import filter_since

LOOKBACK_DAYS = 90
# Maximum number of (bucket id, date) rows that `prune_old_months` broadcasts, regardless of the ticker count.
TICKER_BUCKETS = 2**18

# Columns required by the charts, with the default to use when a column is missing from the mart.
CHART_DEFAULTS = {
    "sma_20": 0.0,
    "sma_50": 0.0,
    "rsi_14": 50.0,
    "macd": 0.0,
    "volatility_30d": 0.0,
    "bollinger_upper": 0.0,
    "bollinger_lower": 0.0,
    "close": 0.0,
    "volume": 0,
    "daily_return_pct": 0.0,
    "trend_signal": "Neutral",
    "rsi_signal": "Neutral",
}

_LABEL = "concat_ws(' - ', ticker, company_name)"
_RECENCY_RANK = f"bigint({BAR_NUMBER_DESC})"


def _filter_ticker(df: DataFrame, ticker: str | None) -> DataFrame:
    return df if ticker is None else df.filter(col("ticker") == ticker)


def _filter_selectable_tickers(
    df: DataFrame, instruments: DataFrame, ticker: str | None
) -> DataFrame:
    return _filter_ticker(df, ticker).join(
        instruments.select("ticker"), "ticker", "left_semi"
    )


def _get_latest_rows(df: DataFrame, count: int) -> DataFrame:
    latest_df = with_columns(df, place=BAR_NUMBER_DESC).filter(f"place <= {count:d}")
    return with_columns(latest_df, place="bigint(place)")


def available_tickers(instruments: DataFrame) -> DataFrame:
    """Return the ticker picker options, sorted by ticker."""
    return instruments.selectExpr(
        "ticker", "company_name", f"{_LABEL} AS label"
    ).orderBy("ticker")


def ticker_snapshot(
    portfolio: DataFrame, instruments: DataFrame, ticker: str | None = None
) -> DataFrame:
    """Return the summary card data: price, returns, RSI and recommendation."""
    snapshot_df = with_columns(
        _filter_selectable_tickers(portfolio, instruments, ticker), label=_LABEL
    )
    return fill_portfolio_defaults(
        snapshot_df,
        "ticker",
        "label",
        "current_price",
        "return_1d",
        "return_20d",
        "rsi_14",
        "recommendation",
    )


def fill_indicator_defaults(indicators: DataFrame) -> DataFrame:
    """Add missing chart columns with their defaults, and fill numeric nulls with 0."""
    missing_columns = {
        name: literal(value)
        for name, value in CHART_DEFAULTS.items()
        if name not in indicators.columns
    }
    return (
        with_columns(indicators, **missing_columns) if missing_columns else indicators
    ).fillna(0)


def _chart_rows(
    indicators: DataFrame,
    instruments: DataFrame,
    as_of: date,
    days: int,
    ticker: str | None,
) -> DataFrame:
    return fill_indicator_defaults(
        _filter_selectable_tickers(
            filter_since(indicators, as_of, days), instruments, ticker
        )
    )


def indicator_history(
    indicators: DataFrame,
    instruments: DataFrame,
    as_of: date,
    days: int = LOOKBACK_DAYS,
    ticker: str | None = None,
) -> DataFrame:
    """Return the chart series for the last ``days``, with volume direction. ``place`` 1 is a ticker's latest row."""
    chart_df = _chart_rows(indicators, instruments, as_of, days, ticker)
    return with_columns(
        chart_df, volume_direction=labels.volume_direction(), place=_RECENCY_RANK
    )


def recent_indicators(
    indicators: DataFrame,
    instruments: DataFrame,
    as_of: date,
    days: int = LOOKBACK_DAYS,
    ticker: str | None = None,
    count: int = 10,
) -> DataFrame:
    """Return the latest ``count`` rows of each ticker's chart series, for the table below the charts."""
    output_columns = (
        "date",
        "close",
        "sma_20",
        "sma_50",
        "rsi_14",
        "macd",
        "volatility_30d",
        "trend_signal",
        "rsi_signal",
    )
    chart_df = _chart_rows(indicators, instruments, as_of, days, ticker)
    return _get_latest_rows(chart_df, count).selectExpr(
        "ticker", "place", *output_columns
    )


def prune_old_months(
    daily: DataFrame,
    count: int,
    ticker: str | None = None,
    buckets: int = TICKER_BUCKETS,
) -> DataFrame:
    """Drop old months that contain none of a ticker's latest ``count`` rows, without shuffling the rows.

    Tickers are hashed into ``buckets``, and each bucket keeps all months from the earliest one any of its tickers needs.
    Rows with a null date are kept. ``daily`` is read twice and should be materialized.
    """
    df = _filter_ticker(daily, ticker)
    bucket_expr = f"pmod(xxhash64(ticker), {buckets:d})"
    monthly_counts_df = df.groupBy(
        "ticker", *aliased_columns(month="trunc(date, 'month')")
    ).count()
    later_count_expr = (
        "sum(count) OVER (PARTITION BY ticker ORDER BY month DESC) - count"
    )
    required_months_df = with_columns(
        monthly_counts_df, later_rows=later_count_expr
    ).filter(f"later_rows < {count:d}")
    cutoffs_df = required_months_df.groupBy(*aliased_columns(_bucket=bucket_expr)).agg(
        *aliased_columns(_start="min(month)")
    )
    return df.join(
        broadcast(cutoffs_df),
        expr(f"{bucket_expr} = _bucket AND (date < _start) IS NOT TRUE"),
        "left_semi",
    )


def last_sessions(
    daily: DataFrame, count: int = 90, ticker: str | None = None
) -> DataFrame:
    """Return each ticker's latest ``count`` rows from the daily mart, regardless of age."""
    return _get_latest_rows(_filter_ticker(daily, ticker), count)


def daily_leaderboard(daily: DataFrame) -> DataFrame:
    """Add a global row number to the daily mart, ordered by date descending and then by gain rank.

    The ranks already order each date, so offsetting them by the row count of later dates avoids a sort.
    """
    # The unpartitioned window and the broadcast are safe because there is only one row per date.
    offset_expr = "sum(count) OVER (ORDER BY date DESC) - count AS _before"
    offsets_df = daily.groupBy("date").count().selectExpr("date", offset_expr)
    return daily.join(broadcast(offsets_df), "date").selectExpr(
        *daily.columns, "_before + daily_gain_rank AS place"
    )


def recent_performance(
    daily: DataFrame, as_of: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the daily leaderboard for the last ``days``."""
    return daily_leaderboard(filter_since(daily, as_of, days))
