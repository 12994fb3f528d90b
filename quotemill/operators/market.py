"""Market-wide and sector-level metrics. Rows are partially aggregated in each task before the shuffle by date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from quotemill.functions.exact import TICKS_PER_CENT, to_hundredths, to_ticks
from quotemill.functions.sql import aliased_columns, with_columns
from quotemill.operators.indicators import retain_recent, with_indicators
from quotemill.operators.returns import daily_returns
from quotemill.session import checkpoint

RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
DAYS_OF_52_WEEKS = 364

_SECTOR = "coalesce(sector, 'Unknown')"


def _with_past_extremes(df: DataFrame, days: int) -> DataFrame:
    """Add ``past_high`` and ``past_low``, the maximum and minimum of ``level`` over the ``days`` before each bar.

    Spark would rescan a year-long sliding frame for every bar, so dates are split into blocks of ``days`` instead. A
    bar's lookback covers the start of its own block and the end of the previous one. Each part is a cumulative max or
    min: ascending over the original bars, and descending over copies shifted forward by one block.
    """
    replicated_df = df.selectExpr("*", "explode(array(0, 1)) AS _moved")
    blocked_df = with_columns(
        replicated_df,
        _block=f"floor(unix_date(date) / {days:d}) + _moved",
        _day=f"pmod(unix_date(date), {days:d})",
    )
    window_template = "OVER (PARTITION BY ticker, _block ORDER BY {} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    def lookback_expr(agg_fn: str, combine_fn: str) -> str:
        current_block = (
            f"{agg_fn}(if(_moved = 0, level, NULL)) {window_template.format('_day')}"
        )
        previous_block = f"{agg_fn}(if(_moved = 1, level, NULL)) {window_template.format('_day DESC, _moved DESC')}"
        return f"{combine_fn}({current_block}, {previous_block})"

    extremes_df = with_columns(
        blocked_df,
        past_high=lookback_expr("max", "greatest"),
        past_low=lookback_expr("min", "least"),
    )
    return extremes_df.filter("_moved = 0").drop("_moved", "_block", "_day")


def market_breadth(bars: DataFrame, as_of: date) -> DataFrame:
    """Count advancers, decliners, uptrending tickers and 52-week highs and lows for each date in the indicator mart."""
    indicators_df = with_indicators(
        bars, "pct_change_1d", "sma_200", "trend_signal", "rsi_signal"
    )
    extremes_df = _with_past_extremes(
        with_columns(indicators_df, level=to_ticks("close")), DAYS_OF_52_WEEKS
    )
    conditions = {
        "advancers": "pct_change_1d > 0",
        "decliners": "pct_change_1d < 0",
        "above_sma_200": f"level > {TICKS_PER_CENT} * {to_hundredths('sma_200')}",
        "bullish": "trend_signal = 'Bullish'",
        "overbought": "rsi_signal = 'Overbought'",
        "oversold": "rsi_signal = 'Oversold'",
        "new_highs": "level > past_high",
        "new_lows": "level < past_low",
    }
    count_aggs = aliased_columns(
        ticker_count="count(*)",
        **{name: f"count_if({condition})" for name, condition in conditions.items()},
    )
    daily_df = retain_recent(extremes_df, as_of).groupBy("date").agg(*count_aggs)
    # The unpartitioned window is safe because there is only one row per date.
    return with_columns(
        daily_df, advance_decline_line="sum(advancers - decliners) OVER (ORDER BY date)"
    )


def sector_index(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute an equal-weighted index for each sector, with base 100 and daily rebalancing."""
    returns_df = daily_returns(bars).join(
        instruments.selectExpr("ticker", f"{_SECTOR} AS sector"), "ticker"
    )
    daily_df = returns_df.groupBy("sector", "date").agg(
        *aliased_columns(member_count="count(*)", mean_return="avg(change)")
    )
    return with_columns(
        daily_df,
        index_level="100 * exp(sum(log1p(mean_return)) OVER (PARTITION BY sector ORDER BY date))",
    )


def approx_return_quantiles(
    bars: DataFrame, instruments: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate median and tail quantiles of open-to-close returns per sector and month, using bounded-size sketches."""
    sectors_df = instruments.select("ticker", "sector")
    returns_df = bars.selectExpr("ticker", "date", "daily_return_pct").join(
        sectors_df, "ticker", "left"
    )
    probabilities = ", ".join(map(str, RETURN_QUANTILES.values()))
    quantiles_df = returns_df.groupBy(
        *aliased_columns(sector=_SECTOR, month_start="trunc(date, 'month')")
    ).agg(
        *aliased_columns(
            observations="count(daily_return_pct)",
            quantiles=f"percentile_approx(daily_return_pct, array({probabilities}), {round(1 / rank_error)})",
        )
    )
    quantile_exprs = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(RETURN_QUANTILES)
    )
    return quantiles_df.filter("observations > 0").selectExpr(
        "sector", "month_start", "observations", *quantile_exprs
    )


def approx_volatility_cutoffs(
    indicators: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Return each day's approximate median and upper quartile of volatility, and the exact count above that quartile."""
    volatility_df = checkpoint(
        indicators.selectExpr("date", "coalesce(volatility_30d, 0) AS volatility")
    )
    quantiles = (
        f"percentile_approx(volatility, array(0.5, 0.75), {round(1 / rank_error)})"
    )
    cutoffs_df = volatility_df.groupBy("date").agg(
        *aliased_columns(
            median_volatility=f"{quantiles}[0]", high_risk_cutoff=f"{quantiles}[1]"
        )
    )
    # Safe to broadcast because there is only one row per date.
    by_date = volatility_df.join(broadcast(cutoffs_df), "date").groupBy(
        *cutoffs_df.columns
    )
    counts_df = by_date.agg(
        *aliased_columns(
            ticker_count="count(*)",
            high_risk_count="count_if(volatility > high_risk_cutoff)",
        )
    )
    return counts_df.select(
        "date",
        "ticker_count",
        "median_volatility",
        "high_risk_cutoff",
        "high_risk_count",
    )
