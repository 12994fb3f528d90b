"""Risk metrics per ticker. Each function takes cleaned bars and requires a single shuffle by ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotemill.functions.exact import to_ticks
from quotemill.functions.frames import cumulative_agg
from quotemill.functions.sql import aliased_columns, with_columns
from quotemill.operators.returns import daily_returns, positive_closes, simple_return
from quotemill.operators.staging import latest_trading_date, filter_since

MIN_OBSERVATIONS = 20
# The tail for 95% value at risk (VaR) is the worst 1/20 of returns.
TAIL_DENOMINATOR = 20


def peak_drawdowns(bars_df: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, its peak, trough and recovery dates, and the current drawdown.

    The price history is split into drawdown episodes, each starting at a close at or above all earlier closes. An
    episode's recovery date is therefore the start date of the next one.
    """
    peaks_df = with_columns(positive_closes(bars_df), peak=cumulative_agg("max(level)"))
    peak_dates_df = with_columns(
        peaks_df, peak_date=cumulative_agg("max(if(level = peak, date, NULL))")
    )
    episodes_df = peak_dates_df.groupBy("ticker", "peak_date", "peak").agg(
        *aliased_columns(
            trough="min(struct(level, date))", last_level="max_by(level, date)"
        )
    )
    drawdowns_df = with_columns(
        episodes_df,
        depth=f"100 * ({simple_return('trough.level', 'peak')})",
        recovery_date="lead(peak_date) OVER (PARTITION BY ticker ORDER BY peak_date)",
    )
    max_drawdown_df = drawdowns_df.groupBy("ticker").agg(
        *aliased_columns(
            worst="min(struct(depth, peak_date, trough.date AS trough_date, recovery_date))",
            current_drawdown_pct=f"max_by(100 * ({simple_return('last_level', 'peak')}), peak_date)",
        )
    )
    date_exprs = (
        f"if(worst.depth < 0, worst.{name}, NULL) AS {name}"
        for name in ("peak_date", "trough_date", "recovery_date")
    )
    return max_drawdown_df.selectExpr(
        "ticker", "worst.depth AS max_drawdown_pct", *date_exprs, "current_drawdown_pct"
    )


def value_at_risk(
    bars_df: DataFrame, days: int = 365, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Compute historical one-day value at risk and expected shortfall at 95% confidence, as signed fractions."""
    ranked_df = with_columns(
        filter_since(daily_returns(bars_df), latest_trading_date(bars_df), days),
        place="row_number() OVER (PARTITION BY ticker ORDER BY change)",
        observations="count(*) OVER (PARTITION BY ticker)",
    )
    tail_df = ranked_df.filter(
        f"observations >= {min_observations:d} AND (place - 1) * {TAIL_DENOMINATOR} < observations"
    )
    # Cap at the maximum, since floating-point rounding can push the mean of identical values slightly above it.
    shortfall_expr = "least(avg(change), max(change))"
    return tail_df.groupBy("ticker", "observations").agg(
        *aliased_columns(var_95="max(change)", shortfall_95=shortfall_expr)
    )


def benchmark_beta(
    bars_df: DataFrame, indices_df: DataFrame, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Regress each ticker's returns on each index's returns, computed between dates on which both have a close."""
    benchmarks_df = indices_df.filter("close_price > 0").selectExpr(
        "index_name", "date", f"{to_ticks('close_price')} AS index_level"
    )
    # As long as the indices are small enough to auto-broadcast, bars are shuffled only once, before the join fan-out.
    joined_df = (
        positive_closes(bars_df).repartition("ticker").join(benchmarks_df, "date")
    )
    pair_window = "OVER (PARTITION BY ticker, index_name ORDER BY date)"
    lagged_df = with_columns(
        joined_df,
        previous=f"lag(level) {pair_window}",
        index_previous=f"lag(index_level) {pair_window}",
    )
    returns_df = with_columns(
        lagged_df,
        y=simple_return("level", "previous"),
        x=simple_return("index_level", "index_previous"),
    )
    moments_df = returns_df.groupBy("ticker", "index_name").agg(
        *aliased_columns(
            observations="count(x)",
            covariance="covar_pop(x, y)",
            **{f"mean_{column}": f"avg({column})" for column in "xy"},
            **{
                f"variance_{column}": f"if(min({column}) < max({column}), var_pop({column}), NULL)"
                for column in "xy"
            },
        )
    )
    return moments_df.filter(f"observations >= {min_observations:d}").selectExpr(
        "ticker",
        "index_name",
        "observations",
        "covariance / variance_x AS beta",
        "mean_y - covariance / variance_x * mean_x AS alpha",
        "covariance / sqrt(variance_x * variance_y) AS correlation",
    )
