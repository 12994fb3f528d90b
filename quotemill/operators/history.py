"""Resampled bars and period returns over each ticker's full history of clean bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions.exact import percent_change, to_ticks
from quotemill.functions.sql import (
    literal,
    aliased_columns,
    explode_variants,
    with_columns,
)
from quotemill.operators.staging import latest_trading_date

# Lookback periods available in reports, in calendar days.
REPORT_LOOKBACKS = (30, 60, 90, 180, 365)


def resampled_bars(
    bars: DataFrame, grains: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Roll daily bars up to each of ``grains``, which may be week, month, quarter or year. Weeks start on Monday."""
    periods_expr = explode_variants(
        {"grain": literal(grain), "period_start": f"trunc(date, {literal(grain)})"}
        for grain in grains
    )
    agg_exprs = aliased_columns(
        open="min_by(open, date)",
        high="max(high)",
        low="min(low)",
        close="max_by(close, date)",
        volume="try_sum(volume)",
        bar_count="count(*)",
    )
    return (
        bars.selectExpr("*", periods_expr)
        .groupBy("ticker", "grain", "period_start")
        .agg(*agg_exprs)
    )


def asof_returns(
    bars: DataFrame, lookbacks: Sequence[int] = REPORT_LOOKBACKS
) -> DataFrame:
    """Compute each ticker's return from its last close on or before each lookback's start date to its latest close.

    Lookbacks are measured from the latest date across all tickers and computed in one aggregation, without a join.
    """
    latest_date = literal(latest_trading_date(bars))
    base_exprs = {}
    for days in lookbacks:
        asof_filter = f"FILTER (WHERE date <= date_sub({latest_date}, {days:d}))"
        base_exprs |= {
            f"date_{days}": f"max(date) {asof_filter}",
            f"close_{days}": f"max_by(close, date) {asof_filter}",
        }
    wide = bars.groupBy("ticker").agg(
        *aliased_columns(
            end_date="max(date)", end_close="max_by(close, date)", **base_exprs
        )
    )
    unpivot_expr = explode_variants(
        {
            "lookback_days": days,
            "base_date": f"date_{days}",
            "base_close": f"close_{days}",
        }
        for days in lookbacks
    )
    unpivoted = wide.selectExpr("ticker", unpivot_expr, "end_date", "end_close")
    return with_columns(
        unpivoted,
        return_pct=percent_change(to_ticks("end_close"), to_ticks("base_close")),
    )
