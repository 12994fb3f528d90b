"""Backtests of the marts' trading signals, excluding transaction costs."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from quotemill.functions.exact import percent_change, to_ticks
from quotemill.functions.frames import (
    BAR_NUMBER,
    lag_expr,
    frame_size,
    lead_expr,
    cumulative_agg,
    rolling_sum,
)
from quotemill.functions.sql import aliased_columns, explode_variants, with_columns
from quotemill.operators.returns import positive_closes, simple_return
from quotemill.session import checkpoint


def _return_pct_expr(end_price: str, start_price: str) -> str:
    """Return SQL for the unrounded percent change between two prices in ticks; null unless both are positive."""
    return f"if({end_price} > 0 AND {start_price} > 0, 100 * ({simple_return(end_price, start_price)}), NULL)"


def signal_backtest(
    daily: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Aggregate forward returns by trading signal and horizon. ``horizons`` are measured in bars."""
    prices = daily.selectExpr(
        "ticker", "date", "trading_signal", f"{to_ticks('price')} AS level"
    )
    future_prices = with_columns(
        prices,
        **{f"level_{horizon}": lead_expr("level", horizon) for horizon in horizons},
    )
    returns_expr = explode_variants(
        {"horizon": horizon, "earned": _return_pct_expr(f"level_{horizon}", "level")}
        for horizon in horizons
    )
    agg_exprs = aliased_columns(
        observations="count(*)",
        mean_return_pct="avg(earned)",
        worst_return_pct="min(earned)",
        best_return_pct="max(earned)",
        up_share="count_if(earned > 0) / count(*)",
    )
    forward_returns = future_prices.selectExpr("trading_signal", returns_expr).filter(
        "earned IS NOT NULL"
    )
    return forward_returns.groupBy("trading_signal", "horizon").agg(*agg_exprs)


def trend_trades(indicators: DataFrame) -> DataFrame:
    """Return one trade per run of Bullish bars, entering at its first close and exiting at the first close after it."""
    positions = indicators.selectExpr(
        "ticker", "date", "close", "trend_signal = 'Bullish' AS held"
    )
    numbered = with_columns(
        positions,
        bar=BAR_NUMBER,
        was_held=lag_expr("held"),
        bars="count(*) OVER (PARTITION BY ticker)",
    )
    transitions = numbered.filter("held <> coalesce(was_held, false)")
    with_exits = with_columns(
        transitions,
        exit_date=lead_expr("date"),
        exit_price=lead_expr("close"),
        exit_bar=lead_expr("bar"),
    )
    return with_exits.filter("held").selectExpr(
        "ticker",
        "date AS entry_date",
        "close AS entry_price",
        "exit_date",
        "exit_price",
        "coalesce(exit_bar, bars + 1) - bar AS bars_held",
        f"{percent_change(to_ticks('exit_price'), to_ticks('close'))} AS return_pct",
    )


def window_sweep(
    bars: DataFrame,
    short_windows: Sequence[int] = (5, 10, 20),
    long_windows: Sequence[int] = (30, 50, 100, 200),
) -> DataFrame:
    """Backtest a moving average crossover strategy for each ticker and pair of window lengths.

    A position is held while the short average is above the long one. Window pairs stay in wide format until the last
    step, so a larger grid adds no rows to the shuffle or the sort.
    """
    window_pairs = {
        f"{short}_{long}": (short, long)
        for short, long in product(short_windows, long_windows)
    }
    running_totals = with_columns(
        positive_closes(bars),
        bar=BAR_NUMBER,
        total=cumulative_agg("sum(bigint(level))"),
        next_level=lead_expr("level"),
    )
    rolling_totals = with_columns(
        running_totals,
        log_growth=f"log1p({simple_return('next_level', 'level')})",
        **{
            f"total_{length}": rolling_sum("total", length)
            for length in {*short_windows, *long_windows}
        },
    )
    signal_exprs = {
        f"held_{pair}": f"total_{short} * {frame_size('bar', long)} > total_{long} * {frame_size('bar', short)}"
        for pair, (short, long) in window_pairs.items()
    }
    positions = with_columns(
        with_columns(rolling_totals, **signal_exprs),
        **{f"was_{name}": lag_expr(name) for name in signal_exprs},
    )

    agg_exprs = {"hold_growth": "max_by(level, bar) / min_by(level, bar)"}
    for pair in window_pairs:
        agg_exprs[f"bars_held_{pair}"] = f"count_if(held_{pair})"
        agg_exprs[f"entries_{pair}"] = (
            f"count_if(held_{pair} AND was_held_{pair} IS NOT TRUE)"
        )
        agg_exprs[f"growth_{pair}"] = (
            f"exp(coalesce(sum(if(held_{pair}, log_growth, 0)), 0))"
        )
    unpivot_expr = explode_variants(
        {
            "short_window": short,
            "long_window": long,
            **{name: f"{name}_{pair}" for name in ("bars_held", "entries", "growth")},
        }
        for pair, (short, long) in window_pairs.items()
    )
    return (
        positions.groupBy("ticker")
        .agg(*aliased_columns(**agg_exprs))
        .selectExpr("ticker", unpivot_expr, "hold_growth")
    )


def recommendation_transitions(history: DataFrame) -> DataFrame:
    """Compute the frequency and mean holding-period return of each month-to-month recommendation transition."""
    monthly = history.selectExpr(
        "ticker",
        "trunc(analysis_date, 'month') AS month",
        "recommendation AS from_recommendation",
        f"{to_ticks('current_price')} AS level",
    )
    ticker_window = "OVER (PARTITION BY ticker ORDER BY month)"
    transitions = with_columns(
        monthly,
        next_month=f"lead(month) {ticker_window}",
        to_recommendation=f"lead(from_recommendation) {ticker_window}",
        next_level=f"lead(level) {ticker_window}",
    ).filter("next_month = add_months(month, 1)")
    return_pct = _return_pct_expr("next_level", "level")
    counts = transitions.groupBy("from_recommendation", "to_recommendation").agg(
        *aliased_columns(
            pair_count="count(*)",
            priced_pairs=f"count({return_pct})",
            mean_return_pct=f"avg({return_pct})",
        )
    )
    share_expr = "pair_count / sum(pair_count) OVER (PARTITION BY from_recommendation) AS from_share"
    return counts.selectExpr(
        "from_recommendation",
        "to_recommendation",
        "pair_count",
        share_expr,
        "priced_pairs",
        "mean_return_pct",
    )


def recommendation_backtest(
    history: DataFrame, prices: DataFrame, trading_days: DataFrame
) -> DataFrame:
    """Compute the daily value of the equal-weighted ``buys`` and ``all`` portfolios, starting from 100.

    Portfolios rebalance on each ``analysis_date``, and a ticker needs an ``adj_close`` in ``prices`` on that exact date
    to be included. Each later bar adds its price change to the portfolio, so missing prices are effectively
    forward-filled without a cross join against the calendar. The value stays flat when there are no holdings.
    """
    strategy_expr = "explode(if(recommendation IN ('Buy', 'Strong Buy'), array('buys', 'all'), array('all'))) AS strategy"
    entry_prices = prices.selectExpr(
        "ticker", "date AS analysis_date", "adj_close AS cost"
    )
    positions = history.join(entry_prices, ["ticker", "analysis_date"]).selectExpr(
        "ticker", "analysis_date", "cost", strategy_expr
    )

    # These tables have only one or two rows per date, so the calendar size bounds their windows and the broadcast.
    preceding_frame = "ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    rebalance_dates = history.selectExpr(
        "analysis_date AS date", "analysis_date AS rebalanced"
    ).distinct()
    calendar = (
        trading_days.select("date").distinct().join(rebalance_dates, "date", "left")
    )
    calendar = with_columns(
        calendar, analysis_date=f"max(rebalanced) OVER ({preceding_frame})"
    )
    calendar = checkpoint(
        calendar.filter("coalesce(rebalanced, analysis_date) IS NOT NULL")
    )
    price_changes = prices.selectExpr(
        "ticker", "date", f"adj_close - {lag_expr('adj_close')} AS change"
    )
    daily_positions = price_changes.join(broadcast(calendar), "date").join(
        positions, ["ticker", "analysis_date"]
    )
    gains = daily_positions.groupBy("strategy", "date").agg(
        *aliased_columns(gain="sum(change / cost)")
    )
    position_counts = positions.groupBy(
        "strategy", *aliased_columns(date="analysis_date")
    ).agg(*aliased_columns(picked="count(*)"))
    portfolios = calendar.selectExpr("*", "explode(array('buys', 'all')) AS strategy")
    portfolios = (
        portfolios.join(gains, ["strategy", "date"], "left")
        .join(position_counts, ["strategy", "date"], "left")
        .fillna(0)
    )

    strategy_window = "OVER (PARTITION BY strategy ORDER BY date)"
    with_holdings = with_columns(
        portfolios,
        holdings=f"last(if(rebalanced IS NULL, NULL, picked), true) {strategy_window}",
    )
    period_gain = "sum(gain) OVER (PARTITION BY strategy, analysis_date ORDER BY date)"
    with_growth = with_columns(
        with_holdings,
        growth=f"1 + coalesce(try_divide({period_gain}, lag(holdings) {strategy_window}), 0)",
    )
    prior_log_growth = f"sum(if(rebalanced IS NULL, 0, ln(growth))) OVER (PARTITION BY strategy {preceding_frame})"
    equity_curves = with_columns(
        with_growth, value=f"100 * growth * exp(coalesce({prior_log_growth}, 0))"
    )
    drawdown = f"(value / max(value) {strategy_window} - 1) * 100 AS drawdown_pct"
    return equity_curves.selectExpr("strategy", "date", "value", "holdings", drawdown)
