"""Recursively smoothed indicators, computed using only window functions.

The recurrence ``y[t] = decay * y[t-1] + inflow[t]`` unrolls to ``decay**t`` times a running sum of
``inflow[t] / decay**t``. Those powers would overflow on a long history, so the exponent resets for each block of bars
and the recurrence is applied again over the final values of all preceding blocks.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame

from quotemill.functions.frames import BAR_NUMBER, lag_expr, cumulative_agg
from quotemill.functions.sql import literal, with_columns

DEFAULT_BLOCK_BARS = 2048


class Recurrence(NamedTuple):
    """The recurrence ``y[t] = decay * y[t-1] + inflow``, starting at 0. ``inflow`` is a per-bar SQL expression."""

    decay: float
    inflow: str

    @property
    def block_bars(self) -> int:
        """Block size in bars: the default, so most series share a sort, unless its cumulative decay is below 1e-250."""
        return min(DEFAULT_BLOCK_BARS, int(-250 / math.log10(self.decay)))


def with_recurrences(df: DataFrame, **recurrences: Recurrence) -> DataFrame:
    """Add a column with each recurrence's solution. ``df`` must have ``_bar``, the row number within each ticker."""
    for block_size in sorted(
        {recurrence.block_bars for recurrence in recurrences.values()}
    ):
        batch = {
            name: recurrence
            for name, recurrence in recurrences.items()
            if recurrence.block_bars == block_size
        }
        weight_exprs = {
            name: f"pow({literal(recurrence.decay)}, _step)"
            for name, recurrence in batch.items()
        }
        # Both windows require rows ordered by ticker, block and step, so they share one sort.
        block_window = (
            "OVER (PARTITION BY ticker, _block ORDER BY _step ROWS UNBOUNDED PRECEDING)"
        )
        preceding_window = "OVER (PARTITION BY ticker ORDER BY _block, _step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        block_sum_exprs = {
            name: f"{weight_exprs[name]} * sum(({inflow}) / {weight_exprs[name]}) {block_window}"
            for name, (_, inflow) in batch.items()
        }
        block_end_exprs = {
            f"_ends_{name}": f"collect_list(if(_step = {block_size}, {name}, NULL)) {preceding_window}"
            for name in batch
        }
        solution_exprs = {
            name: f"{name} + {weight_exprs[name]}"
            f" * aggregate(_ends_{name}, 0D, (y, own) -> y * {literal(decay**block_size)} + own)"
            for name, (decay, _) in batch.items()
        }
        blocks_df = with_columns(
            df,
            _block=f"(_bar - 1) div {block_size}",
            _step=f"(_bar - 1) % {block_size} + 1",
        )
        block_sums_df = with_columns(
            with_columns(blocks_df, **block_sum_exprs), **block_end_exprs
        )
        df = with_columns(block_sums_df, **solution_exprs).drop(
            "_block", "_step", *block_end_exprs
        )
    return df


def exponential_average(value_expr: str, span: int) -> Recurrence:
    """Define an exponential moving average seeded with the first value, with smoothing factor ``2 / (span + 1)``."""
    if span < 2:
        raise ValueError(
            f"an exponential average needs a span of at least 2, not {span}"
        )
    alpha = 2 / (span + 1)
    return Recurrence(1 - alpha, f"if(_bar = 1, 1, {literal(alpha)}) * {value_expr}")


def exponential_macd(
    bars_df: DataFrame, fast_span: int = 12, slow_span: int = 26, signal_span: int = 9
) -> DataFrame:
    """Compute the standard MACD: fast and slow exponential moving averages, MACD line, signal line and histogram."""
    closes_df = bars_df.selectExpr(
        "ticker", "date", "double(close) AS close", f"{BAR_NUMBER} AS _bar"
    )
    ewma_df = with_recurrences(
        closes_df,
        ewma_12=exponential_average("close", fast_span),
        ewma_26=exponential_average("close", slow_span),
    )
    macd_df = with_recurrences(
        with_columns(ewma_df, macd_line="ewma_12 - ewma_26"),
        signal_line=exponential_average("macd_line", signal_span),
    )
    output_columns = (
        "ticker",
        "date",
        "ewma_12",
        "ewma_26",
        "macd_line",
        "signal_line",
    )
    return macd_df.selectExpr(*output_columns, "macd_line - signal_line AS histogram")


def smoothed_rsi_atr(bars_df: DataFrame, length: int = 14) -> DataFrame:
    """Compute RSI and average true range using a simple mean for the first ``length`` bars, then Wilder's smoothing."""
    if length < 2:
        raise ValueError(f"smoothing needs a length of at least 2, not {length}")
    price_changes_df = with_columns(
        bars_df.selectExpr(
            "ticker",
            "date",
            "high",
            "low",
            "close",
            f"{lag_expr('close')} AS previous",
            f"{BAR_NUMBER} AS _bar",
        ),
        gain="double(greatest(close - previous, 0))",
        loss="double(greatest(previous - close, 0))",
        true_range="double(greatest(high, low, close, previous) - least(high, low, close, previous))",
    )
    input_columns = ("gain", "loss", "true_range")
    means_df = with_columns(
        price_changes_df,
        **{f"mean_{name}": cumulative_agg(f"avg({name})") for name in input_columns},
    )
    recurrences = {
        f"smooth_{name}": Recurrence(
            1 - 1 / length,
            f"CASE WHEN _bar < {length} THEN 0 WHEN _bar = {length} THEN mean_{name} ELSE {name} / {length} END",
        )
        for name in input_columns
    }
    gain_expr, loss_expr, atr_expr = (
        f"if(_bar <= {length}, mean_{name}, smooth_{name})" for name in input_columns
    )
    rsi_expr = (
        f"if({loss_expr} = 0, 100, 100 * ({gain_expr} / ({gain_expr} + {loss_expr})))"
    )
    # An unchanged close decays both means equally, preserving their ratio. Forward-fill the RSI in case they underflow.
    filled_rsi_expr = cumulative_agg(
        f"last(if(close = previous, NULL, {rsi_expr}), true)"
    )
    return with_recurrences(means_df, **recurrences).selectExpr(
        "ticker",
        "date",
        "true_range",
        f"{atr_expr} AS atr_14",
        f"{filled_rsi_expr} AS smoothed_rsi_14",
    )
