"""Window expressions over each ticker's price history.

They share the same partitioning and ordering, so any number of them costs one shuffle and one sort. A ticker has at
most one bar per day, which keeps window partitions small regardless of the number of tickers.
"""

from __future__ import annotations

TICKER_WINDOW = "PARTITION BY ticker ORDER BY date"
TICKER_WINDOW_DESC = f"{TICKER_WINDOW} DESC"
BAR_NUMBER = f"row_number() OVER ({TICKER_WINDOW})"
BAR_NUMBER_DESC = f"row_number() OVER ({TICKER_WINDOW_DESC})"


def lag_expr(value: str, offset: int = 1) -> str:
    """Return the value ``offset`` bars before the current row."""
    return f"lag({value}, {offset}) OVER ({TICKER_WINDOW})"


def lead_expr(value: str, offset: int = 1) -> str:
    """Return the value ``offset`` bars after the current row."""
    return f"lead({value}, {offset}) OVER ({TICKER_WINDOW})"


def cumulative_agg(agg_expr: str) -> str:
    """Aggregate over all bars up to and including the current row."""
    return f"{agg_expr} OVER ({TICKER_WINDOW} ROWS UNBOUNDED PRECEDING)"


def rolling_agg(agg_expr: str, window_size: int) -> str:
    """Aggregate over the last ``window_size`` bars. Spark rescans the frame for each row, so keep it small."""
    return f"{agg_expr} OVER ({TICKER_WINDOW} ROWS {window_size - 1} PRECEDING)"


def rolling_sum(running_total: str, window_size: int) -> str:
    """Sum the last ``window_size`` bars by differencing a running total, at a cost independent of the frame size."""
    return f"({running_total} - lag({running_total}, {window_size}, 0) OVER ({TICKER_WINDOW}))"


def frame_size(bar_number: str, window_size: int) -> str:
    """Return the number of bars in the frame, which is below ``window_size`` at the start of a ticker's history."""
    return f"least({bar_number}, {window_size})"
