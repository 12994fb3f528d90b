"""Track rating changes caused by streaming loads."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from quotemill.jobs.refresh import GATE_FAILED, RefreshSummary
from quotemill.jobs.runlog import utc_now
from quotemill.operators.indicators import (
    DEFAULT_WINDOWS,
    Windows,
    fct_technical_indicators,
)
from quotemill.operators.performance import daily_metrics
from quotemill.operators.portfolio import period_metrics, trailing_period, with_ratings
from quotemill.operators.staging import stg_stock_prices
from quotemill.sources.warehouse import (
    FIRST_RATINGS,
    PORTFOLIO,
    PRICES,
    RATING_CHANGES,
    Warehouse,
)
from quotemill.streaming.ingest import stream_refresh
from quotemill.streaming.runner import AVAILABLE_NOW, Pace

RATING_COLUMNS = [
    "recommendation",
    "performance_grade",
    "risk_category",
    "trend_signal",
]


def stream_rating_changes(
    warehouse: Warehouse,
    landing: str,
    run_date: date | None = None,
    pace: Pace = AVAILABLE_NOW,
    windows: Windows = DEFAULT_WINDOWS,
    now: datetime | None = None,
) -> DataFrame:
    """Run `stream_refresh` and, after each batch, publish the `RATING_COLUMNS` values that differ from the baseline.

    The baseline is saved once, before the first batch, so a restarted stream compares against the same snapshot and a
    change reverted by a later batch leaves no row. While the quality gate fails, the marts are stale and the output
    is empty.
    """
    baseline_table = warehouse.table(FIRST_RATINGS)
    if not baseline_table.exists:
        bars = stg_stock_prices(warehouse.read(PRICES))
        daily = daily_metrics(
            fct_technical_indicators(bars, run_date or utc_now().date(), windows)
        )
        baseline_ratings = with_ratings(period_metrics(trailing_period(daily)))
        baseline_table.replace(
            baseline_ratings.unpivot("ticker", RATING_COLUMNS, "rating", "old_value")
        )

    def publish_changes(summary: RefreshSummary) -> None:
        current_ratings = warehouse.read(PORTFOLIO).unpivot(
            "ticker", RATING_COLUMNS, "rating", "new_value"
        )
        changes = (
            baseline_table.read()
            .join(current_ratings, ["ticker", "rating"], "full")
            .filter("NOT (old_value <=> new_value)")
        )
        warehouse.table(RATING_CHANGES).replace(
            changes.limit(0) if summary.status == GATE_FAILED else changes
        )

    stream_refresh(
        warehouse, landing, run_date, pace, windows, now, after_refresh=publish_changes
    )
    return warehouse.read(RATING_CHANGES)
