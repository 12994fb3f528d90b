"""Reports served from the materialized marts to avoid recomputation."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotemill.jobs.marts import get_last_complete_build
from quotemill.operators import pages, reports
from quotemill.operators.ordering import with_global_row_number
from quotemill.operators.staging import active_instruments, latest_prices
from quotemill.session import checkpoint
from quotemill.sources.table import Table
from quotemill.sources.warehouse import (
    INDICATORS,
    METADATA,
    PERFORMANCE,
    PORTFOLIO,
    PRICES,
    Warehouse,
)

_PORTFOLIO_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    report.__name__: report
    for report in (
        reports.portfolio_overview,
        reports.portfolio_leaderboard,
        reports.holdings_report,
        reports.sector_summary,
        reports.top_performer,
        reports.top_movers,
        reports.top_sharpe,
        reports.recommendation_lists,
        reports.risk_distribution,
        reports.risk_return_quadrants,
        reports.high_risk_screen,
    )
}
_INDICATOR_REPORTS = {
    report.__name__: report
    for report in (pages.indicator_history, pages.recent_indicators)
}

_LIST_SORT_KEY = (
    "array_position(array('gainers', 'losers', 'Strong Buy', 'Buy', 'Sell'), list_name)"
)

# Maps each dashboard report to the sort keys that define its display order.
DASHBOARD_REPORTS = {
    **dict.fromkeys(
        ("portfolio_leaderboard", "holdings_report", "risk_distribution"), ("place",)
    ),
    **dict.fromkeys(
        ("high_risk_screen", "top_sharpe", "recent_performance"), ("place",)
    ),
    **dict.fromkeys(
        ("indicator_history", "recent_indicators", "last_sessions"), ("ticker", "place")
    ),
    **dict.fromkeys(
        ("latest_prices", "ticker_snapshots", "risk_return_quadrants"), ("ticker",)
    ),
    **dict.fromkeys(("top_movers", "recommendation_lists"), (_LIST_SORT_KEY, "place")),
    "sector_summary": ("sector",),
    "portfolio_overview": ("top_ticker",),
}
REPORT_SORT_KEYS = DASHBOARD_REPORTS | dict.fromkeys(
    ("top_performer", "available_tickers"), ("ticker",)
)
REPORT_NAMES = tuple(REPORT_SORT_KEYS)


def _build_report(
    warehouse: Warehouse,
    name: str,
    as_of: date,
    lookback: int,
    ticker: str | None = None,
) -> DataFrame:
    if name in _PORTFOLIO_REPORTS:
        return _PORTFOLIO_REPORTS[name](
            reports.fallback_risk_category(warehouse.read(PORTFOLIO))
        )
    instruments_df = active_instruments(warehouse.read(METADATA))
    start_date = as_of - timedelta(lookback)
    if name in _INDICATOR_REPORTS:
        recent_df = warehouse.table(INDICATORS).read_since(start_date)
        return _INDICATOR_REPORTS[name](
            recent_df, instruments_df, as_of, lookback, ticker
        )
    match name:
        case "available_tickers":
            return pages.available_tickers(instruments_df)
        case "latest_prices":
            return latest_prices(warehouse.read(PRICES), warehouse.read(METADATA))
        case "ticker_snapshots":
            return pages.ticker_snapshot(
                warehouse.read(PORTFOLIO), instruments_df, ticker
            )
        case "recent_performance":
            return pages.recent_performance(
                warehouse.table(PERFORMANCE).read_since(start_date), as_of, lookback
            )
        case "last_sessions":
            recent_df = pages.prune_old_months(
                warehouse.read(PERFORMANCE), lookback, ticker
            )
            return pages.last_sessions(recent_df, lookback, ticker)
    raise ValueError(f"unknown report {name!r}; choose from {', '.join(REPORT_NAMES)}")


def serve_report(
    warehouse: Warehouse,
    name: str,
    as_of: date,
    lookback: int = pages.LOOKBACK_DAYS,
    ticker: str | None = None,
) -> DataFrame:
    """Return the named report sorted in display order.

    ``lookback`` is a number of days, or of rows for ``last_sessions``. ``ticker`` filters the per-stock reports.
    """
    return _build_report(warehouse, name, as_of, lookback, ticker).orderBy(
        *map(expr, REPORT_SORT_KEYS[name])
    )


def publish_reports(
    warehouse: Warehouse,
    output_path: str,
    as_of: date,
    lookback: int = pages.LOOKBACK_DAYS,
) -> dict[str, DataFrame]:
    """Write all `DASHBOARD_REPORTS` from one snapshot of the marts and return the written reports keyed by name.

    Each report is a table under ``output_path`` that is replaced atomically. Rows are written in display order and
    include a ``line_number`` for readers that do not preserve file order.
    """
    snapshot = get_last_complete_build(warehouse)
    published = {}
    for name, sort_keys in DASHBOARD_REPORTS.items():
        report_df = checkpoint(_build_report(snapshot, name, as_of, lookback))
        table = Table(warehouse.spark, f"{output_path}/{name}")
        table.replace(
            with_global_row_number(
                report_df, list(map(expr, sort_keys)), "line_number"
            )[0]
        )
        published[name] = table.read()
    return published
