"""End-to-end pipeline entry points for a scheduler."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, Row

from quotemill.jobs.checks import run_checks, run_quality_gate
from quotemill.jobs.loads import LoadSummary, run_backfill, load_last_week
from quotemill.jobs.marts import build_marts
from quotemill.jobs.runlog import logged_attempt
from quotemill.operators.indicators import DEFAULT_WINDOWS, Windows
from quotemill.sources.warehouse import INDICATORS, PERFORMANCE, PORTFOLIO, Warehouse

REFRESH_JOB = "daily_refresh"
SUCCESS = "SUCCESS"
CHECKS_FAILED = "CHECKS_FAILED"
GATE_FAILED = "GATE_FAILED"


@dataclass(frozen=True)
class RefreshSummary:
    """Status and metrics of a refresh run. Mart and check metrics are ``None`` if the quality gate failed."""

    run_date: date
    tickers_processed: int
    records_extracted: int
    validated_records: int
    validated_tickers: int
    indicator_rows: int | None = None
    performance_rows: int | None = None
    portfolio_rows: int | None = None
    strong_buys: int | None = None
    failed_checks: int | None = None
    status: str = GATE_FAILED
    gate_reason: str | None = None


def _count_rows(**dfs: DataFrame) -> dict[str, int]:
    """Return the row count of each DataFrame using a single query."""
    tagged_df = reduce(
        DataFrame.union,
        (df.selectExpr(f"'{name}' AS name") for name, df in dfs.items()),
    )
    return dict.fromkeys(dfs, 0) | dict(tagged_df.groupBy("name").count().collect())


def refresh_after_load(
    warehouse: Warehouse,
    run_date: date,
    load_summary: LoadSummary,
    windows: Windows = DEFAULT_WINDOWS,
) -> RefreshSummary:
    """Run the quality gate and, if it passes, rebuild the marts and run the data quality checks.

    A failed gate leaves the existing marts unchanged. Failed checks are reported but do not roll back the new marts.
    """
    gate_result = run_quality_gate(warehouse, run_date)
    summary = RefreshSummary(
        run_date,
        load_summary.tickers,
        load_summary.records,
        gate_result.record_count,
        gate_result.ticker_count,
    )
    if not gate_result.passed:
        return replace(summary, gate_reason=gate_result.reason)

    marts = build_marts(warehouse, run_date, windows)
    failed_count = sum(not check.passed for check in run_checks(warehouse))
    row_counts = _count_rows(
        indicator_rows=marts[INDICATORS],
        performance_rows=marts[PERFORMANCE],
        portfolio_rows=marts[PORTFOLIO],
        strong_buys=marts[PORTFOLIO].filter("recommendation = 'Strong Buy'"),
    )
    return replace(
        summary,
        **row_counts,
        failed_checks=failed_count,
        status=CHECKS_FAILED if failed_count else SUCCESS,
    )


def run_daily_refresh(
    warehouse: Warehouse,
    landing_path: str,
    run_date: date,
    windows: Windows = DEFAULT_WINDOWS,
    now: datetime | None = None,
) -> RefreshSummary:
    """Run the weekday pipeline: load prices, run the quality gate, rebuild the marts and run the checks.

    The run is logged as failed unless the marts were rebuilt.
    """
    with logged_attempt(warehouse, REFRESH_JOB, run_date) as attempt:
        load_summary = load_last_week(warehouse, landing_path, run_date, now)
        attempt.tickers, attempt.records = load_summary.tickers, load_summary.records
        summary = refresh_after_load(warehouse, run_date, load_summary, windows)
        if summary.status == GATE_FAILED:
            attempt.error = f"the bars were loaded, but the quality gate failed: {summary.gate_reason}"
    return summary


def bootstrap_warehouse(
    warehouse: Warehouse,
    landing_path: str,
    as_of: date,
    fallback: Sequence[str] = (),
    windows: Windows = DEFAULT_WINDOWS,
    now: datetime | None = None,
) -> list[Row]:
    """Create the tables, backfill prices, build the marts and return the check results. Skips the quality gate."""
    warehouse.create_missing_tables()
    run_backfill(warehouse, landing_path, as_of, fallback=fallback, now=now)
    build_marts(warehouse, as_of, windows)
    return run_checks(warehouse)
