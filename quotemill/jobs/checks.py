"""Jobs that run the quality gate and data quality checks, raising an exception to signal failure."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Row

from quotemill.operators import quality
from quotemill.sources.warehouse import INDICES, METADATA, PRICES, Warehouse


class QualityFailure(RuntimeError):
    """Raised when data fails validation. ``rows`` holds the quality gate result or the failed checks."""

    def __init__(self, message: str, rows: list[Row]):
        super().__init__(message)
        self.rows = rows


def run_quality_gate(warehouse: Warehouse, run_date: date) -> Row:
    """Return the quality gate's counts and pass/fail result, reading only the most recent monthly partitions."""
    recent_prices_df = warehouse.table(PRICES).read_since(
        run_date - timedelta(quality.GATE_DAYS)
    )
    return quality.quality_gate(recent_prices_df, run_date).collect()[0]


def run_checks(warehouse: Warehouse) -> list[Row]:
    """Run the declared data quality checks and return one result row per check."""
    return quality.quality_report(
        quality.checked_relations(warehouse.read(PRICES), warehouse.read(METADATA))
    ).collect()


def enforce_quality_gate(warehouse: Warehouse, run_date: date) -> Row:
    """Run the quality gate and raise `QualityFailure` if it fails."""
    gate_result = run_quality_gate(warehouse, run_date)
    if not gate_result.passed:
        raise QualityFailure(
            f"the quality gate for {run_date} failed: {gate_result.reason}",
            [gate_result],
        )
    return gate_result


def raise_for_failures(report: list[Row]) -> None:
    """Raise a `QualityFailure` listing every failed check in the report, if there are any."""
    if failed_checks := [row for row in report if not row.passed]:
        details = ", ".join(
            f"{row.table_name}.{row.column_name} {row.check_name} ({row.failures})"
            for row in failed_checks
        )
        raise QualityFailure(f"failed checks: {details}", failed_checks)


def enforce_checks(warehouse: Warehouse) -> list[Row]:
    """Run all checks to completion, then raise `QualityFailure` if any failed."""
    report = run_checks(warehouse)
    raise_for_failures(report)
    return report


def find_duplicate_keys(warehouse: Warehouse) -> DataFrame:
    """Return the duplicate keys in the price and index tables, plus a total row per table."""
    return quality.stored_key_check(warehouse.read(PRICES), warehouse.read(INDICES))


def enforce_unique_keys(warehouse: Warehouse) -> None:
    """Check the price and index tables, then raise `QualityFailure` if either has duplicate keys."""
    totals = (
        find_duplicate_keys(warehouse)
        .filter("series_name IS NULL AND date IS NULL")
        .collect()
    )
    if failed_tables := [row for row in totals if row.surplus_rows]:
        details = ", ".join(
            f"{row.table_name} ({row.surplus_rows})" for row in failed_tables
        )
        raise QualityFailure(f"rows that repeat a key: {details}", failed_tables)
