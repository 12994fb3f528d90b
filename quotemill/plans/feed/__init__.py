"""Queries on landed feed data: quote responses and extract batches."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import loads
from quotemill.operators import feed, merge
from quotemill.operators.constraints import check_schema_contract
from quotemill.operators.staging import filter_date_range
from quotemill.plans import inputs
from quotemill.plans.inputs import RUN_DATE
from quotemill.sources import payloads
from quotemill.sources.warehouse import PRICES


def classify_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation status of each landed response and quarantine the rejected ones."""
    validated = payloads.validate_payloads(
        inputs.read_quote_payloads(spark, folder)
    ).drop("bars")
    return payloads.get_payload_statuses(
        loads.validate_and_quarantine(
            inputs.create_scratch_warehouse(spark, folder), validated
        )
    )


def parse_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the accepted responses into typed bars."""
    return payloads.parse_daily_payloads(inputs.read_quote_payloads(spark, folder))


def combine_batches(
    spark: SparkSession, folder: str, start: date | None = None, end: date = RUN_DATE
) -> DataFrame:
    """Union extract and payload bars under one schema, from ``start`` (default: a month before ``end``) to ``end``."""
    bars = merge.combine_batches(
        extract=inputs.read_extracts(spark, folder),
        payload=parse_payloads(spark, folder),
    )
    return filter_date_range(
        bars, start or end - timedelta(loads.MANUAL_LOOKBACK_DAYS), end
    )


def schema_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extracted values that violate the price table's schema contract."""
    return check_schema_contract(
        inputs.read_extracts(spark, folder), PRICES, ["extract_id", "batch_id"]
    )


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate bar keys in the extracts, with the number of versions of each."""
    return feed.duplicate_keys(inputs.read_extracts(spark, folder))


def price_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the version history of every extracted bar."""
    return feed.price_revisions(inputs.read_extracts(spark, folder))


def reconcile_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each ticker's stored bars against its latest extracts."""
    return feed.reconcile_extracts(
        inputs.read_extracts(spark, folder), inputs.read_raw_prices(spark, folder)
    )


def refetch_list(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the active tickers with no usable response on the run date."""
    statuses = payloads.classify_payloads(inputs.read_quote_payloads(spark, folder))
    return feed.refetch_list(
        statuses,
        inputs.read_active_instruments(spark, folder),
        inputs.read_raw_prices(spark, folder),
        run_date,
    )


def approx_feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of the tickers and bars received in each day's trailing week."""
    return feed.approx_feed_coverage(inputs.read_extracts(spark, folder))


def approx_heavy_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: tickers that account for over 1% of the feed, and therefore of the API quota."""
    return feed.approx_heavy_tickers(inputs.read_extracts(spark, folder))
