"""Per-ticker prices and indicators updated from streaming extracts. Late data is never dropped."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame

from quotemill.functions.sql import aliased_columns, with_columns
from quotemill.jobs.loads import upsert_extracts
from quotemill.operators.constraints import round_to_storage_precision
from quotemill.operators.indicators import DEFAULT_WINDOWS, latest_indicators
from quotemill.operators.merge import VERSION, extracts_to_deliveries
from quotemill.operators.ordering import get_latest_per_key
from quotemill.operators.staging import stg_stock_prices
from quotemill.session import checkpoint, materialize
from quotemill.sources.files import stream_table
from quotemill.sources.table import COMPACT_EVERY, Table
from quotemill.sources.warehouse import (
    CURRENT_INDICATORS,
    LATEST_BARS,
    METADATA,
    PRICES,
    Warehouse,
)
from quotemill.streaming.runner import AVAILABLE_NOW, Pace, replace_groups, run_stream

# The longest window of any published indicator, and the successive lookback periods searched to fill it.
WINDOW_BARS = DEFAULT_WINDOWS.long
LOOKBACK_DAYS = (100, 500)


def stream_latest_prices(
    warehouse: Warehouse, landing: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain the newest version of each ticker's latest bar. Return known instruments' bars with company names.

    The streaming aggregation holds one state row per ticker. Company names are joined at read time, so an instrument
    added later shows its bar immediately.
    """
    output_columns = ("date", "close", "volume", "adj_close", "fetched_at")
    extracts = stream_table(
        warehouse.spark, landing, "price_extracts", pace.files_per_batch
    )
    deliveries = extracts_to_deliveries(extracts).select(
        "ticker", *output_columns, "delivery_id"
    )

    def process_batch(updates: DataFrame, _batch_id: int) -> None:
        updates = checkpoint(round_to_storage_precision(updates).drop("delivery_id"))
        replace_groups(warehouse.table(LATEST_BARS), updates, updates, ["ticker"])

    run_stream(
        get_latest_per_key(deliveries, ["ticker"], ["date", *VERSION]),
        warehouse,
        LATEST_BARS,
        process_batch,
        pace,
    )
    return (
        warehouse.read(LATEST_BARS)
        .join(warehouse.read(METADATA), "ticker")
        .select("ticker", "company_name", *output_columns)
    )


def _read_recent_bars(prices: Table, tickers: DataFrame, newest: date) -> DataFrame:
    """Read at least the last `WINDOW_BARS` staged bars per ticker, if available. Scan older months only as needed."""
    bar_dfs, end_date = [], date.max
    for start_date in (
        *(
            date.fromordinal(max(2, newest.toordinal() - days))
            for days in LOOKBACK_DAYS
        ),
        date.min,
    ):
        bar_dfs.append(
            materialize(
                stg_stock_prices(
                    prices.read_since(start_date, end_date).join(
                        tickers, "ticker", "left_semi"
                    )
                )
            )
        )
        bars = reduce(DataFrame.union, bar_dfs)
        complete_tickers = (
            bars.groupBy("ticker").count().filter(f"count >= {WINDOW_BARS}")
        )
        tickers = materialize(tickers.join(complete_tickers, "ticker", "left_anti"))
        if start_date == date.min or tickers.isEmpty():
            return bars
        end_date = start_date - timedelta(1)


def _read_latest_revisions(table: Table) -> DataFrame:
    return get_latest_per_key(table.read(), ["ticker"], ["revision"]).filter(
        "date IS NOT NULL"
    )


def current_indicators(warehouse: Warehouse) -> DataFrame:
    """Return the latest output of `stream_indicators`, with one row per ticker that has valid bars."""
    return _read_latest_revisions(warehouse.table(CURRENT_INDICATORS)).drop("revision")


def stream_indicators(
    warehouse: Warehouse, landing: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Upsert each micro-batch into the price table and publish the latest indicators for its tickers.

    A correction can invalidate a bar and pull an arbitrarily old one back into the window, so the state is the full
    price table rather than a fixed number of closes. Each batch appends a new revision for its tickers, with a null
    tombstone row for any ticker that has no valid bars left. Periodic compaction drops older revisions.
    """

    def process_batch(extracts: DataFrame, _batch_id: int) -> None:
        if not upsert_extracts(warehouse, extracts):
            return
        output_table = warehouse.table(CURRENT_INDICATORS)
        latest_dates = materialize(
            extracts_to_deliveries(extracts)
            .groupBy("ticker")
            .agg(*aliased_columns(newest="max(date)"))
        )
        tickers = latest_dates.select("ticker")
        max_date = latest_dates.selectExpr("max(newest)").first()[0]
        bars = _read_recent_bars(warehouse.table(PRICES), tickers, max_date)
        updates = tickers.join(latest_indicators(bars), "ticker", "left")
        output_table.append(
            with_columns(updates, revision=str(output_table.commit + 1))
        )
        if output_table.commit % COMPACT_EVERY == 0:
            output_table.replace(_read_latest_revisions(output_table))

    extracts = stream_table(
        warehouse.spark, landing, "price_extracts", pace.files_per_batch
    )
    run_stream(extracts, warehouse, CURRENT_INDICATORS, process_batch, pace)
    return current_indicators(warehouse)
