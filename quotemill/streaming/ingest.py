"""Streaming ingestion of quote responses.

The price table is the only state these streams keep. Each stored bar records its source response, so a late or
replayed response cannot overwrite a newer one, and no watermark is needed to drop late data.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame

from quotemill.jobs.loads import (
    FETCH_WEEK_BOUNDS,
    LoadSummary,
    get_active_tickers,
    count_tickers_to_load,
    load_responses,
)
from quotemill.jobs.refresh import RefreshSummary, refresh_after_load
from quotemill.jobs.runlog import append_batch_entry, utc_now
from quotemill.operators.indicators import DEFAULT_WINDOWS, Windows
from quotemill.sources.files import stream_table
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.runner import AVAILABLE_NOW, Pace, run_stream

INGEST_STREAM = "stream_ingest"


def stream_ingest(
    warehouse: Warehouse,
    landing: str,
    pace: Pace = AVAILABLE_NOW,
    now: datetime | None = None,
    after_load: Callable[[LoadSummary], None] | None = None,
) -> None:
    """Upsert active tickers' bars from the week before each response was fetched, logging one entry per micro-batch."""
    count_tickers_to_load(get_active_tickers(warehouse))

    def load_batch(responses: DataFrame, batch_id: int) -> None:
        tickers = get_active_tickers(warehouse)
        summary = LoadSummary(
            count_tickers_to_load(tickers),
            load_responses(warehouse, responses, tickers, FETCH_WEEK_BOUNDS, now),
        )
        append_batch_entry(
            warehouse,
            INGEST_STREAM,
            batch_id,
            execution_date=(now or utc_now()).date(),
            status="SUCCESS",
            records_processed=summary.records,
            tickers_processed=summary.tickers,
        )
        if after_load:
            after_load(summary)

    responses = stream_table(
        warehouse.spark, landing, "quote_payloads", pace.files_per_batch
    )
    run_stream(responses, warehouse, INGEST_STREAM, load_batch, pace)


def stream_refresh(
    warehouse: Warehouse,
    landing: str,
    run_date: date | None = None,
    pace: Pace = AVAILABLE_NOW,
    windows: Windows = DEFAULT_WINDOWS,
    now: datetime | None = None,
    after_refresh: Callable[[RefreshSummary], None] | None = None,
) -> RefreshSummary:
    """Run the quality gate, mart refresh and checks after each micro-batch load. Return the last refresh summary.

    A quality gate failure leaves the existing marts in place and does not stop the stream, since a later batch may
    correct the data. If ``run_date`` is omitted, each batch uses the current UTC date.
    """
    last_summary: RefreshSummary | None = None

    def refresh(load_summary: LoadSummary) -> None:
        nonlocal last_summary
        last_summary = refresh_after_load(
            warehouse, run_date or utc_now().date(), load_summary, windows
        )
        if after_refresh:
            after_refresh(last_summary)

    stream_ingest(warehouse, landing, pace, now, after_load=refresh)
    if last_summary is None:
        refresh(
            LoadSummary(count_tickers_to_load(get_active_tickers(warehouse)), records=0)
        )
    return last_summary
