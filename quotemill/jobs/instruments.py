"""Jobs that maintain the instrument dimension."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from quotemill.jobs.loads import (
    BACKFILL_DAYS,
    get_active_tickers,
    run_manual_load,
    quarantine_rows,
)
from quotemill.jobs.marts import build_marts
from quotemill.jobs.runlog import utc_now
from quotemill.operators.constraints import (
    apply_defaults,
    get_rejected_rows,
    filter_valid_rows,
)
from quotemill.operators.indicators import DEFAULT_WINDOWS, Windows
from quotemill.operators.merge import find_missing_rows, exclude_keys
from quotemill.operators.ordering import get_latest_per_key
from quotemill.session import checkpoint
from quotemill.sources.table import BY_MONTH
from quotemill.sources.warehouse import METADATA, PRICES, REJECTED_REQUESTS, Warehouse


def filter_requests_by_action(requests_df: DataFrame, action: str) -> DataFrame:
    """Return the requests whose type exactly matches ``action`` (``add`` or ``delete``)."""
    return requests_df.filter(requests_df.request_type == action)


def init_warehouse(
    warehouse: Warehouse, requests_df: DataFrame, now: datetime | None = None
) -> None:
    """Create any missing base tables and insert the requested instruments.

    The earliest valid request per ticker is used. Existing tickers are left unchanged, even if inactive.
    """
    warehouse.create_missing_tables()
    add_requests_df = filter_requests_by_action(requests_df, "add")
    quarantine_rows(
        warehouse,
        REJECTED_REQUESTS,
        get_rejected_rows(add_requests_df, METADATA),
        "request_id",
    )
    dimension = warehouse.table(METADATA)
    new_instruments_df = find_missing_rows(
        dimension.read(),
        filter_valid_rows(add_requests_df, METADATA),
        ["ticker"],
        ["requested_at", "request_id"],
    )
    dimension.append(
        apply_defaults(new_instruments_df, dimension.schema, now or utc_now())
    )


def cascade_delete(warehouse: Warehouse, tickers_df: DataFrame) -> None:
    """Delete instruments and their bars, ignoring tickers that are not in the dimension.

    Bars are deleted first. If the job fails midway, the instruments still exist and a rerun completes the delete.
    """
    dimension = warehouse.table(METADATA)
    prices = warehouse.table(PRICES)
    delete_keys_df = checkpoint(
        tickers_df.select("ticker")
        .distinct()
        .join(dimension.read(), "ticker", "left_semi")
    )
    if months := BY_MONTH.count(
        prices.read().join(delete_keys_df, "ticker", "left_semi")
    ):
        prices.replace_periods(
            exclude_keys(prices.read(months), delete_keys_df, ["ticker"]), months
        )
    dimension.replace(exclude_keys(dimension.read(), delete_keys_df, ["ticker"]))


def watchlist_refresh(
    warehouse: Warehouse,
    landing_path: str,
    requests_df: DataFrame,
    as_of: date,
    windows: Windows = DEFAULT_WINDOWS,
    now: datetime | None = None,
) -> None:
    """Apply the latest request per ticker, backfill the requested tickers that end up active, and rebuild the marts.

    The backfill is driven by the requests rather than the rows this run inserted, so a failed run is safe to retry.
    """
    supported_requests_df = requests_df.filter("request_type IN ('add', 'delete')")
    latest_requests_df = checkpoint(
        get_latest_per_key(
            supported_requests_df, ["ticker"], ["requested_at", "request_id"]
        )
    )
    init_warehouse(warehouse, latest_requests_df, now)
    cascade_delete(warehouse, filter_requests_by_action(latest_requests_df, "delete"))
    backfill_tickers_df = get_active_tickers(warehouse).join(
        filter_requests_by_action(latest_requests_df, "add"), "ticker", "left_semi"
    )
    run_manual_load(
        warehouse,
        landing_path,
        backfill_tickers_df,
        as_of - timedelta(BACKFILL_DAYS),
        as_of,
        now,
    )
    build_marts(warehouse, as_of, windows)
