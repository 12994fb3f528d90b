"""Jobs that load the price table from landed quote responses and extract batches.

Every load validates its input, quarantines invalid rows, and rewrites only the affected monthly partitions in a single
commit. Loads are therefore atomic: an interrupted load writes either all of its bars or none.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.functions.sql import literal, aliased_columns, with_columns
from quotemill.jobs.checks import QualityFailure
from quotemill.jobs.runlog import LOAD_JOB, append_entries, logged_attempt, utc_now
from quotemill.operators import merge
from quotemill.operators.constraints import (
    apply_defaults,
    first_violation,
    get_rejected_rows,
    filter_valid_rows,
    with_known_ticker,
    round_to_storage_precision,
)
from quotemill.operators.quality import check_relationship
from quotemill.operators.skew import join_summary
from quotemill.operators.staging import active_instruments
from quotemill.session import checkpoint
from quotemill.sources import payloads
from quotemill.sources.files import scan_table
from quotemill.sources.schemas import BAR_KEY
from quotemill.sources.table import BY_MONTH, Partitioning
from quotemill.sources.warehouse import (
    METADATA,
    PRICES,
    REJECTED_EXTRACTS,
    REJECTED_PAYLOADS,
    Warehouse,
)

# Lookback window for each load type, in calendar days.
DAILY_LOOKBACK_DAYS = 7
MANUAL_LOOKBACK_DAYS = 30
BACKFILL_DAYS = 150

# Date range a response is allowed to update, as SQL expressions relative to its fetch time.
FETCH_WEEK_BOUNDS = (
    f"date_sub(date(fetched_at), {DAILY_LOOKBACK_DAYS})",
    "date(fetched_at)",
)

_DAILY_PARTITIONING = Partitioning("date", "day")

NO_ACTIVE_TICKERS_MESSAGE = "no instrument is active, so there is nothing to load"


class NoActiveTickers(RuntimeError):
    """Raised when a scheduled load finds no active tickers, which indicates a broken instrument dimension."""


@dataclass(frozen=True)
class LoadSummary:
    """Counts of requested tickers (with or without a response) and distinct incoming bars (changed or not)."""

    tickers: int
    records: int


def get_active_tickers(warehouse: Warehouse) -> DataFrame:
    """Return the active tickers, which scheduled loads process."""
    return active_instruments(warehouse.read(METADATA)).select("ticker")


def count_tickers_to_load(tickers_df: DataFrame) -> int:
    """Return the number of tickers to load, or raise `NoActiveTickers` if there are none."""
    if ticker_count := tickers_df.count():
        return ticker_count
    raise NoActiveTickers(NO_ACTIVE_TICKERS_MESSAGE)


def _build_tickers_df(
    warehouse: Warehouse, tickers: DataFrame | Sequence[str]
) -> DataFrame:
    """Return the distinct user-supplied tickers that satisfy the price table's constraints."""
    if not isinstance(tickers, DataFrame):
        tickers = warehouse.spark.createDataFrame(
            pa.table({"ticker": pa.array(list(tickers), pa.string())})
        )
    return filter_valid_rows(tickers.select("ticker"), PRICES).distinct()


def quarantine_rows(
    warehouse: Warehouse, table_name: str, rejected_df: DataFrame, key: str
) -> None:
    """Append rejected rows to a quarantine table, deduplicating on ``key`` across redeliveries and reruns.

    The lookup is limited to the incoming key range, so Parquet can skip older data as the table grows.
    """
    min_key, max_key = rejected_df.selectExpr(f"min({key})", f"max({key})").first()
    if min_key is not None:
        table = warehouse.table(table_name)
        existing_df = table.read().filter(
            f"{key} BETWEEN {literal(min_key)} AND {literal(max_key)}"
        )
        table.append(
            rejected_df.dropDuplicates([key]).join(existing_df, key, "left_anti")
        )


def validate_and_quarantine(warehouse: Warehouse, checked_df: DataFrame) -> DataFrame:
    """Checkpoint responses so they are parsed once, and quarantine rejected ones. Only those keep their raw body."""
    parsed_df = checkpoint(
        with_columns(checked_df, body=f"if(status = '{payloads.ACCEPTED}', NULL, body)")
    )
    quarantine_rows(
        warehouse,
        REJECTED_PAYLOADS,
        payloads.get_rejected_payloads(parsed_df),
        "payload_id",
    )
    return parsed_df


def _upsert_prices(
    warehouse: Warehouse, latest_df: DataFrame, now: datetime | None
) -> int:
    """Upsert deduplicated deliveries (one per bar) into the price table and return their count.

    Whole monthly partitions are rewritten, but only dates with incoming rows take part in the join.
    """
    latest_df = checkpoint(latest_df)
    if counts_by_day := _DAILY_PARTITIONING.count(latest_df):
        prices = warehouse.table(PRICES)
        is_affected = _DAILY_PARTITIONING.within(counts_by_day)
        months = {BY_MONTH.period_of(date.fromisoformat(day)) for day in counts_by_day}
        existing_df = prices.read(months)
        merged_df = merge.upsert_bars(
            existing_df.filter(is_affected),
            latest_df,
            prices.commit + 1,
            now or utc_now(),
        )
        prices.replace_periods(
            merged_df.unionByName(existing_df.filter(f"NOT ({is_affected})")), months
        )
    return sum(counts_by_day.values())


def load_responses(
    warehouse: Warehouse,
    responses_df: DataFrame,
    tickers_df: DataFrame,
    date_bounds: tuple[str, str],
    now: datetime | None = None,
) -> int:
    """Upsert the given tickers' bars within ``date_bounds``, an inclusive (start, end) pair of SQL expressions."""
    parsed_df = validate_and_quarantine(
        warehouse,
        payloads.filter_bars_by_date(
            payloads.validate_payloads(responses_df), *date_bounds
        ),
    )
    latest_df = merge.get_latest_deliveries(
        merge.to_deliveries(payloads.explode_bars(parsed_df), "payload_id")
    )
    return _upsert_prices(
        warehouse, latest_df.join(tickers_df, "ticker", "left_semi"), now
    )


def _load_landed(
    warehouse: Warehouse,
    landing_path: str,
    tickers_df: DataFrame,
    start_date: date,
    end_date: date,
    now: datetime | None,
) -> int:
    responses_df = scan_table(warehouse.spark, landing_path, "quote_payloads")
    return load_responses(
        warehouse,
        responses_df,
        tickers_df,
        (literal(start_date), literal(end_date)),
        now,
    )


def run_manual_load(
    warehouse: Warehouse,
    landing_path: str,
    tickers: DataFrame | Sequence[str],
    start_date: date,
    end_date: date,
    now: datetime | None = None,
    foreign_key: bool = False,
) -> int:
    """Load a date range for the given tickers, whether or not they are tracked.

    If ``foreign_key`` is set, any ticker missing from the dimension fails the whole load.
    """
    tickers = _build_tickers_df(warehouse, tickers)
    if foreign_key and (
        unknown_tickers := check_relationship(
            tickers, warehouse.read(METADATA), "ticker"
        ).take(1)
    ):
        raise QualityFailure(
            f"the dimension does not know {unknown_tickers[0].ticker}", unknown_tickers
        )
    return _load_landed(warehouse, landing_path, tickers, start_date, end_date, now)


def load_last_week(
    warehouse: Warehouse, landing_path: str, run_date: date, now: datetime | None = None
) -> LoadSummary:
    """Load the week up to ``run_date`` for the active tickers. Loading a whole week picks up recent corrections."""
    tickers_df = get_active_tickers(warehouse)
    start_date = run_date - timedelta(DAILY_LOOKBACK_DAYS)
    return LoadSummary(
        count_tickers_to_load(tickers_df),
        _load_landed(warehouse, landing_path, tickers_df, start_date, run_date, now),
    )


def incremental_load(
    warehouse: Warehouse, landing_path: str, run_date: date, now: datetime | None = None
) -> LoadSummary:
    """Run the daily incremental load and record it in the run log."""
    with logged_attempt(warehouse, LOAD_JOB, run_date) as attempt:
        summary = load_last_week(warehouse, landing_path, run_date, now)
        attempt.tickers, attempt.records = summary.tickers, summary.records
    return summary


def run_backfill(
    warehouse: Warehouse,
    landing_path: str,
    as_of: date,
    days: int = BACKFILL_DAYS,
    fallback: Sequence[str] = (),
    now: datetime | None = None,
) -> int:
    """Load ``days`` of history for the active tickers, or for the ``fallback`` tickers if none is active."""
    tickers_df = get_active_tickers(warehouse)
    if fallback and tickers_df.isEmpty():
        tickers_df = _build_tickers_df(warehouse, fallback)
    return _load_landed(
        warehouse, landing_path, tickers_df, as_of - timedelta(days), as_of, now
    )


def _apply_foreign_key_check(
    warehouse: Warehouse, df: DataFrame, foreign_key: bool
) -> DataFrame:
    return with_known_ticker(df, warehouse.read(METADATA)) if foreign_key else df


def _get_valid_extracts(
    warehouse: Warehouse, extracts_df: DataFrame, foreign_key: bool
) -> DataFrame:
    extracts_df = _apply_foreign_key_check(warehouse, extracts_df, foreign_key)
    quarantine_rows(
        warehouse,
        REJECTED_EXTRACTS,
        get_rejected_rows(extracts_df, PRICES),
        "extract_id",
    )
    return merge.extracts_to_deliveries(extracts_df)


def upsert_extracts(
    warehouse: Warehouse,
    extracts_df: DataFrame,
    now: datetime | None = None,
    foreign_key: bool = False,
) -> int:
    """Upsert extracts, keeping the latest version of each bar, and return the number of distinct bars.

    If ``foreign_key`` is set, bars whose ticker is missing from the dimension are also quarantined.
    """
    return _upsert_prices(
        warehouse,
        merge.get_latest_deliveries(
            _get_valid_extracts(warehouse, extracts_df, foreign_key)
        ),
        now,
    )


def load_batches_atomically(
    warehouse: Warehouse,
    extracts_df: DataFrame,
    now: datetime | None = None,
    foreign_key: bool = False,
) -> DataFrame:
    """Upsert extracts like `upsert_extracts`, but quarantine a whole batch if any of its rows is rejected.

    Returns one row per batch with its status, row counts, and metrics for the bars whose latest version it supplied.
    """
    extracts_df = _apply_foreign_key_check(warehouse, extracts_df, foreign_key)
    checked_df = with_columns(extracts_df, reason=first_violation(extracts_df, PRICES))
    is_unknown = "reason = 'ticker: unknown'"
    validation_metrics = aliased_columns(
        status="if(count(reason) = 0, 'SUCCESS', 'FAILED')",
        delivered_rows="count(*)",
        invalid_rows=f"count_if(NOT {is_unknown})",
        unknown_rows=f"count_if({is_unknown})",
    )
    validation_results_df = checked_df.select(
        "batch_id", "extract_id", "reason"
    ).distinct()
    batches_df = checkpoint(
        validation_results_df.groupBy("batch_id").agg(*validation_metrics)
    )
    checked_df = join_summary(
        checked_df,
        batches_df.select("batch_id", "status"),
        ["batch_id"],
        spread_by="extract_id",
    )
    rolled_back_df = with_columns(
        checked_df.filter("status = 'FAILED'"),
        reason="coalesce(reason, 'batch: rolled_back')",
    )
    quarantine_rows(warehouse, REJECTED_EXTRACTS, rolled_back_df, "extract_id")

    incoming_df = merge.to_deliveries(
        checked_df.filter("status = 'SUCCESS'"), "extract_id", "batch_id"
    )
    latest_df = checkpoint(merge.get_latest_deliveries(incoming_df))
    previous_commit = warehouse.table(PRICES).commit
    _upsert_prices(warehouse, latest_df, now)
    latest_keys_df = latest_df.select(*BAR_KEY, "batch_id")
    written_df = (
        warehouse.table(PRICES)
        .read(BY_MONTH.count(latest_keys_df))
        .join(latest_keys_df, list(BAR_KEY))
    )
    is_inserted = f"(inserted_in > {previous_commit}) IS TRUE"
    upsert_metrics = aliased_columns(
        inserted_bars=f"count_if({is_inserted})",
        updated_bars=f"count_if(NOT {is_inserted})",
        close_sum="sum(CAST(close AS DECIMAL(28, 4)))",
    )
    return batches_df.join(
        written_df.groupBy("batch_id").agg(*upsert_metrics), "batch_id", "left"
    ).fillna(0, ["inserted_bars", "updated_bars"])


def insert_missing_bars(
    warehouse: Warehouse,
    extracts_df: DataFrame,
    now: datetime | None = None,
    foreign_key: bool = False,
) -> int:
    """Insert the earliest delivered version of each bar missing from the price table and return the inserted count."""
    prices = warehouse.table(PRICES)
    incoming_df = _get_valid_extracts(warehouse, extracts_df, foreign_key)
    missing_df = merge.find_missing_rows(
        prices.read(BY_MONTH.count(incoming_df)), incoming_df, BAR_KEY, merge.VERSION
    )
    missing_df = checkpoint(round_to_storage_precision(missing_df))
    counts_by_month = BY_MONTH.count(missing_df)
    if counts_by_month:
        next_commit = str(prices.commit + 1)
        inserts_df = with_columns(
            missing_df, inserted_in=next_commit, written_in=next_commit
        )
        prices.append(
            apply_defaults(
                inserts_df, prices.schema, now or utc_now(), merge.BAR_IDENTITY
            ),
            counts_by_month,
        )
    return sum(counts_by_month.values())


def audit_landed_responses(warehouse: Warehouse, landing_path: str) -> DataFrame:
    """Log how many bars a daily load could ingest for each fetch date, and return the new run log entries."""
    responses_df = scan_table(warehouse.spark, landing_path, "quote_payloads")
    tickers_df = get_active_tickers(warehouse)
    ticker_count = tickers_df.count()

    fetch_date_expr = "date(fetched_at) AS execution_date"
    bars_df = payloads.explode_bars(
        payloads.filter_bars_by_date(
            payloads.validate_payloads(responses_df), *FETCH_WEEK_BOUNDS
        )
    )
    bar_keys_df = (
        bars_df.selectExpr(fetch_date_expr, *BAR_KEY)
        .distinct()
        .join(tickers_df, "ticker", "left_semi")
    )
    # Add a zero-count row per response so that dates with no valid bars are still logged.
    bar_counts_df = bar_keys_df.selectExpr("execution_date", "1 AS bars").union(
        responses_df.selectExpr(fetch_date_expr, "0")
    )
    entries_df = with_columns(
        bar_counts_df.groupBy("execution_date").agg(
            *aliased_columns(records_processed="sum(bars)")
        ),
        job_name=literal(LOAD_JOB),
        status=literal("SUCCESS" if ticker_count else "FAILED"),
        tickers_processed=literal(ticker_count),
        error_message=literal(None if ticker_count else NO_ACTIVE_TICKERS_MESSAGE),
    )
    return append_entries(warehouse, entries_df)
