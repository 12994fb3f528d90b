"""Feed audits: duplicates, revisions, reconciliation with the stored bars, and tickers to refetch.

The feed can be heavily skewed towards one ticker or even one bar. Rows are therefore pre-aggregated before each
shuffle, and hot keys are spread across many tasks wherever a key's rows must be sorted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from quotemill.functions.sql import (
    case_when,
    literal,
    aliased_columns,
    struct,
    with_columns,
)
from quotemill.operators.constraints import round_to_storage_precision
from quotemill.operators.merge import (
    VERSION,
    extracts_to_deliveries,
    get_latest_deliveries,
)
from quotemill.operators.ordering import sort_into_range_partitions
from quotemill.operators.quality import GATE_DAYS
from quotemill.operators.skew import salt
from quotemill.operators.staging import filter_since
from quotemill.session import checkpoint
from quotemill.sources.payloads import ACCEPTED
from quotemill.sources.schemas import BAR_KEY, BAR_VALUE_COLUMNS

# A sketch of 2**14 hashes counts exactly up to that number and has a standard error of 0.8 percent beyond.
SKETCH_BITS = 14

_HAS_KEY = "ticker IS NOT NULL AND date IS NOT NULL"
_SLICE = [*BAR_KEY, "_slice"]


def duplicate_keys(extracts: DataFrame) -> DataFrame:
    """Return keys delivered more than once. A ``value_count`` above 1 indicates a conflict, not an exact duplicate."""
    deliveries = (
        extracts.filter(_HAS_KEY)
        .groupBy("extract_id", "batch_id", *BAR_KEY, *BAR_VALUE_COLUMNS)
        .count()
    )
    count_exprs = aliased_columns(
        row_count="sum(count)",
        delivery_count="count(*)",
        batch_count="count(DISTINCT batch_id)",
        value_count=f"count(DISTINCT {struct(BAR_VALUE_COLUMNS)})",
    )
    return deliveries.groupBy(*BAR_KEY).agg(*count_exprs).filter("row_count > 1")


def _get_slice_boundaries(runs: DataFrame) -> DataFrame:
    """Compute the boundary state needed to merge a key's runs across range partitions. Most keys span only one."""
    partition_stats = runs.groupBy(*_SLICE).agg(
        *aliased_columns(
            size="max(size)",
            runs="count(*)",
            first_bar="min_by(bar, run)",
            last_bar="max_by(bar, run)",
            first="min(struct(position, fetched_at))",
            second="min(struct(position, fetched_at)) FILTER (WHERE run > 1)",
        )
    )
    ordered_window = "OVER (PARTITION BY ticker, date ORDER BY _slice)"
    following_window = "OVER (PARTITION BY ticker, date ORDER BY _slice DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    partition_offsets = with_columns(
        partition_stats,
        continues=f"first_bar <=> lag(last_bar) {ordered_window}",
        rows_before=f"sum(size) {ordered_window} - size",
    )
    first_new_run = "if(continues, second, first)"
    end_position = "1 + sum(size) OVER (PARTITION BY ticker, date)"
    next_position = f"coalesce(min(rows_before + {first_new_run}.position) {following_window}, {end_position})"
    return partition_offsets.selectExpr(
        *_SLICE,
        "continues",
        f"sum(runs - int(continues)) {ordered_window} - runs AS versions_before",
        f"min({first_new_run}.fetched_at) {following_window} AS next_time",
        f"{next_position} - rows_before AS next_position",
    )


def price_revisions(extracts: DataFrame) -> DataFrame:
    """Build each bar's version history with validity intervals. Reverting to earlier values creates a new version.

    Deliveries are sorted into evenly sized range partitions (slices) to spread hot keys. Runs of equal values are
    detected within each partition, and a run that crosses a partition boundary is then merged into a single version.
    """
    deliveries = round_to_storage_precision(extracts_to_deliveries(extracts).distinct())
    partitioned = sort_into_range_partitions(
        deliveries.selectExpr(
            *BAR_KEY, *VERSION, f"{struct(BAR_VALUE_COLUMNS)} AS bar"
        ),
        BAR_KEY + VERSION,
    )
    partition_clause = f"PARTITION BY {', '.join(_SLICE)}"
    ordered_window = f"OVER ({partition_clause} ORDER BY _row)"
    numbered = with_columns(
        partitioned,
        position=f"row_number() {ordered_window}",
        previous=f"lag(bar) {ordered_window}",
        size=f"count(*) OVER ({partition_clause})",
    )
    runs = with_columns(
        numbered.filter("NOT (bar <=> previous)"),
        run=f"row_number() {ordered_window}",
        following=f"lead(struct(position, fetched_at)) {ordered_window}",
    )
    versions = runs.join(_get_slice_boundaries(runs), _SLICE).filter(
        "run > 1 OR NOT continues"
    )
    return versions.selectExpr(
        *BAR_KEY,
        "versions_before + run AS version_number",
        "bar.*",
        "fetched_at AS valid_from",
        "coalesce(following.fetched_at, next_time) AS valid_to",
        "coalesce(following.position, next_position) - position AS deliveries",
    )


def reconcile_extracts(extracts: DataFrame, raw_bars: DataFrame) -> DataFrame:
    """Count, per ticker, the latest delivered bars that match, differ from or are missing from the stored bars."""
    latest_deliveries = get_latest_deliveries(extracts_to_deliveries(extracts))
    delivered = latest_deliveries.selectExpr(
        *BAR_KEY, f"{struct(BAR_VALUE_COLUMNS)} AS delivered"
    )
    min_date = extracts.selectExpr("min(date)").first()[0]
    stored = filter_since(raw_bars, min_date).selectExpr(
        *BAR_KEY, f"{struct(BAR_VALUE_COLUMNS)} AS stored"
    )
    state_expr = case_when(
        {"missing": "stored IS NULL", "equal": "stored = delivered"}, "different"
    )
    compared = with_columns(
        delivered.join(stored, list(BAR_KEY), "left"), state=state_expr
    )
    return compared.groupBy("ticker").agg(
        *aliased_columns(
            **{
                f"{state}_bars": f"count_if(state = '{state}')"
                for state in ("equal", "different", "missing")
            },
            first_mismatch="min(date) FILTER (WHERE state <> 'equal')",
            last_mismatch="max(date) FILTER (WHERE state <> 'equal')",
        )
    )


def refetch_list(
    payload_statuses: DataFrame,
    instruments: DataFrame,
    raw_bars: DataFrame,
    run_date: date,
) -> DataFrame:
    """Return the instruments with no accepted response on ``run_date``, with a summary of their response history.

    Counting failures since the last success requires a join back to the responses, which is salted to handle skew.
    """
    responses = checkpoint(
        payload_statuses.selectExpr(
            "ticker",
            f"{salt(payload_statuses, 'payload_id')} AS salt",
            "struct(fetched_at, payload_id, status) AS response",
            f"status = '{ACCEPTED}' AS ok",
        )
    )
    last_successes = responses.groupBy("ticker", "salt").agg(
        *aliased_columns(last_ok="max(response) FILTER (WHERE ok)")
    )
    last_successes = with_columns(
        last_successes, last_ok="max(last_ok) OVER (PARTITION BY ticker)"
    )
    response_stats = (
        responses.join(last_successes, ["ticker", "salt"])
        .groupBy("ticker")
        .agg(
            *aliased_columns(
                last_status="max(response).status",
                last_ok_at="max(last_ok.fetched_at)",
                failures="count_if(last_ok IS NULL OR response > last_ok)",
                answered=f"any(ok AND date(response.fetched_at) = {literal(run_date)})",
            )
        )
    )
    last_stored_dates = raw_bars.groupBy("ticker").agg(
        *aliased_columns(last_stored_date="max(date)")
    )
    refetch_tickers = (
        instruments.select("ticker")
        .join(response_stats, "ticker", "left")
        .filter("answered IS NOT TRUE")
    )
    return refetch_tickers.join(last_stored_dates, "ticker", "left").selectExpr(
        "ticker",
        "last_status",
        "last_ok_at",
        "coalesce(failures, 0) AS failures_since",
        "last_stored_date",
    )


def approx_feed_coverage(
    extracts: DataFrame, lookback_days: int = GATE_DAYS
) -> DataFrame:
    """Count rows and estimate distinct tickers and bars over each fetch date and the preceding ``lookback_days``.

    Rows are aggregated into daily sketches, and only the sketches are replicated across the rolling windows. Theta
    sketches retain the smallest hashes, so estimates are unaffected by duplicates or row order.
    """
    daily_sketches = (
        extracts.filter(_HAS_KEY)
        .groupBy(*aliased_columns(day="date(fetched_at)"))
        .agg(
            *aliased_columns(
                row_count="count(*)",
                tickers=f"theta_sketch_agg(xxhash64(ticker), {SKETCH_BITS})",
                bars=f"theta_sketch_agg(xxhash64(ticker, date), {SKETCH_BITS})",
            )
        )
    )
    exploded = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {lookback_days:d})) AS age"
    )
    window_stats = exploded.groupBy(
        *aliased_columns(fetch_date="date_add(day, age)")
    ).agg(
        *aliased_columns(
            row_count="sum(row_count)",
            approx_tickers=f"theta_sketch_estimate(theta_union_agg(tickers, {SKETCH_BITS}))",
            approx_bars=f"theta_sketch_estimate(theta_union_agg(bars, {SKETCH_BITS}))",
            fetched="min(age) = 0",
        )
    )
    return window_stats.filter("fetched").drop("fetched")


def approx_heavy_tickers(extracts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the heavy hitters: tickers that account for more than ``min_share`` of the rows.

    A frequent-items sketch yields at most ``2 / min_share`` candidates with no false negatives. A second scan counts
    only those candidates, which avoids shuffling a count for every ticker.
    """
    tickers = extracts.filter("ticker IS NOT NULL").select("ticker")
    candidates = tickers.freqItems(["ticker"], min_share / 2).collect()[0][0]
    is_candidate = f"ticker IN ({', '.join(map(literal, candidates or [None]))})"
    counts = tickers.groupBy(
        *aliased_columns(ticker=f"if({is_candidate}, ticker, NULL)")
    ).agg(*aliased_columns(approx_rows="count(*)"))
    summary = counts.selectExpr(
        "collect_list(struct(ticker, approx_rows)) AS counts",
        "sum(approx_rows) AS total_rows",
    )
    is_heavy_hitter = f"ticker IS NOT NULL AND approx_rows > {min_share} * total_rows"
    return summary.selectExpr("inline(counts)", "total_rows").filter(is_heavy_hitter)
