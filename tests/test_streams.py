"""Test that streams match batch results regardless of micro-batch boundaries, ordering, duplicates and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from quotemill.jobs import marts
from quotemill.jobs.loads import NoActiveTickers
from quotemill.operators.constraints import apply_defaults
from quotemill.operators.indicators import Windows
from quotemill.plans import inputs
from quotemill.plans.catalog import QUERIES
from quotemill.plans.inputs import loaded_prices
from quotemill.plans.marts import FASTER_WINDOWS
from quotemill.sources.warehouse import (
    METADATA,
    PORTFOLIO,
    PRICES,
    REJECTED_PAYLOADS,
    RUN_LOG,
)
from quotemill.streaming import ingest, monitors, prices, ratings
from quotemill.streaming.runner import Pace
from tests.support import (
    NOW,
    RUN_DATE,
    assert_same_rows,
    column,
    compute_expected,
    make_extract,
    make_price_history,
    instrument,
    write_landing_files,
    opened_periods,
    make_response,
    collect_rows,
    stopped_before_commit,
    weekdays,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def ingest_and_read(warehouse, landing, pace):
    ingest.stream_ingest(warehouse, landing, pace, NOW)
    return loaded_prices(warehouse)


STREAMS = {
    "stream_ingest": ("quote_payloads", ingest_and_read),
    "stream_latest_prices": ("price_extracts", prices.stream_latest_prices),
    "stream_indicators": ("price_extracts", prices.stream_indicators),
    "stream_quality_windows": ("price_extracts", monitors.stream_quality_windows),
    "stream_run_durations": ("run_logs", monitors.stream_run_durations),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_despite_reordering_duplicates_and_crash(
    warehouse, awkward, tmp_path, name
):
    table_name, run_stream = STREAMS[name]
    warehouse.adopt(awkward, METADATA, *([PRICES] if name == "stream_ingest" else []))
    rows = pq.read_table(f"{awkward}/{table_name}.parquet")
    first_batch, second_batch, third_batch = (
        rows.take(indices)
        for indices in np.array_split(
            np.random.default_rng(3).permutation(len(rows)), 3
        )
    )

    landing = write_landing_files(tmp_path / "in", **{table_name: first_batch})
    run_stream(warehouse, landing, ONE_FILE_PER_BATCH)
    for batch in (second_batch, first_batch.slice(0, 10), third_batch):
        write_landing_files(landing, **{table_name: batch})
    with stopped_before_commit(2):
        run_stream(warehouse, landing, ONE_FILE_PER_BATCH)
    assert_same_rows(
        run_stream(warehouse, landing, ONE_FILE_PER_BATCH),
        compute_expected(awkward, name),
    )


def test_replayed_batch_is_logged_and_quarantined_once(warehouse, tmp_path):
    responses = [make_response(1, "A", {RUN_DATE: 5}), make_response(2, "A", None)]
    landing = write_landing_files(
        tmp_path / "in", stock_metadata=[instrument("A")], quote_payloads=responses
    )
    warehouse.adopt(landing, METADATA)

    def fail_after_load(_summary):
        raise OSError("stopped after the load")

    with pytest.raises(Exception, match="stopped after the load"):
        ingest.stream_ingest(warehouse, landing, after_load=fail_after_load)
    ingest.stream_ingest(warehouse, landing)
    assert [
        warehouse.read(name).count() for name in (PRICES, RUN_LOG, REJECTED_PAYLOADS)
    ] == [1, 1, 1]


def test_running_stream_processes_new_files(spark, warehouse, tmp_path):
    landing = write_landing_files(
        tmp_path / "in", price_extracts=[make_extract(1, "A", RUN_DATE, 1.0)]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            monitors.stream_quality_windows, warehouse, landing, Pace(every="1 second")
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            write_landing_files(
                landing, price_extracts=[make_extract(2, "B", RUN_DATE, None)]
            )
            query.processAllAvailable()
        finally:
            query.stop()
        [daily_metrics] = collect_rows(future.result())
    assert (daily_metrics["record_count"], daily_metrics["passed"]) == (2, False)


def test_ingest_raises_without_active_tickers(warehouse, tmp_path):
    with pytest.raises(NoActiveTickers):
        ingest.stream_ingest(
            warehouse, write_landing_files(tmp_path / "in", quote_payloads=[])
        )


def test_stream_recovers_from_quality_gate_failure_after_correction(
    warehouse, tmp_path
):
    yesterday = date(2024, 6, 26)
    landing = write_landing_files(
        tmp_path / "in",
        raw_stock_prices=make_price_history("A", [4, None], yesterday),
        stock_metadata=[instrument("A")],
        quote_payloads=[make_response(1, "A", {RUN_DATE: 6})],
    )
    warehouse.adopt(landing, PRICES, METADATA)
    assert ingest.stream_refresh(warehouse, landing, RUN_DATE).status == "GATE_FAILED"
    assert not warehouse.table(PORTFOLIO).exists

    write_landing_files(
        landing,
        quote_payloads=[
            make_response(2, "A", {yesterday: 5}, datetime(2024, 6, 26, 18))
        ],
    )
    assert ingest.stream_refresh(warehouse, landing, RUN_DATE).status == "SUCCESS"
    assert column(warehouse.read(PORTFOLIO), "return_1d") == [20]


def test_bar_invalidated_by_correction_is_removed_from_indicators(warehouse, tmp_path):
    monday = date(2024, 6, 24)
    tuesday = date(2024, 6, 25)
    first_batch = [
        make_extract(1, "A", monday, 4.0),
        make_extract(2, "A", tuesday, 6.0),
        make_extract(3, "B", monday, 1.0),
        make_extract(4, "C", monday, 2.0),
    ]
    landing = write_landing_files(tmp_path / "in", price_extracts=first_batch)
    assert column(prices.stream_indicators(warehouse, landing), "sma_20", "ticker") == [
        5,
        1,
        2,
    ]

    write_landing_files(
        landing,
        price_extracts=[
            make_extract(5, "A", tuesday, 6.0, high=1.0),
            make_extract(6, "B", monday, None),
        ],
    )
    indicator_rows = collect_rows(
        prices.stream_indicators(warehouse, landing), "ticker"
    )
    assert [(row["ticker"], row["date"], row["sma_20"]) for row in indicator_rows] == [
        ("A", monday, 4),
        ("C", monday, 2),
    ]


def test_batch_reads_older_partitions_only_for_tickers_that_need_them(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(prices, "COMPACT_EVERY", 2)
    *past_days, today = weekdays(500)
    first_batch = [
        make_extract(extract_id, "BUSY", day, 1.0)
        for extract_id, day in enumerate(past_days)
    ] + [make_extract(600, "RARE", past_days[0], 1.0)]
    landing = write_landing_files(tmp_path / "in", price_extracts=first_batch)
    prices.stream_indicators(warehouse, landing)

    with opened_periods() as partitions_read:
        prices.stream_indicators(
            warehouse,
            write_landing_files(
                landing, price_extracts=[make_extract(601, "BUSY", today, 51.0)]
            ),
        )
    assert min(partitions_read) == "2024-03-01"
    indicators_df = prices.stream_indicators(
        warehouse,
        write_landing_files(
            landing, price_extracts=[make_extract(602, "RARE", today, 5.0)]
        ),
    )
    assert column(indicators_df, "sma_50", "ticker") == [2, 3]


@pytest.mark.parametrize("name", ["stream_quality_windows", "stream_run_durations"])
def test_small_batch_reads_only_its_daily_state_partition(
    warehouse, given, tmp_path, name
):
    table_name, run_stream = STREAMS[name]
    rows = pq.read_table(f"{given}/{table_name}.parquet")
    run_stream(
        warehouse,
        write_landing_files(tmp_path / "in", **{table_name: rows.slice(1)}),
        ONE_FILE_PER_BATCH,
    )
    with opened_periods() as partitions_read, mock.patch.object(
        type(warehouse), "read"
    ):
        run_stream(
            warehouse,
            write_landing_files(tmp_path / "in", **{table_name: rows.slice(0, 1)}),
            ONE_FILE_PER_BATCH,
        )
    assert len(partitions_read) == 1


def test_rating_changes_match_portfolio_diff_before_and_after_stream(spark, given):
    def compute_ratings(bars_df):
        warehouse = inputs.create_scratch_warehouse(spark, given, METADATA)
        warehouse.table(PRICES).append(
            apply_defaults(bars_df, warehouse.table(PRICES).schema, NOW)
        )
        portfolio_df = marts.build_marts(warehouse, NOW.date(), FASTER_WINDOWS)[
            PORTFOLIO
        ]
        return {
            (row.ticker, rating): row[rating]
            for row in portfolio_df.collect()
            for rating in ratings.RATING_COLUMNS
        }

    old = compute_ratings(inputs.read_raw_prices(spark, given))
    new = compute_ratings(
        spark.createDataFrame(compute_expected(given, "stream_ingest"))
    )
    expected = [
        (*key, old.get(key), new.get(key))
        for key in sorted(old | new)
        if old.get(key) != new.get(key)
    ]
    assert (
        expected
        and sorted(QUERIES["stream_rating_changes"](spark, given).collect()) == expected
    )


def test_rating_change_reverted_by_later_run_is_removed(warehouse, tmp_path):
    landing = write_landing_files(
        tmp_path / "in",
        raw_stock_prices=make_price_history("A", [5, 5]),
        stock_metadata=[instrument("A")],
    )
    warehouse.adopt(landing, PRICES, METADATA)
    for response_id, (close, expected_changes) in enumerate(
        [(6, [("A", "trend_signal", "Neutral", "Bullish")]), (5, [])]
    ):
        write_landing_files(
            landing, quote_payloads=[make_response(response_id, "A", {RUN_DATE: close})]
        )
        assert (
            ratings.stream_rating_changes(
                warehouse, landing, RUN_DATE, windows=Windows(1, 2)
            ).collect()
            == expected_changes
        )
