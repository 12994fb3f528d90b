"""Test multi-step jobs against the results of running each step's query in sequence."""

from datetime import date

import pyarrow.compute as pc
import pytest

from quotemill.jobs import checks, loads, marts, refresh
from quotemill.operators.indicators import Windows, fct_technical_indicators
from quotemill.operators.staging import stg_stock_prices
from quotemill.plans.catalog import QUERIES
from quotemill.sources.warehouse import (
    INDICATORS,
    MARTS,
    METADATA,
    PRICES,
    RUN_LOG,
    Warehouse,
)
from tests.support import (
    NOW,
    RUN_DATE,
    to_price_table,
    assert_same_rows,
    column,
    compute_expected,
    make_extract,
    make_df,
    make_price_history,
    create_input_folder,
    instrument,
    make_response,
    collect_rows,
    stopped_before_commit,
    weekdays,
)

YESTERDAY = date(2024, 6, 26)


def test_incremental_indicators_reports_exactly_the_changed_rows(spark, folder):
    def compute_indicators_by_key(**tables):
        return {
            (row["ticker"], row["date"]): row
            for row in collect_rows(
                compute_expected(folder, "technical_indicators", **tables)
            )
        }

    old = compute_indicators_by_key()
    new = compute_indicators_by_key(
        raw_stock_prices=to_price_table(compute_expected(folder, "incremental_load"))
    )
    expected = {
        key: {
            **row,
            "change_type": (
                "inserted"
                if key not in old
                else "deleted" if key not in new else "updated"
            ),
        }
        for key, row in {**old, **new}.items()
        if old.get(key) != new.get(key)
    }
    changes = collect_rows(QUERIES["incremental_indicators"](spark, folder))
    assert len(changes) == len(expected)
    assert {(row["ticker"], row["date"]): row for row in changes} == expected


@pytest.mark.parametrize("size", ["small", "as_if_large"])
def test_incremental_indicator_update_matches_full_rebuild(
    spark, warehouse, tmp_path, request, size
):
    if size != "small":
        request.getfixturevalue(size)
    closes = [10 + n % 7 for n in range(300)]
    days = weekdays(300)
    windows = Windows(5, 15, 10, 3)
    bars = [row for ticker in "ABC" for row in make_price_history(ticker, closes)]
    warehouse.adopt(create_input_folder(tmp_path / "in", raw_stock_prices=bars), PRICES)

    def recompute_indicators():
        return fct_technical_indicators(
            stg_stock_prices(warehouse.read(PRICES)), RUN_DATE, windows
        )

    marts.build_indicators(warehouse, RUN_DATE, windows)
    corrected_bar = make_extract(1, "A", days[20], 99.0)
    invalid_bar = make_extract(2, "B", days[280], 5.0, high=1.0)
    duplicate_bar = make_extract(3, "C", days[0], 10.0)
    new_bar = make_extract(4, "D", days[100], 1.0)
    for batch in ([corrected_bar, duplicate_bar], [invalid_bar, new_bar]):
        loads.upsert_extracts(warehouse, make_df(spark, "price_extracts", batch))

    changes = collect_rows(marts.update_indicators(warehouse))
    change_types = {(row["ticker"], row["change_type"]) for row in changes}
    assert change_types == {
        ("A", "updated"),
        ("B", "deleted"),
        ("B", "updated"),
        ("D", "inserted"),
    }
    assert max(row["date"] for row in changes if row["ticker"] == "A") == days[219]
    assert_same_rows(warehouse.read(INDICATORS), recompute_indicators())
    assert marts.update_indicators(warehouse).isEmpty()


def make_healthy_warehouse(spark, path):
    landing = create_input_folder(
        path / "in",
        raw_stock_prices=make_price_history("A", range(10, 40), YESTERDAY),
        stock_metadata=[instrument("A")],
        quote_payloads=[make_response(1, "A", {YESTERDAY: 38, RUN_DATE: 41})],
    )
    warehouse = Warehouse(spark, str(path / "warehouse"))
    warehouse.adopt(landing, PRICES, METADATA)
    return warehouse, landing


def snapshot_tables(warehouse, table_names=(PRICES, *MARTS)):
    return {
        name: sorted(map(repr, collect_rows(warehouse.read(name).drop("id"))))
        for name in table_names
    }


@pytest.fixture(scope="module")
def undisturbed(spark, tmp_path_factory):
    warehouse, landing = make_healthy_warehouse(
        spark, tmp_path_factory.mktemp("undisturbed")
    )
    summary = refresh.run_daily_refresh(warehouse, landing, RUN_DATE, now=NOW)
    assert (summary.status, summary.indicator_rows, summary.portfolio_rows) == (
        "SUCCESS",
        31,
        1,
    )
    return summary, snapshot_tables(warehouse)


@pytest.mark.parametrize("commit", [2, 3, 4, 5, 6])
def test_retried_refresh_matches_uninterrupted_run(
    spark, tmp_path, undisturbed, commit
):
    warehouse, landing = make_healthy_warehouse(spark, tmp_path)
    with stopped_before_commit(commit):
        refresh.run_daily_refresh(warehouse, landing, RUN_DATE, now=NOW)
    assert (
        refresh.run_daily_refresh(warehouse, landing, RUN_DATE, now=NOW),
        snapshot_tables(warehouse),
    ) == undisturbed


def test_quality_gate_failure_keeps_loaded_bars_and_existing_marts(spark, tmp_path):
    warehouse, landing = make_healthy_warehouse(spark, tmp_path)
    marts.build_marts(warehouse, YESTERDAY)
    marts_before = snapshot_tables(warehouse, MARTS)
    loads.upsert_extracts(
        warehouse,
        make_df(spark, "price_extracts", [make_extract(1, "B", YESTERDAY, None)]),
    )

    summary = refresh.run_daily_refresh(warehouse, landing, RUN_DATE)
    assert (summary.status, summary.gate_reason, summary.indicator_rows) == (
        "GATE_FAILED",
        "null_close",
        None,
    )
    assert warehouse.read(PRICES).count() == 32
    assert snapshot_tables(warehouse, MARTS) == marts_before
    assert column(warehouse.read(RUN_LOG), "status", "created_at") == [
        "RUNNING",
        "FAILED",
    ]

    with pytest.raises(checks.QualityFailure, match="null_close"):
        checks.enforce_quality_gate(warehouse, RUN_DATE)
    with pytest.raises(
        checks.QualityFailure, match=r"raw_stock_prices.close not_null \(1\)"
    ):
        checks.enforce_checks(warehouse)


def test_checks_detect_null_and_duplicate_keys(warehouse, tmp_path):
    bars = [{"id": "twice", "ticker": "A", "date": RUN_DATE, "close": 1}] * 2 + [
        {"id": None}
    ] * 2
    metadata_rows = [
        instrument("A"),
        instrument("A"),
        instrument("B"),
        instrument("B", is_active=False),
        instrument(None),
    ]
    warehouse.adopt(
        create_input_folder(
            tmp_path / "in", raw_stock_prices=bars, stock_metadata=metadata_rows
        ),
        PRICES,
        METADATA,
    )
    failures = {
        row[:3]: row.failures for row in checks.run_checks(warehouse) if not row.passed
    }
    assert failures == {
        **{(PRICES, name, "not_null"): 2 for name in ("id", "ticker", "date", "close")},
        (PRICES, "id", "unique"): 1,
        (METADATA, "ticker", "not_null"): 1,
        (METADATA, "ticker", "unique"): 2,
        ("stg_stock_metadata", "ticker", "not_null"): 1,
        ("stg_stock_metadata", "ticker", "unique"): 1,
    }
