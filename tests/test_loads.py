import uuid
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from quotemill.jobs import instruments, loads
from quotemill.operators.constraints import apply_defaults
from quotemill.operators.merge import insert_missing
from quotemill.sources.schemas import SCHEMAS
from quotemill.sources.warehouse import (
    BASE_TABLES,
    METADATA,
    PRICES,
    REJECTED_EXTRACTS,
    REJECTED_PAYLOADS,
    REJECTED_REQUESTS,
    RUN_LOG,
)
from tests.support import (
    NOW,
    RUN_DATE,
    bar,
    column,
    make_extract,
    make_df,
    create_input_folder,
    instrument,
    make_response,
    collect_rows,
    stopped_before_commit,
)

YESTERDAY, WEEK_AGO, TOO_OLD, JANUARY = (
    RUN_DATE - timedelta(days) for days in (1, 7, 8, 150)
)
CREATED = datetime(2024, 1, 1)


def set_up_warehouse(warehouse, tmp_path, active=True):
    closes = dict.fromkeys(
        [JANUARY - timedelta(1), JANUARY, TOO_OLD, WEEK_AGO, YESTERDAY, RUN_DATE], 20
    )
    landing_dir = create_input_folder(
        tmp_path / "in",
        raw_stock_prices=[
            bar("A", day, 10, id=f"stored {day}", created_at=CREATED)
            for day in (JANUARY, TOO_OLD, YESTERDAY)
        ],
        stock_metadata=[
            instrument("A", is_active=active),
            instrument("OFF", is_active=False),
        ],
        quote_payloads=[
            make_response(1, "A", closes),
            make_response(2, "A", {RUN_DATE: 21}),
            make_response(3, "A", {RUN_DATE: 19}, datetime(2024, 6, 27, 9)),
            make_response(4, "OFF", closes),
            *[make_response(5, "A", '{"Note": "slow down"}')] * 2,
        ],
        run_logs=[
            {
                "id": "earlier",
                "job_name": "old",
                "execution_date": JANUARY,
                "status": "SUCCESS",
                "records_processed": 4,
            }
        ],
    )
    warehouse.adopt(landing_dir, PRICES, METADATA)
    return landing_dir


def read_closes(warehouse):
    return {
        (row["ticker"], row["date"]): row["close"]
        for row in collect_rows(warehouse.read(PRICES))
    }


def read_run_log(warehouse):
    return [
        (row["status"], row["records_processed"])
        for row in collect_rows(warehouse.read(RUN_LOG), "created_at")
    ]


AFTER_DAILY_LOAD = {
    ("A", JANUARY): 10,
    ("A", TOO_OLD): 10,
    ("A", WEEK_AGO): 20,
    ("A", YESTERDAY): 20,
    ("A", RUN_DATE): 21,
}


def test_incremental_load_upserts_and_quarantines_idempotently_and_logs_each_run(
    warehouse, tmp_path
):
    landing_dir = set_up_warehouse(warehouse, tmp_path)
    assert loads.incremental_load(
        warehouse, landing_dir, RUN_DATE, NOW
    ) == loads.LoadSummary(tickers=1, records=3)
    assert read_closes(warehouse) == AFTER_DAILY_LOAD

    stored_rows = collect_rows(warehouse.read(PRICES), "date")
    inserted = stored_rows[2::2]
    updated = stored_rows[3]
    assert (updated["id"], updated["created_at"]) == (f"stored {YESTERDAY}", CREATED)
    assert [(uuid.UUID(row["id"]).version, row["created_at"]) for row in inserted] == [
        (3, NOW)
    ] * 2
    assert len({row["id"] for row in stored_rows}) == 5

    loads.incremental_load(warehouse, landing_dir, RUN_DATE)
    assert collect_rows(warehouse.read(PRICES), "date") == stored_rows
    assert read_run_log(warehouse) == [("RUNNING", 0), ("SUCCESS", 3)] * 2
    assert collect_rows(warehouse.read(REJECTED_PAYLOADS)) == [
        {**make_response(5, "A", '{"Note": "slow down"}'), "reason": "note"}
    ]


@pytest.mark.parametrize("commit", [1, 2, 3, 4])
def test_interrupted_load_is_atomic_and_retryable(warehouse, tmp_path, commit):
    landing_dir = set_up_warehouse(warehouse, tmp_path)
    initial_closes = read_closes(warehouse)
    with stopped_before_commit(commit):
        loads.incremental_load(warehouse, landing_dir, RUN_DATE)
    assert read_closes(warehouse) in (initial_closes, AFTER_DAILY_LOAD)

    loads.incremental_load(warehouse, landing_dir, RUN_DATE)
    assert read_closes(warehouse) == AFTER_DAILY_LOAD
    assert (
        warehouse.read(PRICES).count(),
        warehouse.read(REJECTED_PAYLOADS).count(),
    ) == (5, 1)


def test_incremental_load_raises_and_logs_failure_without_active_tickers(
    warehouse, tmp_path
):
    landing_dir = set_up_warehouse(warehouse, tmp_path, active=None)
    with pytest.raises(loads.NoActiveTickers):
        loads.incremental_load(warehouse, landing_dir, RUN_DATE)
    assert read_run_log(warehouse) == [("RUNNING", 0), ("FAILED", 0)]
    assert (
        loads.NO_ACTIVE_TICKERS_MESSAGE
        in column(warehouse.read(RUN_LOG), "error_message", "created_at")[-1]
    )
    [audit] = collect_rows(loads.audit_landed_responses(warehouse, landing_dir))
    assert (
        audit["status"],
        audit["records_processed"],
        audit["tickers_processed"],
    ) == ("FAILED", 0, 0)


@pytest.mark.parametrize(("active", "loaded"), [(True, "A"), (False, "OFF")])
def test_backfill_uses_fallback_only_without_active_tickers(
    warehouse, tmp_path, active, loaded
):
    assert (
        loads.run_backfill(
            warehouse,
            set_up_warehouse(warehouse, tmp_path, active),
            RUN_DATE,
            fallback=["OFF"],
        )
        == 5
    )
    assert {
        ticker for (ticker, _), close in read_closes(warehouse).items() if close >= 20
    } == {loaded}
    assert read_run_log(warehouse) == []


def test_manual_load_ignores_instrument_dimension(warehouse, tmp_path):
    assert (
        loads.run_manual_load(
            warehouse,
            set_up_warehouse(warehouse, tmp_path),
            ["OFF", "OFF", "NONE"],
            TOO_OLD,
            WEEK_AGO,
        )
        == 2
    )
    assert {day for ticker, day in read_closes(warehouse) if ticker == "OFF"} == {
        TOO_OLD,
        WEEK_AGO,
    }


def test_audit_preserves_existing_log_entries(warehouse, tmp_path):
    landing_dir = set_up_warehouse(warehouse, tmp_path)
    warehouse.adopt(landing_dir, RUN_LOG)
    [existing_entry] = collect_rows(warehouse.read(RUN_LOG))
    for _ in range(2):
        assert column(
            loads.audit_landed_responses(warehouse, landing_dir), "records_processed"
        ) == [3]
    entries = collect_rows(warehouse.read(RUN_LOG))
    assert existing_entry in entries
    assert len({entry["id"] for entry in entries}) == 3


def test_late_arriving_extract_does_not_overwrite_newer_correction(spark, warehouse):
    correction = make_extract(1, "A", RUN_DATE, 1.00005, hour=20, volume=None)
    original = make_extract(2, "A", RUN_DATE, 7.0, hour=18)
    invalid = [
        make_extract(3, "A", RUN_DATE, float("nan"), hour=23),
        make_extract(4, None, RUN_DATE, 1e8),
    ]
    for batch in ([correction, *invalid], [original, *invalid]):
        loads.upsert_extracts(warehouse, make_df(spark, "price_extracts", batch))
    [stored_row] = collect_rows(warehouse.read(PRICES))
    assert (stored_row["close"], stored_row["volume"]) == (Decimal("1.0001"), None)
    assert column(warehouse.read(REJECTED_EXTRACTS), "reason", "extract_id") == [
        "open: not_finite",
        "ticker: not_null",
    ]


def test_insert_missing_bars_keeps_first_write(spark, warehouse, tmp_path):
    set_up_warehouse(warehouse, tmp_path)
    batch = [
        make_extract(1, "A", YESTERDAY, 5.0),
        make_extract(2, "A", RUN_DATE, 6.0, hour=19),
        make_extract(3, "A", RUN_DATE, None),
    ]
    extracts = make_df(spark, "price_extracts", batch)
    assert [loads.insert_missing_bars(warehouse, extracts) for _ in range(2)] == [1, 0]
    assert read_closes(warehouse) == {
        ("A", JANUARY): 10,
        ("A", TOO_OLD): 10,
        ("A", YESTERDAY): 10,
        ("A", RUN_DATE): None,
    }


def test_insert_missing_supports_custom_key(spark):
    target_df = spark.sql("VALUES ('A', 'old') AS t(name, value)")
    source_df = spark.sql(
        "VALUES (1, 'A', 'new'), (3, 'B', 'after'), (2, 'B', 'before') AS t(turn, name, value)"
    )
    assert column(
        insert_missing(target_df, source_df, ["name"], ["turn"]), "value", "name"
    ) == ["old", "before"]


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark):
    schema = {"id": "string", **SCHEMAS[METADATA]}
    [row] = collect_rows(
        apply_defaults(
            spark.sql("SELECT 'A' AS ticker, NULL AS created_at"), schema, NOW
        )
    )
    assert (row["is_active"], row["created_at"], row["updated_at"], row["sector"]) == (
        True,
        None,
        NOW,
        None,
    )
    assert uuid.UUID(row["id"]).version == 4


def test_instruments_are_inserted_once_and_never_overwritten(
    spark, warehouse, tmp_path
):
    set_up_warehouse(warehouse, tmp_path)
    requested_instruments = [
        ("OFF", "Renamed"),
        ("NEW", "x" * 256),
        ("NEW", "First"),
        ("NEW", "Another"),
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": NOW,
            "request_type": "add",
            "ticker": ticker,
            "company_name": name,
        }
        for request_id, (ticker, name) in enumerate(requested_instruments)
    ]
    for _ in range(2):
        instruments.init_warehouse(
            warehouse, make_df(spark, "ticker_requests", requests)
        )
    dimension_rows = collect_rows(warehouse.read(METADATA), "ticker")
    assert [(row["company_name"], row["is_active"]) for row in dimension_rows] == [
        ("A Works", True),
        ("First", True),
        ("OFF Works", False),
    ]
    assert column(warehouse.read(REJECTED_REQUESTS), "reason") == [
        "company_name: too_long"
    ]
    assert all(warehouse.table(name).exists for name in BASE_TABLES)


@pytest.mark.parametrize("commit", [1, 2])
def test_interrupted_cascade_delete_completes_on_retry(
    spark, warehouse, tmp_path, commit
):
    set_up_warehouse(warehouse, tmp_path)
    loads.upsert_extracts(
        warehouse,
        make_df(spark, "price_extracts", [make_extract(1, "ORPHAN", RUN_DATE, 3.0)]),
    )
    tickers_to_delete = spark.sql("VALUES ('A'), ('ORPHAN'), (NULL) AS t(ticker)")
    with stopped_before_commit(commit):
        instruments.cascade_delete(warehouse, tickers_to_delete)
    instruments.cascade_delete(warehouse, tickers_to_delete)
    assert read_closes(warehouse) == {("ORPHAN", RUN_DATE): 3}
    assert column(warehouse.read(METADATA), "ticker") == ["OFF"]
