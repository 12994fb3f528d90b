"""Test unique key and optional foreign key enforcement across the warehouse's ingestion paths."""

from datetime import datetime

import pytest

from quotemill.cli import main
from quotemill.jobs import checks, imports, loads
from quotemill.jobs.checks import QualityFailure
from quotemill.plans.catalog import QUERIES
from quotemill.sources.warehouse import (
    BASE_TABLES,
    INDICES,
    METADATA,
    PRICES,
    REJECTED_EXTRACTS,
    quarantine_table_name,
)
from tests.support import (
    RUN_DATE,
    assert_same_rows,
    bar,
    column,
    compute_expected,
    make_extract,
    make_df,
    create_input_folder,
    instrument,
    stopped_before_commit,
)


@pytest.fixture(scope="module")
def faulty(tmp_path_factory):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 2, 1)
    return create_input_folder(
        tmp_path_factory.mktemp("faulty"),
        raw_stock_prices=[
            *(
                bar("A", RUN_DATE, 1, id=row_id, created_at=created_at)
                for row_id, created_at in zip("abcd", [None, late, early, early])
            ),
            bar("B", RUN_DATE, 1, id="e"),
            bar("B", RUN_DATE, 1, id="f", volume=None),
            bar("MUCH_TOO_LONG", RUN_DATE, 1, id="g"),
        ],
        stock_metadata=[
            instrument("A", is_active=False),
            instrument("B", currency="Ä" * 11),
        ],
        market_indices=[
            {"id": row_id, "index_name": "Broad", "date": RUN_DATE} for row_id in "ih"
        ],
        run_logs=[
            {
                "id": "j",
                "job_name": "load",
                "execution_date": RUN_DATE,
                "status": "S" * 21,
            }
        ],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ["stored_key_check", "adopt_warehouse"])
def test_queries_match_reference_sql_on_invalid_data(spark, faulty, name):
    assert_same_rows(QUERIES[name](spark, faulty), compute_expected(faulty, name))


def test_duplicate_price_and_index_keys_are_reported_and_fail_uniqueness_check(
    warehouse, faulty
):
    warehouse.adopt(faulty, PRICES, INDICES)
    assert sorted(
        checks.find_duplicate_keys(warehouse)
        .filter("date IS NOT NULL")
        .drop("table_name", "date")
        .collect()
    ) == [
        ("A", 4, 3, False),
        ("B", 2, 1, True),
        ("Broad", 2, 1, False),
    ]
    with pytest.raises(
        QualityFailure, match=r"raw_stock_prices \(4\), market_indices \(1\)"
    ):
        checks.enforce_unique_keys(warehouse)


@pytest.mark.parametrize("stop_at", [2, 4, 7])
def test_adopt_loads_or_quarantines_each_row_exactly_once_after_interruption(
    warehouse, faulty, stop_at
):
    with stopped_before_commit(stop_at):
        imports.adopt_warehouse(warehouse, faulty, foreign_key=True)
    for _ in range(2):
        assert (
            main(
                [
                    "adopt",
                    *BASE_TABLES,
                    "--warehouse",
                    warehouse.folder,
                    "--input",
                    faulty,
                    "--foreign-key",
                ]
            )
            == 0
        )
    assert column(warehouse.read(PRICES), "id") == ["c"]
    reasons = column(warehouse.read(quarantine_table_name(PRICES)), "reason", "id")
    assert reasons == ["duplicate_key"] * 3 + ["unknown_ticker"] * 2 + ["too_long"]
    checks.enforce_unique_keys(warehouse)


def test_adopt_in_place_rejects_duplicate_keys_and_adopt_rejects_populated_table(
    warehouse, faulty
):
    with pytest.raises(QualityFailure, match="repeat keys"):
        imports.adopt_in_place(warehouse, faulty, [INDICES])
    assert not warehouse.table(INDICES).exists
    warehouse.adopt(faulty, INDICES)
    with pytest.raises(FileExistsError):
        imports.adopt_warehouse(warehouse, faulty, tables=[INDICES])


def test_import_rejects_duplicate_keys_and_conflicts_with_existing_rows(
    spark, warehouse
):
    def make_bars_df(**closes):
        return make_df(
            spark,
            PRICES,
            [bar(ticker[0], RUN_DATE, close) for ticker, close in closes.items()],
        ).drop("id")

    with pytest.raises(QualityFailure, match="repeat keys"):
        imports.import_rows(warehouse, PRICES, make_bars_df(A1=1, A2=2, B=3))
    imports.import_rows(warehouse, PRICES, make_bars_df(A=1))
    with pytest.raises(QualityFailure, match="other values"):
        imports.import_rows(warehouse, PRICES, make_bars_df(A=None, B=3))
    imports.import_rows(warehouse, PRICES, make_bars_df(A=1, B=3))
    assert column(warehouse.read(PRICES), "close", "ticker") == [1, 3]


@pytest.mark.parametrize("load", [loads.upsert_extracts, loads.insert_missing_bars])
def test_foreign_key_check_quarantines_bars_with_unknown_tickers(
    spark, warehouse, faulty, load
):
    warehouse.adopt(faulty, METADATA)
    extracts = make_df(
        spark,
        "price_extracts",
        [
            make_extract(n, ticker, RUN_DATE, 1.0)
            for n, ticker in enumerate(["A", "a", None])
        ],
    )
    assert load(warehouse, extracts, foreign_key=True) == 1
    assert column(warehouse.read(REJECTED_EXTRACTS), "reason", "extract_id") == [
        "ticker: unknown",
        "ticker: not_null",
    ]
    with pytest.raises(QualityFailure, match="does not know Z"):
        loads.run_manual_load(
            warehouse, faulty, ["A", "Z"], RUN_DATE, RUN_DATE, foreign_key=True
        )


def test_unknown_ticker_rolls_back_its_batch_even_after_interruption(
    spark, warehouse, faulty
):
    warehouse.adopt(faulty, METADATA)
    deliveries = [("A", 1), ("A", 2), ("B", 2), ("Z", 2)]
    rows = [
        make_extract(n, ticker, RUN_DATE, float(n), batch_id=batch_id)
        for n, (ticker, batch_id) in enumerate(deliveries, 5)
    ]
    extracts = make_df(spark, "price_extracts", rows * 2)
    with stopped_before_commit(2):
        loads.load_batches_atomically(warehouse, extracts, foreign_key=True)
    assert sorted(
        loads.load_batches_atomically(warehouse, extracts, foreign_key=True).collect()
    ) == [
        (1, "SUCCESS", 1, 0, 0, 1, 0, 5),
        (2, "FAILED", 3, 0, 1, 0, 0, None),
    ]
    reasons = column(warehouse.read(REJECTED_EXTRACTS), "reason", "extract_id")
    assert reasons == ["batch: rolled_back", "batch: rolled_back", "ticker: unknown"]
