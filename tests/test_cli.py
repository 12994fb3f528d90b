import csv
import json
import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from quotemill.cli import main
from quotemill.jobs import loads, marts
from quotemill.plans.catalog import QUERIES
from quotemill.sources.warehouse import INDICATORS, METADATA, PRICES, Warehouse
from tests.support import (
    RUN_DATE,
    column,
    make_extract,
    create_input_folder,
    instrument,
    make_response,
    weekdays,
)


def test_cli_warehouse_lifecycle(warehouse, tmp_path, capsys):
    requests = [("add", "A"), ("add", "B"), ("delete", "B")]
    landing = create_input_folder(
        tmp_path / "in",
        ticker_requests=[
            {
                "request_id": n,
                "requested_at": datetime(2024, 6, 1),
                "request_type": action,
                "ticker": ticker,
            }
            for n, (action, ticker) in enumerate(requests)
        ],
        quote_payloads=[
            make_response(n, ticker, dict(zip(weekdays(30), range(10, 40))))
            for n, ticker in enumerate("AB")
        ],
        price_extracts=[make_extract(9, "B", RUN_DATE, None, hour=23)],
    )
    warehouse_args = ["--warehouse", warehouse.folder]
    landing_args = ["--landing", landing]
    date_args = ["--date", str(RUN_DATE)]

    assert main(["load", *warehouse_args, *landing_args, *date_args]) == 1
    assert main(["add-instruments", *warehouse_args, *landing_args]) == 0
    assert (
        main(
            [
                "setup",
                *warehouse_args,
                *landing_args,
                *date_args,
                "--windows",
                "2,4,30,14",
            ]
        )
        == 0
    )
    output_dir = tmp_path / "out"
    query = "SELECT max(sma_20) AS top FROM fct_technical_indicators"
    assert (
        main(
            [
                "sql",
                query,
                *warehouse_args,
                "--output",
                str(output_dir),
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert list(
        csv.DictReader(next(output_dir.glob("*.csv")).read_text().splitlines())
    ) == [{"top": "38.5"}]

    assert main(["load-extracts", *warehouse_args, *landing_args]) == 0
    assert [
        main(["gate", *warehouse_args, *date_args]),
        main(["check", *warehouse_args]),
        main(["refresh", *warehouse_args, *landing_args, *date_args]),
    ] == [1, 1, 1]
    assert "null_close" in capsys.readouterr().err

    assert main(["delete-instruments", *warehouse_args, *landing_args]) == 0
    assert main(["stream", "ingest", *warehouse_args, *landing_args]) == 0
    assert main(["refresh", *warehouse_args, *landing_args, *date_args]) == 0
    assert json.loads(capsys.readouterr().out)["status"] == "SUCCESS"
    assert main(["report", "holdings_report", *warehouse_args]) == 0
    assert "$39.00" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_cli_runs_catalog_query(barren, capsys):
    assert main(["query", "available_tickers", "--input", barren]) == 0
    assert "ONLY - ONLY Works" in capsys.readouterr().out


@pytest.fixture(scope="module")
def built(spark, awkward, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    warehouse.adopt(awkward, PRICES, METADATA)
    marts.build_marts(warehouse, RUN_DATE)
    return warehouse


def test_empty_reports_are_published_without_rows(spark, barren):
    assert QUERIES["publish_reports"](spark, barren).collect() == [
        ("portfolio_overview", 1, None, None)
    ]


def test_streaming_refresh_respects_date_and_window_options(warehouse, tmp_path):
    closes = dict(zip(weekdays(4), [1, 1, 2, 4]))
    landing = create_input_folder(
        tmp_path / "in",
        stock_metadata=[instrument("A")],
        quote_payloads=[make_response(1, "A", closes)],
    )
    warehouse.adopt(landing, METADATA)
    options = [
        "--warehouse",
        warehouse.folder,
        "--landing",
        landing,
        "--date",
        str(RUN_DATE),
        "--windows",
        "2,3,30,14",
    ]
    assert main(["stream", "refresh", *options]) == 0
    assert column(warehouse.read(INDICATORS), "sma_20", "date") == [1, 1, 1.5, 3]
