from datetime import datetime

import pytest

from quotemill.jobs import instruments
from quotemill.plans import inputs
from quotemill.plans.catalog import QUERIES
from quotemill.sources.warehouse import METADATA, PORTFOLIO, PRICES
from tests.support import (
    RUN_DATE,
    column,
    make_price_history,
    create_input_folder,
    instrument,
    make_response,
    stopped_before_commit,
    weekdays,
)


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    requests = [
        ("delete", "BACK"),
        ("add", "BACK"),
        ("add", "GONE"),
        ("delete", "GONE"),
        ("add", "NEW"),
        ("drop", "NEW"),
    ]
    existing_tickers = ["BACK", "GONE", "OTHER"]
    closes_by_date = dict.fromkeys(weekdays(5), 2)
    return create_input_folder(
        tmp_path_factory.mktemp("watchlist"),
        ticker_requests=[
            {
                "request_id": n,
                "requested_at": datetime(2024, 6, 1),
                "request_type": action,
                "ticker": ticker,
            }
            for n, (action, ticker) in enumerate(requests)
        ],
        stock_metadata=list(map(instrument, existing_tickers)),
        raw_stock_prices=[
            row
            for ticker in existing_tickers
            for row in make_price_history(ticker, [1])
        ],
        quote_payloads=[
            make_response(n, ticker, closes_by_date)
            for n, ticker in enumerate([*existing_tickers, "NEW"])
        ],
    )


def test_applies_latest_request_per_ticker_and_backfills_only_requested_tickers(
    spark, landing
):
    result = QUERIES["watchlist_refresh"](spark, landing)
    assert sorted(result.select(*result.columns[:5], "current_price").collect()) == [
        ("BACK", "kept", 1, 5, 5, 2),
        ("GONE", "deleted", 1, 0, 0, None),
        ("NEW", "added", 0, 5, 5, 2),
        ("OTHER", "kept", 1, 1, 1, 1),
    ]


@pytest.mark.parametrize("stop_at", [5, 6])
def test_interrupted_refresh_completes_on_retry(spark, warehouse, landing, stop_at):
    warehouse.adopt(landing, PRICES, METADATA)
    with stopped_before_commit(stop_at):
        instruments.watchlist_refresh(
            warehouse, landing, inputs.read_ticker_requests(spark, landing), RUN_DATE
        )
    instruments.watchlist_refresh(
        warehouse, landing, inputs.read_ticker_requests(spark, landing), RUN_DATE
    )
    assert column(warehouse.read(PRICES), "ticker", "ticker") == ["BACK"] * 5 + [
        "NEW"
    ] * 5 + ["OTHER"]
    for name in (METADATA, PORTFOLIO):
        assert column(warehouse.read(name), "ticker", "ticker") == [
            "BACK",
            "NEW",
            "OTHER",
        ]
