"""Small synthetic input tables, far dirtier than real data: extreme values, ties, nulls and duplicates."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tests.support import (
    RUN_DATE,
    bar,
    make_extract,
    make_price_history,
    instrument,
    make_corporate_action,
    make_response,
    weekdays,
)

# Tickers that sort differently by bytes than by UTF-16 code units, differ only in case or padding, or need SQL escaping.
EDGE_CASE_TICKERS = (
    "abc",
    "ABC",
    "ABC ",
    "",
    "^IDX",
    "￮",
    "\U0001f600",
    "O'${x}\\",
    "ÄÖÜÄÖÜÄÖÜÄ",
)
ORDINARY_TICKERS = tuple(f"T{i:02d}" for i in range(12))
TICKERS = EDGE_CASE_TICKERS + ORDINARY_TICKERS


def _generate_prices(rng: random.Random) -> list[dict]:
    days = weekdays(600, RUN_DATE - timedelta(1))
    market_returns = {day: rng.gauss(0, 0.02) for day in days}
    rows = []
    for i, ticker in enumerate(TICKERS):
        close = rng.choice([0.05, 3, 40, 90_000])
        for day in days[-rng.choice([45, 70, 130, 600]) :]:
            open_price = close
            close = max(
                round(
                    close * (1 + market_returns[day] + rng.gauss(0, 0.003 * (i % 6))), 3
                ),
                0.001,
            )
            prices = {
                "open": open_price,
                "high": max(open_price, close),
                "low": min(open_price, close),
            }
            row = bar(
                ticker,
                day,
                close,
                volume=rng.choice([0, 500, 500, 900, 2**40]),
                **prices,
            )
            anomalies = [
                {"open": None},
                {"high": None, "low": None},
                {"volume": None},
                {"volume": -7},
                {"low": 2 * close},
            ]
            anomalies += [
                {"open": 0, "low": 0},
                bar(ticker, day, 0, high=0, low=0),
                bar(ticker, day, -close, high=None, low=None),
            ]
            if day < RUN_DATE - timedelta(10):
                anomalies.append({"close": None})
            if rng.random() > 0.04:
                rows.append(
                    {**row, **(rng.choice(anomalies) if rng.random() < 0.1 else {})}
                )
    last_day = days[-1]
    rows += (
        make_price_history("FLAT", [25] * 70, last_day)
        + make_price_history("SINGLE", [7], last_day)
        + make_price_history("STALE", range(1, 40), days[-20])
    )
    rows += make_price_history(
        "ANCIENT", [5, 6], date(2020, 1, 7)
    ) + make_price_history("DOUBLING", [2**n / 10_000 for n in range(36)], last_day)
    rows += make_price_history(
        "HALTED", [10, 12] + [11] * 50, last_day
    ) + make_price_history("PEAKS", [10, 5, 10, 10, 5, 20, 10, 20], last_day)
    rows += [
        bar("SATURDAY", date(2024, 3, 30), 9),
        bar("SATURDAY", date(2024, 6, 22), 8),
    ]
    return rows


def _generate_instruments(rng: random.Random) -> list[dict]:
    sectors = ["Tools", "Tools", "tools", "Tools ", "", "Unknown", None]
    rows = [
        instrument(
            ticker,
            company_name=rng.choice([f"{ticker} Works", "", None]),
            sector=rng.choice(sectors),
            industry=rng.choice(["Saws", "Saws", "Saws", "", None]),
            is_active=rng.choice([True] * 6 + [False, None]),
        )
        for ticker in TICKERS[:-1]
    ]
    return rows + [
        instrument(ticker, industry="Saws")
        for ticker in ("FLAT", "HALTED", "DOUBLING", "STALE", "NOBARS")
    ]


def _generate_extracts(rng: random.Random) -> list[dict]:
    closes = [
        10.0,
        10.0,
        10.00004,
        10.00005,
        11.0,
        0.0,
        -0.0,
        None,
        99999999.99994,
        99999999.99995,
    ]
    closes += [float("nan"), float("-inf")]
    tickers = ["T00"] * 12 + [*TICKERS[:11], None, "ELEVENCHARS"]
    days = [*weekdays(6), date(2021, 3, 1), None]
    rows = [
        {
            **make_extract(
                i,
                rng.choice(tickers),
                rng.choice(days),
                rng.choice(closes),
                volume=rng.choice([0, 5, 5, 5, None]),
            ),
            "batch_id": i % 7,
            "fetched_at": datetime(
                2024, rng.choice([5, 6]), rng.choice([1, 20, 27]), rng.choice([0, 23])
            ),
        }
        for i in range(900)
    ]
    return rows + rows[:50] + rows[:1] * 100


def _generate_responses(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(60):
        fetched_at = datetime(2024, 6, rng.choice([3, 21, 26, 27, 27]), 18)
        closes = {
            day: round(rng.uniform(9, 11), 5)
            for day in weekdays(rng.choice([3, 130]), fetched_at.date())
        }
        body = rng.choice(
            [closes] * 6
            + [None, "[]", '{"Note": null}', '{"Time Series (Daily)": {"latest": {}}}']
        )
        rows.append(
            make_response(
                i, rng.choice(["T00"] * 5 + [*TICKERS, "NEW"]), body, fetched_at
            )
        )
    return [*rows, *rows[:5], make_response(99, "T01", "{}", datetime(2024, 6, 28, 1))]


def _generate_requests(rng: random.Random) -> list[dict]:
    rows = [
        {
            "request_id": i,
            "requested_at": datetime(2024, 6, rng.choice([1, 2])),
            "request_type": rng.choice(["add", "add", "add", "delete", "ADD", None]),
            "ticker": rng.choice(
                [
                    *TICKERS[:3],
                    "T00",
                    "T11",
                    "NEW",
                    "NEW",
                    "new",
                    "NOBARS",
                    "ELEVENCHARS",
                    None,
                ]
            ),
            "company_name": rng.choice([f"Company {i}", None, "x" * 255, "x" * 256]),
            "exchange": rng.choice(["Here", None, "\U0001f600" * 50, "y" * 51]),
        }
        for i in range(70)
    ]
    return rows + rows[:9]


def _generate_run_logs(rng: random.Random) -> list[dict]:
    start = datetime(2024, 5, 31, 23, 30)
    delays = [0, 0, 0.000001, 59.999999, 60, 1800, 3600, 3600.000001, 7200, 9000]
    return [
        {
            "job_name": rng.choice(["load", "Load", "load ", "other"]),
            "execution_date": rng.choice(
                [date(2024, 5, 30), date(2024, 5, 31), date(2024, 6, 3)]
            ),
            "status": rng.choice(["RUNNING"] * 4 + ["SUCCESS", "FAILED", "running"]),
            "records_processed": rng.choice([None, i]),
            "error_message": rng.choice([None, "", f"error {i}"]),
            "created_at": (
                None if i % 11 == 0 else start + timedelta(seconds=rng.choice(delays))
            ),
        }
        for i in range(110)
    ]


def _generate_indices(rng: random.Random) -> list[dict]:
    days = [
        day for day in weekdays(300, RUN_DATE - timedelta(6)) if rng.random() > 0.05
    ]
    levels = [
        rng.choice([None, 0]) if rng.random() < 0.05 else round(rng.uniform(95, 105), 2)
        for _ in days
    ]
    broad_index_rows = [
        {"index_name": "Broad", "date": day, "close_price": level}
        for day, level in zip(days, levels)
    ]
    return broad_index_rows + [
        {"index_name": "Frozen", "date": day, "close_price": 50} for day in days[-40:]
    ]


def _generate_corporate_actions(rng: random.Random) -> list[dict]:
    days = [
        None,
        *(
            RUN_DATE - timedelta(days_ago)
            for days_ago in (-5, 1, 4, 5, 30, 364, 365, 2000)
        ),
    ]
    splits = [
        {"new_shares": new, "old_shares": old}
        for new, old in [(2, 1), (101, 100), (99, 100), (0, 1), (2, None)]
    ]
    terms = [*splits, *({"cash_amount": cash} for cash in (0.01, 0.01, 2, 0, -1, None))]
    overrides = [
        {},
        {},
        {},
        {"is_cancelled": True},
        {"action_type": "SPLIT"},
        {"announced_at": datetime(2023, 1, 1)},
    ]
    rows = [
        make_corporate_action(
            i,
            rng.choice([*TICKERS, None]),
            rng.choice(days),
            **rng.choice(terms),
            **rng.choice(overrides),
        )
        for i in range(400)
    ]
    return rows + rows[:20]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "raw_stock_prices": _generate_prices(rng),
        "stock_metadata": _generate_instruments(rng),
        "price_extracts": _generate_extracts(rng),
        "quote_payloads": _generate_responses(rng),
        "ticker_requests": _generate_requests(rng),
        "run_logs": _generate_run_logs(rng),
        "market_indices": _generate_indices(rng),
        "corporate_actions": _generate_corporate_actions(rng),
    }
