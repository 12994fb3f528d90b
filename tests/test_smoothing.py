"""Test closed-form smoothing against reference recurrences evaluated one bar at a time."""

import random
from itertools import accumulate, groupby

import pytest

from quotemill.operators import smoothing
from quotemill.operators.staging import clean_bars
from quotemill.plans.catalog import QUERIES
from tests.support import compute_expected, make_df, make_price_history, collect_rows


def group_by_ticker(bars):
    return [
        list(rows)
        for _, rows in groupby(
            collect_rows(bars, "ticker", "date"), key=lambda row: row["ticker"]
        )
    ]


def exponential_moving_average(values, span):
    return list(
        accumulate(values, lambda mean, value: mean + 2 / (span + 1) * (value - mean))
    )


def wilder_moving_average(values, period):
    means = [0.0]
    for count, value in enumerate(values, 1):
        effective_period = min(count, period)
        means.append(
            ((effective_period - 1) * means[-1] + float(value)) / effective_period
        )
    return means[1:]


def assert_macd(result, bars, spans=(12, 26, 9)):
    for actual_rows, history in zip(
        group_by_ticker(result), group_by_ticker(bars), strict=True
    ):
        closes = [float(row["close"]) for row in history]
        fast_ema, slow_ema = exponential_moving_average(
            closes, spans[0]
        ), exponential_moving_average(closes, spans[1])
        macd_line = [a - b for a, b in zip(fast_ema, slow_ema)]
        signal_line = exponential_moving_average(macd_line, spans[2])
        expected = {
            "ewma_12": fast_ema,
            "ewma_26": slow_ema,
            "macd_line": macd_line,
            "signal_line": signal_line,
        }
        expected["histogram"] = [a - b for a, b in zip(macd_line, signal_line)]
        for name, values in expected.items():
            assert [row[name] for row in actual_rows] == pytest.approx(
                values, rel=0, abs=1e-12 * max(map(abs, closes))
            )


def assert_rsi_atr(result, bars, period=14):
    for actual_rows, history in zip(
        group_by_ticker(result), group_by_ticker(bars), strict=True
    ):
        prev_closes = [history[0]["close"], *(row["close"] for row in history)]
        non_null_prices = [
            [
                p
                for p in (row["high"], row["low"], row["close"], prev_close)
                if p is not None
            ]
            for row, prev_close in zip(history, prev_closes)
        ]
        true_ranges = [float(max(prices) - min(prices)) for prices in non_null_prices]
        avg_gains, avg_losses = (
            wilder_moving_average(
                (
                    max(sign * (row["close"] - prev_close), 0)
                    for row, prev_close in zip(history, prev_closes)
                ),
                period,
            )
            for sign in (1, -1)
        )
        rsi = [
            100 * gain / (gain + loss) if loss else 100
            for gain, loss in zip(avg_gains, avg_losses)
        ]
        for name, values in {
            "true_range": true_ranges,
            "atr_14": wilder_moving_average(true_ranges, period),
            "smoothed_rsi_14": rsi,
        }.items():
            assert [row[name] for row in actual_rows] == pytest.approx(
                values, rel=1e-11, abs=0
            )
        assert all(0 <= row["smoothed_rsi_14"] <= 100 for row in actual_rows)


def test_exponential_macd(spark, folder):
    assert_macd(
        QUERIES["exponential_macd"](spark, folder),
        compute_expected(folder, "staged_prices"),
    )


def test_smoothed_rsi_and_true_range(spark, folder):
    assert_rsi_atr(
        QUERIES["smoothed_rsi_atr"](spark, folder),
        compute_expected(folder, "staged_prices"),
    )


@pytest.fixture(scope="module")
def decades(spark):
    """Return bars spanning several blocks, with a long run of constant prices across the first block boundary."""
    rng = random.Random(5)
    closes = [rng.randint(1, 10**6) / 100 for _ in range(7000)]
    closes[1500:2600] = [77] * 1100
    return clean_bars(
        make_df(
            spark,
            "raw_stock_prices",
            make_price_history("OLD", closes) + make_price_history("NEW", [3, 2]),
        )
    )


@pytest.mark.parametrize("spans", [(12, 26, 9), (2, 200, 3)])
def test_moving_averages_carry_across_block_boundaries(decades, spans):
    assert_macd(smoothing.exponential_macd(decades, *spans), decades, spans)


def test_rsi_stays_accurate_over_long_flat_period(decades):
    assert_rsi_atr(smoothing.smoothed_rsi_atr(decades), decades)


@pytest.mark.parametrize("flat_bars", [4_200, 12_000])
def test_rsi_reflects_price_changes_regardless_of_age(spark, flat_bars):
    bars_df = clean_bars(
        make_df(
            spark,
            "raw_stock_prices",
            make_price_history("FLAT", [10, 12, *[11] * flat_bars]),
        )
    )
    rows = collect_rows(smoothing.smoothed_rsi_atr(bars_df), "date")
    assert [row["smoothed_rsi_14"] for row in rows[2:]] == pytest.approx(
        [200 / 3] * flat_bars
    )
    assert rows[4_199]["atr_14"] == pytest.approx(
        3 / 14 * (13 / 14) ** (4_200 - 14), rel=1e-9, abs=0
    )
