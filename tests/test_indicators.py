import math
import statistics
from datetime import date
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import pairwise

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotemill.operators import indicators, staging
from quotemill.operators.indicators import Windows, fct_technical_indicators
from quotemill.operators.ordering import get_latest_per_key
from quotemill.operators.staging import stg_stock_prices
from quotemill.sources.files import scan_table
from tests.support import (
    RUN_DATE,
    assert_same_rows,
    bar,
    make_df,
    make_price_history,
    collect_rows,
    weekdays,
)


def make_staged_prices(spark, bars):
    return stg_stock_prices(make_df(spark, "raw_stock_prices", bars))


def compute_indicator_rows(spark, bars, **options):
    return collect_rows(
        fct_technical_indicators(make_staged_prices(spark, bars), RUN_DATE, **options),
        "ticker",
        "date",
    )


def test_chained_staging_steps_match_stg_stock_prices(spark, awkward):
    raw = scan_table(spark, awkward, "raw_stock_prices")
    clean = staging.flag_ohlc_issues(staging.drop_incomplete_bars(raw)).filter(
        "NOT has_data_quality_issue"
    )
    staged = staging.flag_zero_volume(
        staging.with_intraday_range(staging.with_intraday_return(clean))
    )
    assert_same_rows(
        staged.select(stg_stock_prices(raw).columns), stg_stock_prices(raw)
    )


def test_daily_return_uses_open_and_pct_change_uses_previous_close(spark):
    last_row = compute_indicator_rows(spark, make_price_history("A", [100, 110]))[-1]
    assert (last_row["daily_return_pct"], last_row["pct_change_1d"]) == (0, 10)


def test_rising_prices_give_simple_average_emas_and_neutral_rsi_of_100(spark):
    last_row = compute_indicator_rows(spark, make_price_history("A", range(1, 27)))[-1]
    assert [
        last_row[name] for name in ("ema_12", "ema_26", "macd", "rsi_14", "rsi_signal")
    ] == [20.5, 13.5, 7, 100, "Neutral"]


def test_window_frames_skip_dropped_bars(spark):
    bars = make_price_history("A", [100, 500, 110])
    bars[1].update(high=1, low=2)
    assert [row["price_change_1d"] for row in compute_indicator_rows(spark, bars)] == [
        None,
        10,
    ]


def test_trend_signal_uses_unrounded_moving_averages(spark):
    last_row = compute_indicator_rows(
        spark,
        make_price_history("A", [99.998, 100.004]),
        windows=Windows(short=1, long=2),
    )[-1]
    assert (last_row["sma_20"], last_row["sma_50"], last_row["trend_signal"]) == (
        100,
        100,
        "Bullish",
    )


def test_exact_halves_round_away_from_zero(spark):
    rows = compute_indicator_rows(
        spark,
        make_price_history("A", [100, 100.01])
        + make_price_history("B", [-100, -100.01]),
    )
    assert [row["sma_20"] for row in rows[1::2]] == [100.01, -100.01]


def test_stddev_rounds_half_up(spark):
    bars = [
        bar("A", day, close, open=100)
        for day, close in zip(weekdays(4), [100, 100, 100, 100.29])
    ]
    assert compute_indicator_rows(spark, bars)[-1]["volatility_30d"] == 0.15


def test_bollinger_bands_equal_close_for_constant_prices(spark):
    last_row = compute_indicator_rows(
        spark, make_price_history("A", [3, 99999999.9999] + [12345678.915] * 20)
    )[-1]
    assert (
        last_row["bollinger_upper"],
        last_row["bollinger_lower"],
        last_row["bollinger_signal"],
    ) == (12345678.92, 12345678.92, "Normal")


def test_window_frames_include_bars_before_retention_cutoff(spark):
    first_row = compute_indicator_rows(spark, make_price_history("A", range(1, 801)))[0]
    assert first_row["date"] == date(2022, 6, 27)
    assert first_row["sma_200"] == float(first_row["close"]) - 99.5


def test_max_column_values_do_not_overflow(spark):
    max_price = 99999999.9999
    bars = [
        bar("A", day, max_price * (-1) ** n, open=0.0001, volume=2**63 - 1)
        for n, day in enumerate(weekdays(250))
    ]
    last_row = compute_indicator_rows(spark, bars)[-1]
    assert (
        last_row["sma_200"],
        last_row["rsi_14"],
        last_row["volume_ratio"],
        last_row["volume_ma_20"],
    ) == (0, 50, 1, 2.0**63)


def test_window_lengths_must_be_positive():
    with pytest.raises(ValueError):
        Windows(rsi=0)


@pytest.mark.parametrize(
    "operator",
    [
        indicators.moving_averages,
        indicators.ema_proxies,
        indicators.macd,
        indicators.relative_volume,
        indicators.rolling_volatility,
        indicators.bollinger_bands,
        indicators.price_momentum,
        indicators.percent_changes,
        indicators.rsi,
    ],
)
def test_individual_operators_append_columns_matching_mart(spark, operator):
    bars = make_staged_prices(
        spark,
        [
            bar("A", day, 10 + n * 7 % 11, open=12, volume=n)
            for n, day in enumerate(weekdays(60))
        ],
    )
    result = operator(bars)
    assert result.columns[: len(bars.columns)] == bars.columns
    compared_columns = ["date", *result.columns[len(bars.columns) :]]
    assert_same_rows(
        result.select(compared_columns),
        fct_technical_indicators(bars, RUN_DATE).select(compared_columns),
    )


def test_latest_indicators_match_last_row_per_ticker(spark, awkward):
    bars = stg_stock_prices(scan_table(spark, awkward, "raw_stock_prices"))
    windows = Windows(7, 60, 45, 3)
    latest = indicators.latest_indicators(bars, windows)
    full_history = indicators.with_indicators(bars, windows=windows).select(
        latest.columns
    )
    assert_same_rows(latest, get_latest_per_key(full_history, ["ticker"], ["date"]))


def round_half_up(value, places=2):
    if value is None:
        return None
    scaled = Fraction(value) * 10**places
    return Fraction(
        int(math.copysign(1, scaled)) * math.floor(abs(scaled) + Fraction(1, 2)),
        10**places,
    )


def exact_stddev(values):
    if len(values) < 2:
        return None
    variance = statistics.variance(values)
    with localcontext(prec=60):
        return (
            Fraction(Decimal(variance.numerator * variance.denominator).sqrt())
            / variance.denominator
        )


def reference_indicators(bars, windows):
    """Compute the expected indicators for the last bar using exact rational arithmetic."""
    closes = [Fraction(row["close"]) for row in bars]
    returns = [
        (
            round_half_up(100 * (close / Fraction(row["open"]) - 1))
            if row["open"]
            else None
        )
        for row, close in zip(bars, closes)
    ]
    volumes = [
        Fraction(row["volume"]) for row in bars[-20:] if row["volume"] is not None
    ]
    changes = [0, *(current - previous for previous, current in pairwise(closes))][
        -windows.rsi :
    ]
    gains = sum(max(change, 0) for change in changes)
    losses = sum(max(-change, 0) for change in changes)
    short_sma, long_sma, fast_sma, slow_sma = (
        statistics.mean(closes[-length:])
        for length in (windows.short, windows.long, 12, 26)
    )
    rsi = 100 * gains / (gains + losses) if losses else 100
    stddev = exact_stddev(closes[-20:])
    close = closes[-1]
    volume = bars[-1]["volume"]
    outside_bands = stddev is not None and abs(close - short_sma) > 2 * stddev
    numeric_indicators = {
        "sma_20": short_sma,
        "sma_50": long_sma,
        "macd": fast_sma - slow_sma,
        "volatility_30d": exact_stddev(
            [value for value in returns[-windows.volatility :] if value is not None]
        ),
        "bollinger_upper": None if stddev is None else short_sma + 2 * stddev,
        "bollinger_lower": None if stddev is None else short_sma - 2 * stddev,
        "rsi_14": rsi,
        "price_change_5d": close - closes[-6] if len(closes) > 5 else None,
        "pct_change_1d": (
            100 * (close / closes[-2] - 1) if len(closes) > 1 and closes[-2] else None
        ),
        "volume_ma_20": round_half_up(statistics.mean(volumes), 0) if volumes else None,
        "volume_ratio": (
            volume / statistics.mean(volumes)
            if volume is not None and sum(volumes)
            else None
        ),
    }
    return {
        **{
            name: None if value is None else float(round_half_up(value))
            for name, value in numeric_indicators.items()
        },
        "trend_signal": (
            "Neutral"
            if short_sma == long_sma
            else "Bullish" if short_sma > long_sma else "Bearish"
        ),
        "bollinger_signal": (
            "Normal"
            if not outside_bands
            else "Overbought" if close > short_sma else "Oversold"
        ),
        "rsi_signal": (
            "Neutral"
            if not losses or 30 <= rsi <= 70
            else "Overbought" if rsi > 70 else "Oversold"
        ),
    }


PRICES = st.sampled_from(["0", "10", "10.005", "10.01", "-3"]).map(
    Decimal
) | st.decimals(-1000, 100_000, places=4)
BARS = st.lists(
    st.tuples(PRICES, st.none() | PRICES, st.none() | st.integers(-10, 10**10)),
    min_size=1,
    max_size=45,
)


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(BARS, min_size=8, max_size=12),
    st.builds(Windows, *[st.integers(1, 30)] * 4),
)
def test_indicators_match_exact_reference_implementation(spark, series, windows):
    histories = [
        [
            bar(f"T{n:02d}", day, close, open=open_price, volume=volume)
            for day, (close, open_price, volume) in zip(weekdays(45), rows)
        ]
        for n, rows in enumerate(series)
    ]
    expected = [
        reference_indicators(bars[: end + 1], windows)
        for bars in histories
        for end in range(len(bars))
    ]
    actual = compute_indicator_rows(
        spark, [row for bars in histories for row in bars], windows=windows
    )
    assert [{name: row[name] for name in expected[0]} for row in actual] == expected
