"""Technical indicators computed over each ticker's cleaned bars.

Window frames count bars, not days, and are shorter at the start of a history. Moving averages use the difference of two
cumulative sums, so the 200-bar average costs no more than the 12-bar one. Computing all indicators takes one
shuffle, one sort and two window passes; Catalyst prunes the aggregates of indicators that are not selected.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame

from quotemill.functions import exact, labels
from quotemill.functions.frames import (
    TICKER_WINDOW_DESC,
    BAR_NUMBER,
    BAR_NUMBER_DESC,
    lag_expr,
    frame_size,
    lead_expr,
    rolling_agg,
    cumulative_agg,
    rolling_sum,
)
from quotemill.functions.sql import literal, aliased_columns, with_columns

# Non-configurable window lengths, in bars, and the Bollinger Band offset from the centre in standard deviations.
YEARLY_BARS = 200
MACD_FAST_BARS = 12
MACD_SLOW_BARS = 26
VOLUME_BARS = 20
BAND_BARS = 20
BAND_WIDTH = 2
MOMENTUM_BARS = (1, 5, 20)

RETENTION_YEARS = 2

PASSTHROUGH_COLUMNS = (
    "ticker",
    "date",
    "close",
    "adj_close",
    "volume",
    "daily_return_pct",
)


@dataclass(frozen=True)
class Windows:
    """Configurable window lengths, in bars. Output column names always use the default lengths."""

    short: int = 20
    long: int = 50
    volatility: int = 30
    rsi: int = 14

    def __post_init__(self) -> None:
        if not all(isinstance(length, int) and length >= 1 for length in astuple(self)):
            raise ValueError(f"window lengths must be positive whole numbers: {self}")


DEFAULT_WINDOWS = Windows()


def _with_scaled_integers(bars: DataFrame) -> DataFrame:
    close_ticks = exact.to_ticks("close")
    return_hundredths = exact.to_hundredths("daily_return_pct")
    return bars.selectExpr(
        "*", f"{close_ticks} AS _close", f"{return_hundredths} AS _return"
    )


def _moving_average_lengths(windows: Windows) -> list[int]:
    return sorted(
        {windows.short, windows.long, YEARLY_BARS, MACD_FAST_BARS, MACD_SLOW_BARS}
    )


def _short_frames(windows: Windows) -> dict[str, tuple[str, int]]:
    """Map each rolling input other than the close sums to its aggregate expression and window length."""
    return {
        "_close_variance": ("var_samp(_close)", BAND_BARS),
        "_return_variance": ("var_samp(_return)", windows.volatility),
        "_return_count": ("count(_return)", windows.volatility),
        "_volume_total": ("sum(double(volume))", VOLUME_BARS),
        "_volume_count": ("count(volume)", VOLUME_BARS),
        "_rises": ("sum(greatest(_close - _close_1_ago, 0))", windows.rsi),
        "_falls": ("sum(greatest(_close_1_ago - _close, 0))", windows.rsi),
    }


def _with_frame_totals(
    bars: DataFrame, windows: Windows, start: str | None = None
) -> DataFrame:
    """Add each bar's rolling aggregates as underscore-prefixed columns.

    If ``start`` is given, only bars on or after it are returned. Earlier bars outside all of their window frames are
    filtered out before the more expensive second pass.
    """
    max_length = max(YEARLY_BARS, *astuple(windows))
    cumulative_df = _with_scaled_integers(bars).selectExpr(
        "*",
        f"double({BAR_NUMBER}) AS _bar",
        f"{cumulative_agg('sum(bigint(_close))')} AS _closes_so_far",
        *(
            f"{lag_expr('_close', offset)} AS _close_{offset}_ago"
            for offset in MOMENTUM_BARS
        ),
        f"{lead_expr('date', max_length)} AS _needed_until",
    )
    if start:
        # The first predicate is redundant, but lets Catalyst prune both window passes when no indicator is selected.
        cumulative_df = cumulative_df.filter(
            f"date >= {start} OR (_needed_until < {start}) IS NOT TRUE"
        )
    rolling_df = cumulative_df.selectExpr(
        "*",
        *(
            f"{rolling_sum('_closes_so_far', length)} AS _closes_{length}"
            for length in _moving_average_lengths(windows)
        ),
        *(
            f"{rolling_agg(*frame)} AS {name}"
            for name, frame in _short_frames(windows).items()
        ),
    )
    return rolling_df.filter(f"date >= {start}") if start else rolling_df


def _indicator_exprs(windows: Windows) -> dict[str, str]:
    """Return each indicator's SQL expression, in mart column order. Signals use the unrounded rolling aggregates."""

    def bar_count(length: int) -> str:
        return frame_size("_bar", length)

    def mean_close(length: int) -> str:
        return exact.ticks_to_rounded_price(f"_closes_{length}", bar_count(length))

    def cross_multiply(left_length: int, right_length: int) -> tuple[str, str]:
        return (
            f"_closes_{left_length} * {bar_count(right_length)}",
            f"_closes_{right_length} * {bar_count(left_length)}",
        )

    # Compute the bands at the scale of the short window's sum to defer division until the rounding step.
    centre = f"_closes_{windows.short}"
    scale = bar_count(windows.short)
    band_offset = exact.stddev_from_variance(
        "_close_variance", bar_count(BAND_BARS), times=f"{BAND_WIDTH} * {scale}"
    )

    def band_expr(sign: str) -> str:
        return exact.round_from_hundredths(
            f"({centre} {sign} {band_offset}) / ({exact.TICKS_PER_CENT}D * {scale})"
        )

    return {
        "sma_20": mean_close(windows.short),
        "sma_50": mean_close(windows.long),
        "sma_200": mean_close(YEARLY_BARS),
        "ema_12": mean_close(MACD_FAST_BARS),
        "ema_26": mean_close(MACD_SLOW_BARS),
        "macd": exact.ticks_to_rounded_price(
            " - ".join(cross_multiply(MACD_FAST_BARS, MACD_SLOW_BARS)),
            f"{bar_count(MACD_FAST_BARS)} * {bar_count(MACD_SLOW_BARS)}",
        ),
        "volatility_30d": exact.round_from_hundredths(
            exact.stddev_from_variance("_return_variance", "_return_count")
        ),
        "bollinger_upper": band_expr("+"),
        "bollinger_lower": band_expr("-"),
        "rsi_14": f"if(_falls = 0, 100D, {exact.percent('_rises', '_rises + _falls')})",
        **{
            f"price_change_{k}d": exact.ticks_to_rounded_price(
                f"_close - _close_{k}_ago"
            )
            for k in MOMENTUM_BARS
        },
        **{
            f"pct_change_{k}d": exact.percent_change("_close", f"_close_{k}_ago")
            for k in (1, 20)
        },
        "volume_ma_20": exact.integer_mean("_volume_total", "_volume_count"),
        "volume_ratio": exact.round_from_hundredths(
            "try_divide(100D * _volume_count * volume, _volume_total)"
        ),
        "trend_signal": labels.trend_signal(
            *cross_multiply(windows.short, windows.long)
        ),
        "bollinger_signal": labels.bollinger_signal(
            f"_close * {scale} - {centre}", band_offset, f"-{band_offset}"
        ),
        "rsi_signal": labels.rsi_signal("_rises", "_falls"),
    }


def with_indicators(
    bars: DataFrame,
    *names: str,
    windows: Windows = DEFAULT_WINDOWS,
    start: str | None = None,
) -> DataFrame:
    """Add the named indicators (default: all) to staged bars. ``start`` is a SQL expression for the first output date."""
    exprs = _indicator_exprs(windows)
    indicator_columns = (f"{exprs[name]} AS {name}" for name in names or exprs)
    return _with_frame_totals(bars, windows, start).selectExpr(
        *bars.columns, *indicator_columns
    )


def latest_indicators(
    bars: DataFrame, windows: Windows = DEFAULT_WINDOWS, **extra_aggs: str
) -> DataFrame:
    """Return each ticker's latest staged bar with all indicators, aggregating once per ticker rather than per bar.

    ``extra_aggs`` are computed in the same pass. They cover all bars and can reference ``pct_change_20d``.
    """
    exprs = _indicator_exprs(windows)
    lagged_closes = {
        f"_close_{k}_ago": f"lead(_close, {k}) OVER ({TICKER_WINDOW_DESC})"
        for k in MOMENTUM_BARS
    }
    ranked_df = with_columns(
        _with_scaled_integers(bars), _age=BAR_NUMBER_DESC, **lagged_closes
    )
    frames = {
        **{
            name: (f"max({name})", 1)
            for name in (*PASSTHROUGH_COLUMNS[1:], "_close", *lagged_closes)
        },
        **{
            f"_closes_{length}": ("sum(_close)", length)
            for length in _moving_average_lengths(windows)
        },
        **_short_frames(windows),
    }
    frame_aggs = {
        name: f"{aggregate} FILTER (WHERE _age <= {length})"
        for name, (aggregate, length) in frames.items()
    }
    by_ticker = with_columns(ranked_df, pct_change_20d=exprs["pct_change_20d"]).groupBy(
        "ticker"
    )
    indicator_columns = (f"{expr} AS {name}" for name, expr in exprs.items())
    return by_ticker.agg(
        *aliased_columns(_bar="count(*)", **frame_aggs, **extra_aggs)
    ).selectExpr(*PASSTHROUGH_COLUMNS, *indicator_columns, *extra_aggs)


def moving_averages(
    bars: DataFrame, short: int = Windows.short, long: int = Windows.long
) -> DataFrame:
    """Add the short, long and yearly moving averages of the close, and the trend signal from the first two."""
    return with_indicators(
        bars,
        "sma_20",
        "sma_50",
        "sma_200",
        "trend_signal",
        windows=Windows(short, long),
    )


def ema_proxies(bars: DataFrame) -> DataFrame:
    """Add ``ema_12`` and ``ema_26`` as simple moving averages. See `smoothing.exponential_macd` for true EMAs."""
    return with_indicators(bars, "ema_12", "ema_26")


def macd(bars: DataFrame) -> DataFrame:
    """Add MACD, computed as the 12-bar minus the 26-bar simple moving average of the close."""
    return with_indicators(bars, "macd")


def relative_volume(bars: DataFrame) -> DataFrame:
    """Add the 20-bar average volume and the ratio of the day's volume to that average."""
    return with_indicators(bars, "volume_ma_20", "volume_ratio")


def rolling_volatility(bars: DataFrame, length: int = Windows.volatility) -> DataFrame:
    """Add the rolling sample standard deviation of the open-to-close return, in percent and not annualised."""
    return with_indicators(bars, "volatility_30d", windows=Windows(volatility=length))


def bollinger_bands(bars: DataFrame, centre: int = Windows.short) -> DataFrame:
    """Add Bollinger Bands two 20-bar standard deviations around the ``centre``-bar average close, and their signal."""
    return with_indicators(
        bars,
        "bollinger_upper",
        "bollinger_lower",
        "bollinger_signal",
        windows=Windows(centre),
    )


def price_momentum(bars: DataFrame) -> DataFrame:
    """Add the change in close over 1, 5 and 20 bars."""
    return with_indicators(
        bars, *(f"price_change_{offset}d" for offset in MOMENTUM_BARS)
    )


def percent_changes(bars: DataFrame) -> DataFrame:
    """Add the percent change in close over 1 and 20 bars."""
    return with_indicators(bars, "pct_change_1d", "pct_change_20d")


def rsi(bars: DataFrame, length: int = Windows.rsi) -> DataFrame:
    """Add RSI (gains as a percentage of gains plus losses in the window, or 100 with no losses) and its signal."""
    return with_indicators(bars, "rsi_14", "rsi_signal", windows=Windows(rsi=length))


def gain_loss(bars: DataFrame, length: int = Windows.rsi) -> DataFrame:
    """Add the unrounded RSI inputs: each bar's gain and loss (both 0 on the first bar) and their rolling averages."""
    ticks_per_unit = f"{exact.TICKS_PER_UNIT}D"
    return _with_frame_totals(bars, Windows(rsi=length)).selectExpr(
        *bars.columns,
        f"greatest(_close - _close_1_ago, 0) / {ticks_per_unit} AS gain",
        f"greatest(_close_1_ago - _close, 0) / {ticks_per_unit} AS loss",
        f"_rises / ({ticks_per_unit} * {frame_size('_bar', length)}) AS avg_gain",
        f"_falls / ({ticks_per_unit} * {frame_size('_bar', length)}) AS avg_loss",
    )


def retention_start(as_of: date, years: int = RETENTION_YEARS) -> str:
    """Return a SQL expression for the first day of the marts' retention period."""
    return f"add_months({literal(as_of)}, {-12 * years:d})"


def retain_recent(
    df: DataFrame, as_of: date, years: int = RETENTION_YEARS
) -> DataFrame:
    """Keep rows from ``years`` before ``as_of`` onwards. Apply this last, as window functions need the older bars."""
    return df.filter(f"date >= {retention_start(as_of, years)}")


def fct_technical_indicators(
    bars: DataFrame,
    as_of: date,
    windows: Windows = DEFAULT_WINDOWS,
    first_day: date | None = None,
) -> DataFrame:
    """Build the indicator mart from staged bars for the two-year retention period, optionally from ``first_day`` on."""
    start = f"greatest({retention_start(as_of)}, {literal(first_day)})"
    return with_indicators(
        bars.selectExpr(*PASSTHROUGH_COLUMNS), windows=windows, start=start
    )
