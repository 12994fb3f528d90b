"""Per-ticker aggregate expressions over the daily mart, for the period ending on ``analysis_date``."""

from __future__ import annotations

from quotemill.functions import exact
from quotemill.functions.labels import TRENDS
from quotemill.functions.sql import literal

TRADING_DAYS_PER_YEAR = 252
RISK_FREE_PERCENT = 2

# Maps each point-in-time portfolio column to its source column in the daily mart.
SNAPSHOT_COLUMNS = {
    "current_price": "price",
    "current_volume": "volume",
    "volatility_30d": "volatility_30d",
    "rsi_14": "rsi_14",
    "trend_signal": "trend_signal",
    "return_1d": "pct_change_1d",
    "return_20d": "pct_change_20d",
    "return_ytd": "ytd_return_pct",
}


def _value_on_date(value: str, target_date: str = "analysis_date") -> str:
    return f"max({value}) FILTER (WHERE date = {target_date})"


def latest_snapshot() -> dict[str, str]:
    """Return the values on the analysis date, or nulls if it has no bar. Earlier bars are not forward-filled."""
    # Encode the trend as an integer, because a string in the buffer would force a sort aggregate instead of a hash one.
    trends = f"array({', '.join(map(literal, TRENDS))})"
    trend_index = _value_on_date(f"int(array_position({trends}, trend_signal)) - 1")
    return {
        name: _value_on_date(column) for name, column in SNAPSHOT_COLUMNS.items()
    } | {"trend_signal": f"get({trends}, {trend_index})"}


def period_return(days: int, price: str = "price") -> str:
    """Return the percent change over exactly ``days`` calendar days; null if the start has no bar, as on a weekend."""
    start_price = _value_on_date(price, f"date_sub(analysis_date, {days:d})")
    return exact.percent_change(
        exact.to_ticks(_value_on_date(price)), exact.to_ticks(start_price)
    )


def average_volume(volume: str = "volume") -> str:
    """Return the mean volume over the whole period."""
    return f"avg({volume})"


def sharpe_ratio(
    daily_return: str = "daily_return_pct",
    risk_free: float = RISK_FREE_PERCENT,
    periods: int = TRADING_DAYS_PER_YEAR,
) -> str:
    """Return the annualised excess return divided by annualised volatility; null if returns are constant."""
    ratio = f"({periods} * avg({daily_return}) - {risk_free}) / sqrt({periods} * var_samp({daily_return}))"
    return f"if(min({daily_return}) < max({daily_return}), {exact.round_from_hundredths(f'100 * {ratio}')}, NULL)"


def worst_period_return(change: str = "pct_change_20d") -> str:
    """Return the lowest 20-bar return. This is not a peak-to-trough drawdown and can be positive."""
    return f"min({change})"


def win_rate(daily_return: str = "daily_return_pct", date_col: str = "date") -> str:
    """Return the percentage of days that closed above their open. The denominator includes days with null returns."""
    return exact.percent(f"count_if({daily_return} > 0)", f"count({date_col})")


def period_figures(days: int, period_filter: str = "true") -> dict[str, str]:
    """Return all metrics for a period of ``days`` days, aggregated over the rows matching ``period_filter``."""

    def mask_to_period(column: str) -> str:
        return f"if({period_filter}, {column}, NULL)"

    return {
        "return_90d": period_return(days, mask_to_period("price")),
        "avg_volume_30d": average_volume(mask_to_period("volume")),
        "sharpe_ratio": sharpe_ratio(mask_to_period("daily_return_pct")),
        "max_drawdown_20d": worst_period_return(mask_to_period("pct_change_20d")),
        "win_rate_pct": win_rate(
            mask_to_period("daily_return_pct"), mask_to_period("date")
        ),
    }
