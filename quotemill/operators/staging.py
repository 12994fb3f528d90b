"""Staging layer: transforms raw rows into the clean bars and active instruments used by all downstream analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from quotemill.functions.exact import percent_change, to_ticks
from quotemill.functions.sql import case_when, literal, aliased_columns, with_columns
from quotemill.sources.schemas import BAR_KEY, BAR_VALUE_COLUMNS

# Predicates that detect inconsistent OHLC prices. A null price does not count as a violation.
OHLC_ISSUES = {
    "high_below_low": "high < low",
    "close_outside_range": "close > high OR close < low",
    "open_outside_range": "open > high OR open < low",
}

_COMPLETE = "ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL"
_HAS_ISSUE = f"({' OR '.join(OHLC_ISSUES.values())}) IS TRUE"
_DERIVED = {
    "has_data_quality_issue": _HAS_ISSUE,
    "daily_return_pct": percent_change(to_ticks("close"), to_ticks("open")),
    "intraday_range_pct": percent_change(to_ticks("high"), to_ticks("low")),
    "price_change": "close - open",
    "is_low_volume": "volume <=> 0",
}


def _with_derived(bars: DataFrame, *column_names: str) -> DataFrame:
    return with_columns(bars, **{name: _DERIVED[name] for name in column_names})


def filter_date_range(bars: DataFrame, start: date, end: date) -> DataFrame:
    """Return bars dated from ``start`` to ``end``, inclusive."""
    return bars.filter(f"date BETWEEN {literal(start)} AND {literal(end)}")


def filter_since(
    bars: DataFrame, reference_date: date | None, lookback_days: int = 0
) -> DataFrame:
    """Return bars on or after ``reference_date`` minus ``lookback_days``, or no rows if the date is None."""
    return bars.filter(
        f"date >= date_sub({literal(reference_date)}, {lookback_days:d})"
    )


def latest_trading_date(bars: DataFrame) -> date | None:
    """Collect the latest bar date as a scalar, so that filters using it can be pushed down to the scan."""
    return bars.selectExpr("max(date)").collect()[0][0]


def drop_incomplete_bars(bars: DataFrame) -> DataFrame:
    """Drop bars with a null ticker, date or close."""
    return bars.filter(_COMPLETE)


def flag_ohlc_issues(bars: DataFrame) -> DataFrame:
    """Flag bars with inconsistent OHLC prices."""
    return _with_derived(bars, "has_data_quality_issue")


def with_intraday_return(bars: DataFrame) -> DataFrame:
    """Add the open-to-close percentage return and price change."""
    return _with_derived(bars, "daily_return_pct", "price_change")


def with_intraday_range(bars: DataFrame) -> DataFrame:
    """Add the high-low range as a percentage of the low."""
    return _with_derived(bars, "intraday_range_pct")


def flag_zero_volume(bars: DataFrame) -> DataFrame:
    """Flag bars with zero volume. A null volume is not treated as zero."""
    return _with_derived(bars, "is_low_volume")


def clean_bars(raw_prices: DataFrame) -> DataFrame:
    """Drop incomplete or OHLC-inconsistent bars. Zero and negative prices are kept; quality checks report them."""
    return raw_prices.filter(f"{_COMPLETE} AND NOT ({_HAS_ISSUE})")


def stg_stock_prices(raw_prices: DataFrame) -> DataFrame:
    """Return clean bars with their intraday return, range and zero-volume flag. Requires no shuffle."""
    derived_exprs = (
        f"{expr} AS {name}"
        for name, expr in {**_DERIVED, "has_data_quality_issue": "false"}.items()
    )
    return clean_bars(raw_prices).selectExpr(
        *BAR_KEY, *BAR_VALUE_COLUMNS, "created_at", *derived_exprs
    )


def rejected_bars(raw_prices: DataFrame) -> DataFrame:
    """Return the raw bars that staging rejects, each with the first matching rejection reason."""
    reason = case_when({"null_close": "close IS NULL", **OHLC_ISSUES})
    output_columns = ("id", *BAR_KEY, "open", "high", "low", "close", "volume")
    return raw_prices.selectExpr(*output_columns, f"{reason} AS reason").filter(
        "reason IS NOT NULL"
    )


def active_instruments(metadata: DataFrame) -> DataFrame:
    """Return the active instruments. A null ``is_active`` is treated as inactive."""
    return metadata.filter("is_active")


def latest_prices(raw_prices: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the latest raw, uncleaned bar for each instrument in ``metadata``, including inactive ones."""
    value_columns = ("date", "close", "volume", "adj_close")
    latest = raw_prices.groupBy("ticker").agg(
        *aliased_columns(**{name: f"max_by({name}, date)" for name in value_columns})
    )
    return latest.join(metadata, "ticker").selectExpr(
        "ticker", "company_name", *value_columns
    )
