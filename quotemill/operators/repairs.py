"""Detect data issues that pass row-level checks but still distort the marts: stale prices and malformed tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotemill.functions.frames import BAR_NUMBER, lag_expr, lead_expr, cumulative_agg
from quotemill.functions.sql import aliased_columns, with_columns
from quotemill.operators.quality import check_relationship
from quotemill.sources.schemas import BAR_KEY

HALT_BARS = 3


def trading_halts(bars_df: DataFrame, min_bars: int = HALT_BARS) -> DataFrame:
    """Find runs of consecutive bars with an unchanged close and no high-low range.

    These push volatility towards 0 and the RSI to 100, making an untradable ticker appear low-risk. A run's
    ``kind`` is ``stale_quotes`` if any of its bars has positive volume, and ``halt`` otherwise.
    """
    flagged_df = with_columns(
        bars_df,
        frozen=f"(close = {lag_expr('close')} AND (high > low) IS NOT TRUE) IS TRUE",
        bar=BAR_NUMBER,
        next_date=lead_expr("date"),
    )
    runs_df = with_columns(
        flagged_df, run=f"bar - {cumulative_agg('count_if(frozen)')}"
    ).filter("frozen")
    halts_df = runs_df.groupBy("ticker", "run", "close").agg(
        *aliased_columns(
            first_date="min(date)",
            last_date="max(date)",
            frozen_bars="count(*)",
            resumed_on="max_by(next_date, date)",
            traded_bars="count_if(volume > 0)",
            kind="if(any(volume > 0), 'stale_quotes', 'halt')",
        )
    )
    return halts_df.filter(f"frozen_bars >= {min_bars:d}").drop("run")


def ticker_aliases(raw_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Find unknown tickers that match a known one when trimmed and uppercased, and report the effect of merging them.

    ``recoverable_bars`` would fill gaps in the known ticker's history; ``colliding_bars`` fall on dates it already has.
    """
    bar_keys_df = raw_df.select(*BAR_KEY)
    malformed_df = with_columns(bar_keys_df, known_ticker="upper(trim(ticker))").filter(
        "known_ticker <> ticker"
    )
    aliases_df = check_relationship(malformed_df, metadata_df, "ticker").join(
        metadata_df.selectExpr("ticker AS known_ticker"), "known_ticker"
    )
    existing_keys_df = bar_keys_df.selectExpr(
        "ticker AS known_ticker", "date", "true AS taken"
    )
    grouped_aliases = aliases_df.join(
        existing_keys_df, ["known_ticker", "date"], "left"
    ).groupBy("ticker", "known_ticker")
    return grouped_aliases.agg(
        *aliased_columns(
            recoverable_bars="count_if(taken IS NULL)", colliding_bars="count(taken)"
        )
    )
