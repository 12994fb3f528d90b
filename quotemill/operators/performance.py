"""The daily mart: indicators with company metadata, daily ranks, year-to-date return and trading labels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_first

from quotemill.functions import labels
from quotemill.functions.exact import to_hundredths, percent_change, to_ticks
from quotemill.functions.frames import lag_expr
from quotemill.functions.sql import aliased_columns, explode_variants, with_columns
from quotemill.operators.ordering import with_group_row_number
from quotemill.operators.pieces import BUCKET_COLUMN, MonthPartitioner
from quotemill.operators.staging import filter_since
from quotemill.sources.schemas import BAR_KEY

RANK_EXPRESSIONS = {
    "daily_gain_rank": f"bigint({to_hundredths('pct_change_1d')})",
    "volume_rank": "volume",
    "volatility_rank": f"bigint({to_hundredths('volatility_30d')})",
}

PERFORMANCE_COLUMNS = (
    *("ticker", "company_name", "sector", "exchange", "date", "price", "volume"),
    *(
        "daily_return_pct",
        "pct_change_1d",
        "pct_change_20d",
        "volatility_30d",
        "rsi_14",
    ),
    *("sma_20", "sma_50", "macd", "trend_signal", "rsi_signal", "volume_ratio"),
    *RANK_EXPRESSIONS,
    *("ytd_return_pct", "trading_signal", "risk_category"),
)
# Estimated in-memory size of a mart row: eight bytes per column, doubled to allow for string data.
_ROW_BYTES = 16 * len(PERFORMANCE_COLUMNS)


def enrich_with_metadata(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add company, sector and exchange; these are null for tickers not in ``instruments``.

    The instruments table grows with the data, so Spark decides whether to broadcast it based on its size.
    """
    return df.join(
        instruments.selectExpr("ticker", "company_name", "sector", "exchange"),
        "ticker",
        "left",
    )


def with_previous_close(bars: DataFrame) -> DataFrame:
    """Add the close from the ticker's previous row in ``bars``."""
    return with_columns(bars, prev_close=lag_expr("close"))


def year_bases(bars: DataFrame) -> DataFrame:
    """Return the first close (``year_base``) and the first and last dates per ticker and calendar year."""
    aggs = aliased_columns(
        year_base="min_by(close, date)", first_date="min(date)", last_date="max(date)"
    )
    return bars.groupBy("ticker", *aliased_columns(year="year(date)")).agg(*aggs)


def with_ytd_return(bars: DataFrame, base_column: str | None = None) -> DataFrame:
    """Add the percent change since the ticker's first close of the calendar year in ``bars``.

    If a column already holds that close, pass its name as ``base_column`` to avoid the window and its shuffle.
    """
    ytd_window = (
        "OVER (PARTITION BY ticker, year(date) ORDER BY date ROWS UNBOUNDED PRECEDING)"
    )
    with_base_df = with_columns(
        bars,
        _base=(
            to_ticks(base_column)
            if base_column
            else f"first({to_ticks('close')}) {ytd_window}"
        ),
    )
    return with_base_df.selectExpr(
        *bars.columns, f"{percent_change(to_ticks('close'), '_base')} AS ytd_return_pct"
    )


def daily_ranks(
    df: DataFrame, *names: str, pieces: MonthPartitioner | None = None
) -> DataFrame:
    """Compute the named ranks (default: all three) within each date: descending, nulls first, ties broken by ticker.

    Each date has a row for every ticker, too many for a window partition. Instead, the values are unpivoted as integers
    and ranked in a single range-partitioned sort. ``df`` is read twice and should be materialized. If the ``pieces``
    partitioner is given, the shuffle that pivots the ranks back to one row per bar also applies its partitioning.
    """
    rank_names = dict(enumerate(names or RANK_EXPRESSIONS))
    unpivoted_df = df.selectExpr(
        *BAR_KEY,
        explode_variants(
            {"rank": n, "value": RANK_EXPRESSIONS[name]}
            for n, name in rank_names.items()
        ),
    )
    ranked_df = with_group_row_number(
        unpivoted_df, ["rank", "date"], [desc_nulls_first("value"), "ticker"]
    )
    pivot_aggs = {
        name: f"min(if(rank = {n}, place, NULL))" for n, name in rank_names.items()
    }
    if pieces is None:
        return ranked_df.groupBy(*BAR_KEY).agg(*aliased_columns(**pivot_aggs))

    # A window shares its sort with the downstream join, whereas a groupBy would also hold two hash tables in memory.
    keys = (BUCKET_COLUMN, *BAR_KEY)
    bar_window = f"PARTITION BY {', '.join(keys)} ORDER BY rank"
    unbounded_window = (
        f"OVER ({bar_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    window_exprs = {
        name: f"{agg} {unbounded_window}" for name, agg in pivot_aggs.items()
    }
    pivoted_df = with_columns(
        pieces.deal(ranked_df), **window_exprs, _nth=f"row_number() OVER ({bar_window})"
    )
    return pivoted_df.filter("_nth = 1").select(*keys, *pivot_aggs)


def with_daily_ranks(df: DataFrame, *names: str) -> DataFrame:
    """Add the rank columns computed by `daily_ranks`."""
    return df.join(daily_ranks(df, *names), list(BAR_KEY), "left").select(
        *df.columns, *(names or RANK_EXPRESSIONS)
    )


def daily_gain_rank(indicators: DataFrame) -> DataFrame:
    """Add each row's rank within its date by one-bar percent change."""
    return with_daily_ranks(indicators, "daily_gain_rank")


def volume_rank(indicators: DataFrame) -> DataFrame:
    """Add each row's rank within its date by volume."""
    return with_daily_ranks(indicators, "volume_rank")


def volatility_rank(indicators: DataFrame) -> DataFrame:
    """Add each row's rank within its date by volatility."""
    return with_daily_ranks(indicators, "volatility_rank")


def daily_metrics(indicators: DataFrame, base_column: str | None = None) -> DataFrame:
    """Add the daily mart columns that depend only on a ticker's own bars. Reuses the indicators' shuffle by ticker."""
    return with_columns(
        with_ytd_return(indicators, base_column),
        price="close",
        trading_signal=labels.trading_signal(),
        risk_category=labels.daily_risk_category(),
    )


def fct_daily_performance(
    indicators: DataFrame, instruments: DataFrame, first_day: date = date.min
) -> DataFrame:
    """Build the daily mart, optionally from ``first_day`` on. ``indicators`` must be materialized and cover that full year.

    The wide rows are shuffled once, into per-month buckets that can be written without another shuffle. The ranks are
    co-partitioned with them, as are the company metadata and the year's first close (one row per ticker and month).
    """
    df = filter_since(indicators, first_day)
    partitioner = MonthPartitioner(df, _ROW_BYTES)
    yearly_df = enrich_with_metadata(year_bases(indicators), instruments)
    monthly_df = with_columns(
        yearly_df,
        date="explode(sequence(trunc(first_date, 'month'), last_date, INTERVAL 1 MONTH))",
    )
    metadata_df = partitioner.deal(monthly_df).drop("date")

    # Both sides of each join grow with the ticker count, so neither is broadcast.
    ranked_df = partitioner.deal(df).join(
        daily_ranks(df, pieces=partitioner).hint("merge"), [BUCKET_COLUMN, *BAR_KEY]
    )
    enriched_df = ranked_df.join(metadata_df.hint("merge"), [BUCKET_COLUMN, "ticker"])
    return daily_metrics(enriched_df, "year_base").select(*PERFORMANCE_COLUMNS)
