"""Jobs that build and publish the views and data marts."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame

from quotemill.functions.sql import aliased_columns, struct
from quotemill.operators.indicators import (
    DEFAULT_WINDOWS,
    Windows,
    fct_technical_indicators,
)
from quotemill.operators.merge import diff_rows, exclude_keys
from quotemill.operators.performance import fct_daily_performance
from quotemill.operators.portfolio import fct_portfolio_analytics
from quotemill.operators.skew import broadcast_if_small
from quotemill.operators.staging import (
    active_instruments,
    latest_prices,
    filter_since,
    stg_stock_prices,
)
from quotemill.session import checkpoint
from quotemill.sources.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from quotemill.sources.table import BY_MONTH, Table
from quotemill.sources.warehouse import (
    BASE_TABLES,
    INDICATORS,
    LATEST_PRICES,
    MARTS,
    METADATA,
    PERFORMANCE,
    PORTFOLIO,
    PRICES,
    STAGED_METADATA,
    STAGED_PRICES,
    Warehouse,
)


def publish_staging(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish the cleaned bars and active instruments as staging views, and return them keyed by name."""
    views = {
        STAGED_PRICES: stg_stock_prices(warehouse.read(PRICES)),
        STAGED_METADATA: active_instruments(warehouse.read(METADATA)),
    }
    return {name: warehouse.materialize(df, name, "view") for name, df in views.items()}


def register_sql_views(warehouse: Warehouse) -> None:
    """Register the views and any existing base tables and marts for use with ``spark.sql`` in this session."""
    publish_staging(warehouse)
    warehouse.materialize(
        latest_prices(warehouse.read(PRICES), warehouse.read(METADATA)),
        LATEST_PRICES,
        "view",
    )
    for table_name in (*BASE_TABLES, *MARTS):
        table = warehouse.table(table_name)
        if table.exists:
            warehouse.materialize(table.read(), table_name, "view")


def build_indicators(
    warehouse: Warehouse, as_of: date, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Rebuild the indicator mart, recording the source commit and parameters that `update_indicators` needs."""
    prices = warehouse.table(PRICES)
    mart_df = fct_technical_indicators(stg_stock_prices(prices.read()), as_of, windows)
    return warehouse.materialize(
        mart_df,
        INDICATORS,
        prices=prices.commit,
        as_of=str(as_of),
        windows=asdict(windows),
    )


def _build_daily(warehouse: Warehouse) -> DataFrame:
    indicators = warehouse.table(INDICATORS)
    dimension = warehouse.table(METADATA)
    mart_df = fct_daily_performance(
        indicators.read(), active_instruments(dimension.read())
    )
    return warehouse.materialize(
        mart_df,
        PERFORMANCE,
        rebalance=False,
        indicators=indicators.commit,
        metadata=dimension.commit,
    )


def _build_portfolio(warehouse: Warehouse) -> DataFrame:
    performance = warehouse.table(PERFORMANCE)
    return warehouse.materialize(
        fct_portfolio_analytics(performance.read()), PORTFOLIO, daily=performance.commit
    )


def get_last_complete_build(warehouse: Warehouse) -> Warehouse:
    """Return a warehouse snapshot pinned to the latest portfolio mart and the commits it was built from.

    Later writes to the marts, prices and instruments are not visible in the snapshot.
    """
    portfolio = warehouse.table(PORTFOLIO)
    if not portfolio.notes:
        raise FileNotFoundError(f"build the marts in {warehouse.folder} first")
    performance = warehouse.table(PERFORMANCE, portfolio.notes["daily"])
    indicators = warehouse.table(INDICATORS, performance.notes["indicators"])
    mart_commits = {
        PORTFOLIO: portfolio.commit,
        PERFORMANCE: performance.commit,
        INDICATORS: indicators.commit,
    }
    source_commits = {
        METADATA: performance.notes["metadata"],
        PRICES: indicators.notes["prices"],
    }
    return Warehouse(warehouse.spark, warehouse.folder, mart_commits | source_commits)


def build_marts(
    warehouse: Warehouse, as_of: date, windows: Windows = DEFAULT_WINDOWS
) -> dict[str, DataFrame]:
    """Publish the staging views and rebuild the marts in dependency order, each from its materialized upstream table.

    Returns the five published relations keyed by name.
    """
    staging_views = publish_staging(warehouse)
    indicators_df = build_indicators(warehouse, as_of, windows)
    performance_df = _build_daily(warehouse)
    portfolio_df = _build_portfolio(warehouse)
    return {
        **staging_views,
        INDICATORS: indicators_df,
        PERFORMANCE: performance_df,
        PORTFOLIO: portfolio_df,
    }


def _find_first_changed_dates(before: Table, after: Table) -> DataFrame:
    """Return the earliest changed date for each ticker whose bars differ between two commits of the price table."""
    months = after.periods_changed_since(before)
    old_df, new_df = (
        table.read(months).selectExpr(*BAR_KEY, f"{struct(BAR_VALUE_COLUMNS)} AS bar")
        for table in (before, after)
    )
    return (
        diff_rows(old_df, new_df, BAR_KEY)
        .groupBy("ticker")
        .agg(*aliased_columns(first_change="min(date)"))
    )


def update_indicators(warehouse: Warehouse) -> DataFrame:
    """Incrementally update the indicator mart from the price table and return the changed rows.

    Only tickers with changed bars are recomputed, and only monthly partitions with changed rows are rewritten. The
    result matches a full rebuild with the mart's stored as-of date and windows, because indicators never depend on
    other tickers or later bars.
    """
    prices = warehouse.table(PRICES)
    mart = warehouse.table(INDICATORS)
    if not mart.notes:
        raise FileNotFoundError(
            f"build the indicator mart at {mart.folder} before updating it"
        )
    as_of = date.fromisoformat(mart.notes["as_of"])
    windows = Windows(**mart.notes["windows"])
    changed_tickers_df = checkpoint(
        _find_first_changed_dates(
            warehouse.table(PRICES, commit=mart.notes["prices"]), prices
        )
    )
    mart.notes["prices"] = prices.commit

    start_date = changed_tickers_df.selectExpr("min(first_change)").first()[0]
    changed_tickers_df = broadcast_if_small(changed_tickers_df)

    def filter_affected_rows(indicators_df: DataFrame) -> DataFrame:
        return (
            filter_since(indicators_df, start_date)
            .join(changed_tickers_df, "ticker")
            .filter("date >= first_change")
            .drop("first_change")
        )

    price_history_df = stg_stock_prices(
        prices.read().join(changed_tickers_df, "ticker", "left_semi")
    )
    recomputed_df = fct_technical_indicators(
        price_history_df, as_of, windows, start_date
    )
    changes_df = checkpoint(
        diff_rows(
            filter_affected_rows(mart.read()),
            filter_affected_rows(recomputed_df),
            BAR_KEY,
        )
    )
    if months := BY_MONTH.count(changes_df):
        upserts_df = changes_df.filter("change_type <> 'deleted'").drop("change_type")
        mart.replace_periods(
            exclude_keys(mart.read(months), changes_df, BAR_KEY).unionByName(
                upserts_df
            ),
            months,
        )
        warehouse.materialize(mart.read(), INDICATORS, "view")
    return changes_df


def _update_daily(warehouse: Warehouse) -> None:
    """Rebuild the daily performance mart starting from the first month with changed indicators.

    Later months are included because all year-to-date returns depend on the year's first close. A change to the
    dimension triggers a full rebuild.
    """
    indicators, dimension, performance = (
        warehouse.table(name) for name in (INDICATORS, METADATA, PERFORMANCE)
    )
    changed_months = None
    if performance.notes.get("metadata") == dimension.commit:
        changed_months = indicators.periods_changed_since(
            warehouse.table(INDICATORS, commit=performance.notes["indicators"])
        )
    if changed_months is None:
        _build_daily(warehouse)
    elif changed_months:
        start_date = date.fromisoformat(min(changed_months))
        since_year_start_df = indicators.read_since(start_date.replace(month=1))
        recomputed_df = fct_daily_performance(
            since_year_start_df, active_instruments(dimension.read()), start_date
        )
        performance.notes["indicators"] = indicators.commit
        performance.replace_periods(
            recomputed_df,
            changed_months.union(BY_MONTH.count(indicators.read_since(start_date))),
        )
        warehouse.materialize(performance.read(), PERFORMANCE, "view")


def update_marts(warehouse: Warehouse) -> None:
    """Incrementally update all three marts, rewriting only their recent monthly partitions.

    The two-year retention window stays anchored to the last full build, so run `build_marts` periodically.
    """
    update_indicators(warehouse)
    _update_daily(warehouse)
    _build_portfolio(warehouse)
