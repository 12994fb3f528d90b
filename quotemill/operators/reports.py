"""Reports on the portfolio mart.

Reports sort on the mart's original values and then fill nulls with defaults. A ticker with a null return therefore
displays 0 and counts as 0 in means and percentiles, but still sorts after all tickers with negative returns.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc, desc_nulls_last, expr
from pyspark.sql.types import NumericType

from quotemill.functions import labels
from quotemill.functions.sql import literal, aliased_columns, with_columns
from quotemill.operators.ordering import (
    with_global_row_number,
    with_group_row_number,
    get_top_n,
)

# Default values for nulls in reports. Numeric columns not listed here default to 0.
REPORT_DEFAULTS = {
    "rsi_14": 50,
    "recommendation": "Hold",
    "performance_grade": "C",
    "risk_category": "Medium Risk",
    "sector": "Unknown",
    "company_name": "Unknown",
}


def fill_portfolio_defaults(portfolio_df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns (all by default), filling nulls with the report defaults."""

    def build_fill_expr(column: str) -> str:
        data_type = portfolio_df.schema[column].dataType
        default = REPORT_DEFAULTS.get(
            column, 0 if isinstance(data_type, NumericType) else None
        )
        return f"coalesce({column}, CAST({literal(default)} AS {data_type.simpleString()})) AS {column}"

    return portfolio_df.selectExpr(
        *map(build_fill_expr, columns or portfolio_df.columns)
    )


def fallback_risk_category(portfolio_df: DataFrame) -> DataFrame:
    """Derive ``risk_category`` for every ticker if the column is missing or entirely null."""
    if (
        "risk_category" in portfolio_df.columns
        and not portfolio_df.filter("risk_category IS NOT NULL").isEmpty()
    ):
        return portfolio_df
    return with_columns(portfolio_df, risk_category=labels.report_risk_category())


def _order_by_return_desc() -> list[Column]:
    return [desc_nulls_last("return_20d"), asc("ticker")]


def _coalesce_zero(column: str) -> Column:
    return expr(f"coalesce({column}, 0)")


def portfolio_leaderboard(portfolio_df: DataFrame) -> DataFrame:
    """Rank all tickers by 20-day return, with nulls last in ``place`` and nulls first in ``mart_place``.

    ``mart_place`` is a cyclic shift of ``place``, so only one sort is needed.
    """
    ranked_df, row_count = with_global_row_number(portfolio_df, _order_by_return_desc())
    null_count = ranked_df.filter("return_20d IS NULL").count()
    return fill_portfolio_defaults(
        with_columns(
            ranked_df,
            mart_place=f"(place - 1 + {null_count}) % {max(row_count, 1)} + 1",
        )
    )


def top_performer(portfolio_df: DataFrame) -> DataFrame:
    """Return the first row of the leaderboard."""
    return fill_portfolio_defaults(
        portfolio_df.orderBy(*_order_by_return_desc()).limit(1)
    )


_MEANS = {
    "avg_return_20d": "avg(coalesce(return_20d, 0))",
    "avg_volatility_30d": "avg(coalesce(volatility_30d, 0))",
}


def portfolio_overview(portfolio_df: DataFrame) -> DataFrame:
    """Compute the summary metrics, including the top performer, in a single pass."""
    return portfolio_df.agg(
        *aliased_columns(
            ticker_count="count(*)",
            **_MEANS,
            strong_buys="count_if(recommendation = 'Strong Buy')",
            top_ticker="min_by(ticker, struct(return_20d IS NULL, -return_20d, ticker))",
            top_return_20d="if(count(*) > 0, coalesce(max(return_20d), 0), NULL)",
        )
    )


def sector_summary(portfolio_df: DataFrame) -> DataFrame:
    """Compute mean return, mean volatility and ticker count per sector. Unlike in the mart, nulls count as 0."""
    filled_df = fill_portfolio_defaults(
        portfolio_df, "sector", "return_20d", "volatility_30d"
    )
    return filled_df.groupBy("sector").agg(
        *aliased_columns(**_MEANS, stock_count="count(*)")
    )


def holdings_report(portfolio_df: DataFrame) -> DataFrame:
    """Build the holdings table with numbers formatted for display. Casting to decimal rounds halves away from zero."""

    def format_decimal(
        column: str, scale: int, prefix: str = "", suffix: str = ""
    ) -> str:
        return f"concat({literal(prefix)}, string(CAST({column} AS DECIMAL(38, {scale}))), {literal(suffix)})"

    percent_columns = ("return_1d", "return_20d", "volatility_30d")
    holdings_df = portfolio_df.selectExpr(
        "ticker",
        "company_name",
        "current_price",
        *percent_columns,
        "rsi_14",
        "recommendation",
        "performance_grade",
    )
    ranked_df, _ = with_global_row_number(holdings_df, _order_by_return_desc())
    return with_columns(
        fill_portfolio_defaults(ranked_df),
        current_price=format_decimal("current_price", 2, prefix="$"),
        **{column: format_decimal(column, 2, suffix="%") for column in percent_columns},
        rsi_14=format_decimal("rsi_14", 1),
    )


def _top_by(
    portfolio_df: DataFrame, primary_sort_key: Column, count: int, *columns: str
) -> DataFrame:
    top_df = get_top_n(
        portfolio_df, [primary_sort_key, *_order_by_return_desc()], count
    )
    return fill_portfolio_defaults(top_df, "place", "ticker", "company_name", *columns)


def top_gainers(portfolio_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the tickers with the highest 20-day return, regardless of sign."""
    return _top_by(
        portfolio_df,
        _coalesce_zero("return_20d").desc(),
        count,
        "return_20d",
        "current_price",
        "recommendation",
    )


def top_losers(portfolio_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the tickers with the lowest 20-day return, regardless of sign."""
    return _top_by(
        portfolio_df,
        _coalesce_zero("return_20d").asc(),
        count,
        "return_20d",
        "current_price",
        "recommendation",
    )


def top_movers(portfolio_df: DataFrame, count: int = 10) -> DataFrame:
    """Union the top gainers and losers. In a small portfolio a ticker can appear in both lists."""
    gainers_df = top_gainers(portfolio_df, count).selectExpr(
        "'gainers' AS list_name", "*"
    )
    return gainers_df.union(
        top_losers(portfolio_df, count).selectExpr("'losers' AS list_name", "*")
    )


def top_sharpe(portfolio_df: DataFrame, count: int = 15) -> DataFrame:
    """Return the tickers with the highest Sharpe ratio. Nulls count as 0 and so rank above negative ratios."""
    return _top_by(
        portfolio_df,
        _coalesce_zero("sharpe_ratio").desc(),
        count,
        "sharpe_ratio",
        "return_20d",
        "volatility_30d",
    )


def recommendation_lists(portfolio_df: DataFrame) -> DataFrame:
    """Build the ``Strong Buy``, ``Buy`` and ``Sell`` (including ``Strong Sell``) screens, highest return first."""
    output_columns = (
        "ticker",
        "company_name",
        "return_20d",
        "rsi_14",
        "performance_grade",
    )
    recommendations_df = portfolio_df.filter("recommendation <> 'Hold'").selectExpr(
        "if(recommendation = 'Strong Sell', 'Sell', recommendation) AS list_name",
        *output_columns,
    )
    ranked_df = with_group_row_number(
        recommendations_df, ["list_name"], _order_by_return_desc()
    )
    return fill_portfolio_defaults(ranked_df, "list_name", "place", *output_columns)


def risk_distribution(portfolio_df: DataFrame) -> DataFrame:
    """Count tickers per risk category, largest category first."""
    categories_df = fill_portfolio_defaults(portfolio_df, "risk_category")
    counts_df = categories_df.groupBy("risk_category").agg(
        *aliased_columns(ticker_count="count(*)")
    )
    return get_top_n(
        counts_df,
        [desc("ticker_count"), asc("risk_category")],
        len(labels.RISK_CLASSES),
    )


def _rank_by_volatility(filled_df: DataFrame, quantile: float) -> tuple[DataFrame, str]:
    """Return rows ranked by descending volatility and the exact, linearly interpolated quantile as a SQL literal.

    Spark's exact percentile collects all distinct values in one task; this reads only the two adjacent to the quantile.
    """
    ranked_df, row_count = with_global_row_number(
        filled_df, [desc("volatility_30d"), asc("ticker")]
    )
    if not row_count:
        return ranked_df, "double(NULL)"
    quantile_rank = row_count - Fraction(str(quantile)) * (row_count - 1)
    bounds_df = ranked_df.filter(
        f"place BETWEEN {math.floor(quantile_rank)} AND {math.ceil(quantile_rank)}"
    ).select("volatility_30d")
    bounds = sorted(Fraction(str(row.volatility_30d)) for row in bounds_df.collect())
    return ranked_df, literal(
        float(
            bounds[0]
            + (bounds[-1] - bounds[0]) * (math.ceil(quantile_rank) - quantile_rank)
        )
    )


def risk_return_quadrants(portfolio_df: DataFrame) -> DataFrame:
    """Classify each ticker against median volatility and zero return. Values equal to a threshold count as low."""
    columns = (
        "ticker",
        "company_name",
        "sector",
        "volatility_30d",
        "return_20d",
        "current_volume",
    )
    filled_df = fill_portfolio_defaults(portfolio_df, *columns)
    _, median = _rank_by_volatility(filled_df.select("ticker", "volatility_30d"), 0.5)
    return with_columns(
        filled_df,
        median_volatility=median,
        high_volatility=f"volatility_30d > {median}",
        positive_return="return_20d > 0",
    )


def high_risk_screen(portfolio_df: DataFrame, quantile: float = 0.75) -> DataFrame:
    """Return tickers whose volatility is strictly above the portfolio's ``quantile``, most volatile first."""
    metric_columns = (
        "volatility_30d",
        "return_20d",
        "sharpe_ratio",
        "max_drawdown_20d",
    )
    columns = ("ticker", "company_name", *metric_columns, "risk_category")
    ranked_df, cutoff = _rank_by_volatility(
        fill_portfolio_defaults(portfolio_df, *columns), quantile
    )
    return ranked_df.filter(f"volatility_30d > {cutoff}").selectExpr(
        "place", *columns, f"{cutoff} AS cutoff"
    )
