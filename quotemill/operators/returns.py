"""Close-to-close returns, as individual rows and as one short array per ticker."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from quotemill.functions import kernels
from quotemill.functions.exact import to_ticks
from quotemill.functions.frames import lag_expr
from quotemill.functions.sql import literal, aliased_columns
from quotemill.operators.staging import latest_trading_date, filter_since
from quotemill.session import checkpoint

SERIES_DAYS = 90
MIN_RETURNS = 30


def positive_closes(bars_df: DataFrame) -> DataFrame:
    """Select the positive closes, which are valid for computing returns, as ``level`` in ticks."""
    return bars_df.filter("close > 0").selectExpr(
        "ticker", "date", f"{to_ticks('close')} AS level"
    )


def simple_return(current: str, previous: str) -> str:
    """Build ``current / previous - 1`` for integers. It rounds only once, so equal ratios give equal doubles."""
    return f"({current} - {previous}) / {previous}"


def daily_returns(bars_df: DataFrame) -> DataFrame:
    """Compute the fractional return between each ticker's consecutive positive closes, regardless of date gaps."""
    lagged_df = (
        positive_closes(bars_df)
        .selectExpr("*", f"{lag_expr('level')} AS previous")
        .filter("previous IS NOT NULL")
    )
    return lagged_df.selectExpr(
        "ticker", "date", f"{simple_return('level', 'previous')} AS change"
    )


def return_series(
    bars_df: DataFrame, days: int = SERIES_DAYS, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Aggregate recent returns into one row per ticker, dropping constant series and those below ``min_returns``.

    ``returns`` and their ``ages`` in days before the latest bar are arrays of at most ``days + 1`` values.
    """
    latest_date = latest_trading_date(bars_df)
    point_expr = f"struct(datediff({literal(latest_date)}, date) AS age, change)"
    points_df = (
        filter_since(daily_returns(bars_df), latest_date, days)
        .groupBy("ticker")
        .agg(*aliased_columns(points=f"collect_list({point_expr})"))
    )
    series_df = points_df.selectExpr(
        "ticker", "points.age AS ages", "points.change AS returns"
    )
    return series_df.filter(
        f"size(returns) >= {min_returns:d} AND array_min(returns) < array_max(returns)"
    )


@dataclass(frozen=True)
class ReturnPanel:
    """A tall-and-skinny matrix of returns, with one row per ticker, one column per date, and 0 for missing returns.

    The rows stay distributed. Only their sums are collected to the driver, with a size that depends only on the dates.
    """

    series: DataFrame
    ages: tuple[int, ...]
    members: int

    @classmethod
    def of(
        cls, bars_df: DataFrame, days: int = SERIES_DAYS, min_returns: int = MIN_RETURNS
    ) -> ReturnPanel:
        series_df = checkpoint(return_series(bars_df, days, min_returns))
        exploded_ages_df = series_df.selectExpr("posexplode(ages) AS (position, age)")
        ages, ticker_count = exploded_ages_df.selectExpr(
            "collect_set(age)", "count_if(position = 0)"
        ).first()
        return cls(series_df, tuple(sorted(ages)), ticker_count)

    def map(
        self, block_fn: Callable[[kernels.NormalizedBlock], dict], schema: str
    ) -> DataFrame:
        """Apply ``block_fn`` to each block of standardised rows and return its output columns as a DataFrame."""
        return self.series.mapInArrow(
            partial(kernels.map_blocks, block_fn, self.ages), schema
        )

    def total(
        self, block_fn: Callable[[kernels.NormalizedBlock], np.ndarray]
    ) -> np.ndarray:
        """Apply ``block_fn`` to each block of standardised rows and sum the resulting flat arrays element-wise."""
        partial_sums_df = self.series.mapInArrow(
            partial(kernels.sum_blocks, block_fn, self.ages),
            "position long, part double",
        )
        totals_table = (
            partial_sums_df.groupBy("position")
            .agg(*aliased_columns(total="sum(part)"))
            .toArrow()
        )
        return totals_table.sort_by("position")["total"].to_numpy()
