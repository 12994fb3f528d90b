"""Split and dividend adjustments. The quote service applies none: its adjusted close is only a copy of the close.

Vendor notices describe expected corporate actions, while bars show what actually occurred. A ticker has at most one
active notice per type and day, so its notices are bounded like its bars and can safely be joined to them as an array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotemill.functions.exact import to_ticks
from quotemill.functions.frames import (
    TICKER_WINDOW_DESC,
    lag_expr,
    lead_expr,
    cumulative_agg,
)
from quotemill.functions.sql import case_when, aliased_columns, with_columns
from quotemill.operators.ordering import get_latest_per_key
from quotemill.sources.schemas import BAR_KEY

# Split ratios that can be inferred from bars alone, as new shares per old share; a reverse split is the reciprocal.
# Ratios closer to 1 are excluded because they are indistinguishable from an ordinary price drop.
SPLIT_RATIOS = (2, 3, 4, 5, 10)
YIELD_DAYS = 365


def get_active_notices(notices: DataFrame, action_type: str) -> DataFrame:
    """Return the latest notice of ``action_type`` for each ticker and ex-date, unless it is a cancellation."""
    matching_notices = notices.filter(notices.action_type == action_type).dropna(
        subset=["ticker", "ex_date"]
    )
    latest_notices = get_latest_per_key(
        matching_notices, ["ticker", "ex_date"], ["announced_at", "notice_id"]
    )
    return latest_notices.filter("is_cancelled IS NOT TRUE")


def announced_splits(bars: DataFrame, notices: DataFrame) -> DataFrame:
    """Return each active split with its ``ratio``, the first post-split bar's ``date``, and whether it ``applies``.

    ``observed_ratio`` is the last positive close before the ex-date divided by the first one on or after it. A split
    applies if that is closer to the announced ratio than to 1 on a log scale. Otherwise the stored prices are already
    adjusted or the split never occurred, and applying it would introduce a false price jump.
    """
    splits = get_active_notices(notices, "split").filter(
        "new_shares > 0 AND old_shares > 0"
    )
    price_changes = (
        bars.filter("close > 0")
        .join(splits, "ticker", "left_semi")
        .select(
            *aliased_columns(
                traded="ticker",
                before=lag_expr("date"),
                observed_ratio=f"{to_ticks(lag_expr('close'))} / {to_ticks('close')}",
            ),
            "date",
        )
    )
    join_condition = (
        (splits.ticker == price_changes.traded)
        & (price_changes.before < splits.ex_date)
        & (splits.ex_date <= price_changes.date)
    )
    joined = with_columns(
        splits.join(price_changes, join_condition, "left"),
        ratio="new_shares / old_shares",
    )
    applies = "(ratio - 1) * (observed_ratio * observed_ratio - ratio) > 0 AS applies"
    return joined.selectExpr(
        "ticker", "ex_date", "date", "ratio", "observed_ratio", applies
    )


def with_split_like_ratio(bars: DataFrame) -> DataFrame:
    """Add ``split_ratio`` to bars with a positive close: null unless a stable price shifts by one of `SPLIT_RATIOS`.

    The previous three closes must be within 10% of the most recent of them. So must the bar's open, its close and the
    next two closes, converted to pre-split shares. This excludes intraday drops and data errors of one or two bars.
    """
    prices_by_side = {
        "old": [lag_expr("close", n) for n in (1, 2, 3)],
        "new": ["open", "close", lead_expr("close"), lead_expr("close", 2)],
    }
    bounds = {
        f"_{side}_{bound}": f"if({' + '.join(prices)} IS NULL, NULL, {bound}({', '.join(prices)}))"
        for side, prices in prices_by_side.items()
        for bound in ("least", "greatest")
    }

    def is_within_tolerance(side: str, new_shares: int = 1, old_shares: int = 1) -> str:
        scaled_min = f"{10 * new_shares} * _{side}_least"
        scaled_max = f"{10 * new_shares} * _{side}_greatest"
        return f"{scaled_min} >= {9 * old_shares} * _last AND {scaled_max} <= {11 * old_shares} * _last"

    share_ratios = [pair for ratio in SPLIT_RATIOS for pair in ((ratio, 1), (1, ratio))]
    when_clauses = " ".join(
        f"WHEN {is_within_tolerance('new', new, old)} THEN {new} / {old}"
        for new, old in share_ratios
    )
    bars_with_bounds = with_columns(bars, _last=lag_expr("close"), **bounds)
    return bars_with_bounds.selectExpr(
        *bars.columns,
        f"if({is_within_tolerance('old')}, CASE {when_clauses} END, NULL) AS split_ratio",
    )


def infer_splits(bars: DataFrame) -> DataFrame:
    """Return the bars whose price change indicates a split, with their ``ratio`` and ``observed_ratio``."""
    observed_ratio = f"{to_ticks(lag_expr('close'))} / {to_ticks('close')}"
    bars_with_ratio = with_split_like_ratio(
        with_columns(bars.filter("close > 0"), observed_ratio=observed_ratio)
    )
    return bars_with_ratio.filter("split_ratio IS NOT NULL").selectExpr(
        *BAR_KEY, "split_ratio AS ratio", "observed_ratio"
    )


def split_audit(bars: DataFrame, notices: DataFrame) -> DataFrame:
    """Label announced splits ``applied``, ``not_in_prices`` or ``no_bars``, and other inferred ones ``unexplained``."""
    announced = announced_splits(bars, notices)
    ratio_columns = ("ratio", "observed_ratio")
    status = case_when(
        {"no_bars": "observed_ratio IS NULL", "applied": "applies"}, "not_in_prices"
    )
    unexplained = infer_splits(bars).join(
        announced.filter("applies"), list(BAR_KEY), "left_anti"
    )
    return announced.selectExpr(
        "ticker", "ex_date AS date", f"{status} AS status", *ratio_columns
    ).union(unexplained.selectExpr(*BAR_KEY, "'unexplained'", *ratio_columns))


def _with_event_array(bars: DataFrame, events: DataFrame, *fields: str) -> DataFrame:
    event_arrays = events.groupBy("ticker").agg(
        *aliased_columns(
            events=f"sort_array(collect_list(struct({', '.join(fields)})))"
        )
    )
    return with_columns(
        bars.join(event_arrays, "ticker", "left"), events="coalesce(events, array())"
    )


def split_adjusted_prices(
    bars: DataFrame, notices: DataFrame | None = None
) -> DataFrame:
    """Adjust closes and volumes to the share basis of each ticker's last bar.

    ``split_factor`` is the product of all later split ratios. Uses the `announced_splits` that apply, or falls back to
    `infer_splits` if ``notices`` is None.
    """
    splits = (
        infer_splits(bars)
        if notices is None
        else announced_splits(bars, notices).filter("applies")
    )
    split_factor = "aggregate(events, 1D, (factor, split) -> if(split.date > date, factor * split.ratio, factor))"
    return with_columns(
        _with_event_array(bars, splits, "date", "ratio"), split_factor=split_factor
    ).selectExpr(
        *BAR_KEY,
        "close",
        "volume",
        "split_factor",
        "close / split_factor AS restated_close",
        "volume * split_factor AS restated_volume",
    )


def total_return_prices(bars: DataFrame, notices: DataFrame) -> DataFrame:
    """Compute ``dividend``, ``total_return``, adjusted close and trailing one-year yield for each positive close.

    A dividend is assigned to the first bar on or after its ex-date, and is ignored on a ticker's first bar.
    ``adj_close`` is back-adjusted from the last close and tracks the total return, assuming dividends are reinvested.
    """
    dividends = get_active_notices(notices, "dividend").filter("cash_amount > 0")
    adjusted_bars = _with_event_array(
        split_adjusted_prices(bars, notices).filter("close > 0"),
        dividends,
        "ex_date",
        "cash_amount",
    )
    applicable_dividends = "filter(events, payment -> payment.ex_date > before AND payment.ex_date <= date)"
    bars_with_dividends = with_columns(
        with_columns(
            adjusted_bars, before=lag_expr("date"), previous=lag_expr("restated_close")
        ),
        dividend=f"aggregate({applicable_dividends}, 0D, (total, payment) -> total + payment.cash_amount) / split_factor",
    )
    later_bars_window = (
        f"{TICKER_WINDOW_DESC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    log_reinvestment_factor = (
        f"sum(log1p(dividend / restated_close)) OVER ({later_bars_window})"
    )
    prior_years_window = f"PARTITION BY ticker ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND {YIELD_DAYS} PRECEDING"
    trailing_dividends = f"{cumulative_agg('sum(dividend)')} - coalesce(sum(dividend) OVER ({prior_years_window}), 0)"
    return bars_with_dividends.selectExpr(
        *BAR_KEY,
        "dividend",
        "(restated_close + dividend) / previous - 1 AS total_return",
        f"restated_close / exp(coalesce({log_reinvestment_factor}, 0)) AS adj_close",
        f"({trailing_dividends}) / restated_close AS trailing_yield",
    )
