"""Anomaly detection for bars that pass all rule-based validation.

Each ticker gets a baseline for return, range and volume: the median and a spread based on the interdecile range. These
are robust to rare errors, while behaviour seen on one day in ten counts as normal for that ticker. Short histories give
noisy estimates, so their spread is shrunk towards the market's. A bar's score is its distance from the median in
spreads (a robust z-score), and adjacent bars are used to classify the likely fault.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotemill.functions.frames import lag_expr, lead_expr
from quotemill.functions.sql import case_when, literal, aliased_columns, with_columns
from quotemill.operators.corporate import with_split_like_ratio
from quotemill.session import checkpoint

ANOMALY_THRESHOLD = 8.0
# Weight of the market-wide spread prior, as an equivalent number of the ticker's own bars.
PRIOR_BARS = 20
# Interdecile range of a normal distribution, in standard deviations.
INTERDECILE_STDDEVS = 2.563
# Lower bounds on the spreads, so that small changes in a near-constant series are not flagged.
MIN_SPREADS = {"move": 0.003, "span": 0.003, "turnover": 0.1}


def _compute_features(bars: DataFrame) -> DataFrame:
    """Compute log return (``move``) with its lag and lead, log range (``span``) and log volume (``turnover``)."""
    base_features = with_split_like_ratio(bars.filter("close > 0")).selectExpr(
        "ticker",
        "date",
        "close",
        "volume",
        "split_ratio",
        f"{lag_expr('close')} AS prev_close",
        "if(low > 0, ln(double(high) / double(low)), NULL) AS span",
        "ln(volume) AS turnover",
    )
    with_returns = with_columns(
        base_features, move="ln(double(close) / double(prev_close))"
    )
    return with_columns(
        with_returns, last_move=lag_expr("move"), next_move=lead_expr("move")
    )


def fit_baselines(features: DataFrame) -> DataFrame:
    """Compute the median (``usual_*``) and spread (``spread_*``) of each feature per ticker."""
    agg_exprs = {}
    for name in MIN_SPREADS:
        deciles = f"percentile_approx({name}, array(0.1, 0.5, 0.9))"
        agg_exprs[f"usual_{name}"] = f"{deciles}[1]"
        agg_exprs[f"spread_{name}"] = (
            f"({deciles}[2] - {deciles}[0]) / {INTERDECILE_STDDEVS}"
        )
    ticker_stats = checkpoint(
        features.groupBy("ticker").agg(*aliased_columns(bars="count(*)", **agg_exprs))
    )
    market_spreads = ticker_stats.selectExpr(
        *(f"percentile_approx(nullif(spread_{name}, 0), 0.5)" for name in MIN_SPREADS)
    ).first()
    spread_exprs = {}
    for (name, min_spread), market_spread in zip(MIN_SPREADS.items(), market_spreads):
        shrunk_spread = f"(bars * spread_{name} + {PRIOR_BARS} * {literal(market_spread or min_spread)}) / (bars + {PRIOR_BARS})"
        spread_exprs[f"spread_{name}"] = f"greatest({shrunk_spread}, {min_spread})"
    return with_columns(ticker_stats, **spread_exprs)


def _is_reversed_by(move: str, next_move: str) -> str:
    return f"abs({move} + {next_move}) < abs({move}) / 4"


def _likely_fault_expr(threshold: float) -> str:
    def matches_any_factor(factors: tuple[float, ...]) -> str:
        distances = ", ".join(f"abs(abs(move) - ln({factor}))" for factor in factors)
        return f"least({distances}) < 4 * spread_move"

    is_jump = f"move_score >= {threshold}"
    is_reversed = _is_reversed_by("move", "next_move")
    rules = {
        "unadjusted_split": "split_ratio IS NOT NULL",
        "misplaced_decimal": f"{is_jump} AND ({is_reversed}) IS NOT FALSE AND {matches_any_factor((10, 100, 1000))}",
        "price_spike": f"{is_jump} AND {is_reversed}",
        "price_jump": is_jump,
        "wide_range": f"span_score >= {threshold}",
    }
    return case_when(rules, "unusual_volume")


def bar_anomalies(bars: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Return clean bars with a ``score`` of at least ``threshold`` or a split-like ratio, with ``likely_fault``."""
    features = _compute_features(bars)
    # The bar after a spike only reverts to normal, so score it on its two-day return.
    after_spike = f"abs(last_move) >= {threshold} * spread_move AND {_is_reversed_by('last_move', 'move')}"
    feature_scores = with_columns(
        features.join(fit_baselines(features), "ticker"),
        move_score=f"abs(if({after_spike}, last_move + move, move) - usual_move) / spread_move",
        span_score="(span - usual_span) / greatest(spread_span, usual_span)",
        turnover_score="abs(turnover - usual_turnover) / spread_turnover",
    )
    scored = with_columns(
        feature_scores, score="greatest(move_score, span_score, turnover_score)"
    )
    return scored.filter(f"score >= {threshold} OR split_ratio IS NOT NULL").selectExpr(
        "ticker",
        "date",
        "close",
        "prev_close",
        "volume",
        "score",
        f"{_likely_fault_expr(threshold)} AS likely_fault",
    )
