"""Forecasts from the indicator mart.

Models train only on rows whose label was known before the ``split`` date and score the rows from that date on. Features
use no future bars, which avoids look-ahead bias. They are bounded or log-transformed because the bars contain misplaced
decimals and unadjusted splits. Models are fitted with MLlib and applied as plain SQL expressions.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from quotemill.functions.frames import lead_expr, rolling_agg, cumulative_agg
from quotemill.functions.sql import literal, with_columns
from quotemill.session import checkpoint

FORECAST_BARS = 20
# Offset, in percent, added to volatility so that its logarithm stays finite for halted tickers.
VOLATILITY_FLOOR = 0.2
MAX_LOG_ODDS = 10
MAX_LOG_VOLATILITY = 40

_DIRECTION_FEATURES = {
    "move": "tanh(pct_change_1d / 4)",
    "scaled_move": f"tanh(pct_change_1d / (volatility_30d + {VOLATILITY_FLOOR}) / 3)",
    "session_move": f"tanh(daily_return_pct / (volatility_30d + {VOLATILITY_FLOOR}) / 3)",
    "momentum": "tanh(pct_change_20d / 20)",
    "stretch": "rsi_14 / 100 - 0.5",
    "activity": "tanh(volume_ratio - 1)",
    "unchanged": "double(pct_change_1d = 0)",
    "halted": "double(pct_change_1d = 0 AND volume = 0)",
}


def _fit(
    estimator: Estimator, train_df: DataFrame, features: Mapping[str, str], label: str
) -> str:
    """Fit a linear model on the columns named in ``features`` and return its linear predictor as a SQL expression."""
    examples = train_df.select(
        array_to_vector(array(*features)).alias("features"),
        F.expr(f"double({label}) AS label"),
    )
    model = estimator.fit(examples)
    terms = (
        f"{literal(weight)} * {name}"
        for name, weight in zip(features, model.coefficients.toArray())
    )
    return " + ".join([literal(model.intercept), *terms])


def _clamp(value: str, limit: float) -> str:
    return f"greatest(least({value}, {limit}), {-limit})"


def direction_forecast(indicators: DataFrame, split: date) -> DataFrame:
    """Predict the probability of a higher next close by logistic regression, and include the actual outcome."""
    features = (
        f"coalesce({expr}, 0) AS {name}" for name, expr in _DIRECTION_FEATURES.items()
    )
    label_exprs = (
        f"{lead_expr('close')} > close AS went_up",
        f"{lead_expr('date')} AS known_on",
    )
    dataset = checkpoint(
        indicators.selectExpr("ticker", "date", *features, *label_exprs)
    )

    train_df = dataset.filter(f"known_on < {literal(split)}")
    n_examples, n_positive = train_df.selectExpr(
        "count(*)", "count_if(went_up)"
    ).first()
    if 0 < n_positive < n_examples:
        # Regularization acts as a fixed prior: it dominates small training sets and weakens as they grow.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=100 / n_examples, maxIter=10, tol=1e-3
        )
        p_up = f"1 / (1 + exp(-{_clamp(_fit(estimator, train_df, _DIRECTION_FEATURES, 'went_up'), MAX_LOG_ODDS)}))"
    else:
        p_up = literal((n_positive + 1) / (n_examples + 2))
    return dataset.filter(f"date >= {literal(split)}").selectExpr(
        "ticker", "date", f"{p_up} AS p_up", "went_up"
    )


def volatility_forecast(indicators: DataFrame, split: date) -> DataFrame:
    """Predict the standard deviation of the next 20 daily returns, and include the realized value.

    Volatility clusters and then reverts to a ticker's long-run mean, so log volatility is regressed on the log of the
    mean absolute return over the past week, the past month and the full history.
    """

    def log_volatility_expr(volatility: str) -> str:
        return f"ln({volatility} + {VOLATILITY_FLOOR})"

    mean_abs_return = "avg(abs(daily_return_pct))"
    window_stats = with_columns(
        indicators.selectExpr("ticker", "date", "volatility_30d", "daily_return_pct"),
        week=rolling_agg(mean_abs_return, 5),
        month=rolling_agg(mean_abs_return, FORECAST_BARS),
        ever=cumulative_agg(mean_abs_return),
        recent_volatility=rolling_agg("stddev_samp(daily_return_pct)", FORECAST_BARS),
    )
    features = {
        f"log_{name}": log_volatility_expr(f"coalesce({name}, volatility_30d)")
        for name in ("week", "month", "ever", "volatility_30d")
    }
    labelled = with_columns(
        window_stats,
        **features,
        actual_volatility=lead_expr("recent_volatility", FORECAST_BARS),
        known_on=lead_expr("date", FORECAST_BARS),
    )
    dataset = checkpoint(labelled.filter("volatility_30d IS NOT NULL"))

    train_df = dataset.filter(
        f"actual_volatility IS NOT NULL AND known_on < {literal(split)}"
    )
    if train_df.isEmpty():
        prediction = "volatility_30d"
    else:
        log_prediction = _fit(
            GeneralizedLinearRegression(regParam=1e-3),
            train_df,
            features,
            log_volatility_expr("actual_volatility"),
        )
        prediction = f"greatest(exp({_clamp(log_prediction, MAX_LOG_VOLATILITY)}) - {VOLATILITY_FLOOR}, 0)"
    return dataset.filter(f"date >= {literal(split)}").selectExpr(
        "ticker",
        "date",
        "volatility_30d",
        f"{prediction} AS predicted_volatility",
        "actual_volatility",
    )
