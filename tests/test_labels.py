"""Tests for boundary values and null handling in the labeling rules."""

import pytest

from quotemill.functions import labels
from quotemill.functions.sql import literal

VOLATILITIES = [(None,), (2,), (5,), (15,), (30,), (30.01,)]


def expected_risk_labels(*levels):
    return dict(zip(VOLATILITIES, (f"{level} Risk" for level in levels)))


CASES = {
    labels.daily_risk_category: expected_risk_labels(
        "Low", "Low", "Medium", "High", "High", "High"
    ),
    labels.portfolio_risk_category: expected_risk_labels(
        "High", "Low", "Low", "Medium", "Medium", "High"
    ),
    labels.report_risk_category: expected_risk_labels(
        "Medium", "Low", "Low", "Medium", "High", "High"
    ),
    labels.trend_signal: {
        (2, 1): "Bullish",
        (1, 2): "Bearish",
        (1, 1): "Neutral",
        (None, 1): "Neutral",
    },
    labels.bollinger_signal: {
        (4, 3, 1): "Overbought",
        (3, 3, 1): "Normal",
        (0, 3, 1): "Oversold",
        (4, None, None): "Normal",
    },
    labels.rsi_signal: {
        (71, 29): "Overbought",
        (70, 30): "Neutral",
        (30, 70): "Neutral",
        (0, 1): "Oversold",
        (5, 0): "Neutral",
        (0, 0): "Neutral",
    },
    labels.trading_signal: {
        (2.01, 1.51, "Oversold"): "Strong Buy Signal",
        (2, 1.51, "Oversold"): "Buy Signal",
        (2.01, 1.5, "Neutral"): "Hold",
        (1, 9, "Oversold"): "Hold",
        (-2.01, 1.51, "Overbought"): "Strong Sell Signal",
        (-9, None, "Overbought"): "Sell Signal",
        (None, 9, "Overbought"): "Hold",
    },
    labels.performance_grade: {
        (10.01, 1.01): "A",
        (10, 1.01): "B",
        (99, 0.5): "C",
        (99, None): "C",
        (0, 9): "D",
        (-5, 9): "F",
        (None, 9): "F",
    },
    labels.recommendation: {
        ("Bullish", 40, 0.51, -9): "Strong Buy",
        ("Bullish", 60, 0.51, None): "Strong Buy",
        ("Bullish", 60, 0.5, 0.01): "Buy",
        ("Bullish", 61, 9, 0): "Hold",
        ("Bearish", 71, 0, -6): "Sell",
        ("Bearish", 70, 0, -6): "Strong Sell",
        ("Bearish", 70, 0, -5): "Hold",
        (None, None, 1, None): "Hold",
    },
    labels.volume_direction: {(0,): "up", (None,): "up", (-0.01,): "down"},
}


@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.__name__)
def test_rule_returns_expected_labels(spark, rule):
    expressions = [rule(*map(literal, values)) for values in CASES[rule]]
    assert list(spark.range(1).selectExpr(*expressions).first()) == list(
        CASES[rule].values()
    )


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "line\nbreak",
        "\U0001f600",
        "",
        -1e-7,
        0.1,
    ],
)
def test_sql_literals_round_trip(spark, value):
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value
