"""Business rules that map metrics to signals, grades and risk categories.

Each function takes SQL expressions and returns one. Rules are evaluated in order, the first match sets the label,
and a comparison with null never matches. Reports depend on these exact thresholds and labels.
"""

from __future__ import annotations

from quotemill.functions.sql import case_when

TRENDS = ("Bullish", "Bearish", "Neutral")
RISK_CLASSES = ("Low Risk", "Medium Risk", "High Risk")


def trend_signal(short_sma: str = "sma_20", long_sma: str = "sma_50") -> str:
    """Label the trend by whether the short moving average is above or below the long one, not by crossover events."""
    return case_when(
        {
            "Bullish": f"{short_sma} > {long_sma}",
            "Bearish": f"{short_sma} < {long_sma}",
        },
        "Neutral",
    )


def bollinger_signal(
    close: str = "close", upper: str = "bollinger_upper", lower: str = "bollinger_lower"
) -> str:
    """Flag a close outside the Bollinger Bands. A close exactly on a band, or with null bands, is ``Normal``."""
    return case_when(
        {"Overbought": f"{close} > {upper}", "Oversold": f"{close} < {lower}"}, "Normal"
    )


def rsi_signal(gain: str = "avg_gain", loss: str = "avg_loss") -> str:
    """Flag RSI above 70 or below 30 without dividing. A window with no losses is ``Neutral`` though its RSI is 100."""
    abs_change = f"({gain} + {loss})"
    rules = {
        "Overbought": f"{loss} > 0 AND 100 * {gain} > 70 * {abs_change}",
        "Oversold": f"100 * {gain} < 30 * {abs_change}",
    }
    return case_when(rules, "Neutral")


def trading_signal(
    change: str = "pct_change_1d",
    volume_ratio: str = "volume_ratio",
    rsi: str = "rsi_signal",
) -> str:
    """Return a strong signal for a large move on high volume, or a regular one for a move against an extreme RSI."""
    rules = {
        "Strong Buy Signal": f"{change} > 2 AND {volume_ratio} > 1.5",
        "Buy Signal": f"{change} > 1 AND {rsi} = 'Oversold'",
        "Strong Sell Signal": f"{change} < -2 AND {volume_ratio} > 1.5",
        "Sell Signal": f"{change} < -1 AND {rsi} = 'Overbought'",
    }
    return case_when(rules, "Hold")


def daily_risk_category(volatility: str = "volatility_30d") -> str:
    """Classify risk for the daily mart. Null volatility is low risk."""
    return case_when(
        {"High Risk": f"{volatility} > 5", "Medium Risk": f"{volatility} > 2"},
        "Low Risk",
    )


def portfolio_risk_category(volatility: str = "volatility_30d") -> str:
    """Classify risk for the portfolio mart. Null volatility is high risk, and exactly 30 is medium."""
    return case_when(
        {"Low Risk": f"{volatility} < 15", "Medium Risk": f"{volatility} <= 30"},
        "High Risk",
    )


def report_risk_category(volatility: str = "volatility_30d") -> str:
    """Return the fallback risk category for reports. Null volatility is medium risk, and exactly 30 is high."""
    return case_when(
        {"Low Risk": f"{volatility} < 15", "High Risk": f"{volatility} >= 30"},
        "Medium Risk",
    )


def performance_grade(
    period_return: str = "return_20d", sharpe: str = "sharpe_ratio"
) -> str:
    """Grade performance by return. Grades A and B also require a minimum Sharpe ratio."""
    rules = {
        "A": f"{period_return} > 10 AND {sharpe} > 1",
        "B": f"{period_return} > 5 AND {sharpe} > 0.5",
        "C": f"{period_return} > 0",
        "D": f"{period_return} > -5",
    }
    return case_when(rules, "F")


def recommendation(
    trend: str = "trend_signal",
    rsi: str = "rsi_14",
    sharpe: str = "sharpe_ratio",
    period_return: str = "return_20d",
) -> str:
    """Return a buy, sell or hold recommendation. ``Sell`` takes precedence over ``Strong Sell`` if both match."""
    is_bullish = f"{trend} = 'Bullish'"
    is_bearish = f"{trend} = 'Bearish'"
    rules = {
        "Strong Buy": f"{is_bullish} AND {rsi} BETWEEN 40 AND 60 AND {sharpe} > 0.5",
        "Buy": f"{is_bullish} AND {period_return} > 0",
        "Sell": f"{is_bearish} AND {rsi} > 70",
        "Strong Sell": f"{is_bearish} AND {period_return} < -5",
    }
    return case_when(rules, "Hold")


def volume_direction(daily_return: str = "daily_return_pct") -> str:
    """Return the direction used to colour a volume bar. A null return counts as ``up``."""
    return case_when({"down": f"{daily_return} < 0"}, "up")
