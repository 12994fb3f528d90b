"""Research queries on the stored bars: price history, backtests, risk, correlation and ML models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.models import anomalies, clusters, forecasts
from quotemill.operators import (
    backtests,
    corporate,
    factors,
    history,
    market,
    neighbours,
    peers,
    portfolio,
    risk,
    smoothing,
)
from quotemill.operators.performance import daily_metrics
from quotemill.operators.returns import ReturnPanel
from quotemill.plans import inputs
from quotemill.plans.inputs import RUN_DATE
from quotemill.session import materialize
from quotemill.sources.files import scan_table
from quotemill.sources.warehouse import INDICES

# Train/test split date: models train on labels known before this date and score rows on or after it.
FORECAST_SPLIT = date(2024, 5, 1)


def resampled_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return history.resampled_bars(inputs.clean(spark, folder))


def asof_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute returns over the five report lookback periods, using the latest close as of each lookback date."""
    return history.asof_returns(inputs.clean(spark, folder))


def split_adjusted_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust closes and volumes for announced stock splits that the price data confirms."""
    return corporate.split_adjusted_prices(
        inputs.clean(spark, folder), inputs.read_corporate_actions(spark, folder)
    )


def split_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile announced splits against prices and flag split-like jumps with no matching announcement."""
    return corporate.split_audit(
        inputs.clean(spark, folder), inputs.read_corporate_actions(spark, folder)
    )


def total_return_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust closes for splits and reinvested dividends, and add each bar's total return and trailing yield."""
    return corporate.total_return_prices(
        inputs.clean(spark, folder), inputs.read_corporate_actions(spark, folder)
    )


def exponential_macd(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponential moving averages with the MACD line, signal line and histogram."""
    return smoothing.exponential_macd(inputs.clean(spark, folder))


def smoothed_rsi_atr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the recursively smoothed RSI and average true range (ATR)."""
    return smoothing.smoothed_rsi_atr(inputs.clean(spark, folder))


def market_breadth(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute daily market breadth: advancers, decliners, trend and RSI counts, and new highs and lows."""
    return market.market_breadth(inputs.build_staged_prices(spark, folder), as_of)


def sector_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build an equal-weighted index for each sector."""
    return market.sector_index(
        inputs.clean(spark, folder), inputs.read_active_instruments(spark, folder)
    )


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of daily returns per sector and month."""
    return market.approx_return_quantiles(
        inputs.build_staged_prices(spark, folder),
        inputs.read_active_instruments(spark, folder),
    )


def approx_volatility_cutoffs(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Estimate the risk reports' two volatility thresholds for each day."""
    return market.approx_volatility_cutoffs(
        inputs.build_indicators(spark, folder, as_of)
    )


def signal_backtest(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute 1-, 5- and 20-bar forward returns for each trading signal type."""
    return backtests.signal_backtest(
        daily_metrics(inputs.build_indicators(spark, folder, as_of))
    )


def trend_trades(spark: SparkSession, folder: str, as_of: date = RUN_DATE) -> DataFrame:
    """Return the trades of a strategy that holds each ticker while its trend is Bullish."""
    return backtests.trend_trades(inputs.build_indicators(spark, folder, as_of))


def window_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the trend strategy over twelve pairs of window lengths."""
    return backtests.window_sweep(inputs.clean(spark, folder))


def _month_end_ratings(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    periods = portfolio.month_end_periods(
        daily_metrics(inputs.build_indicators(spark, folder, as_of))
    )
    return portfolio.with_ratings(portfolio.period_metrics(periods))


def recommendation_transitions(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute recommendation transitions between consecutive month ends, with their holding-period returns."""
    return backtests.recommendation_transitions(
        _month_end_ratings(spark, folder, as_of)
    )


def recommendation_backtest(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compare the daily value of a buy-rated portfolio, rebalanced monthly, with an all-ticker benchmark."""
    return backtests.recommendation_backtest(
        materialize(
            _month_end_ratings(spark, folder, as_of).select(
                "ticker", "analysis_date", "recommendation"
            )
        ),
        materialize(
            total_return_prices(spark, folder).select("ticker", "date", "adj_close")
        ),
        inputs.clean(spark, folder),
    )


def peak_drawdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and its recovery."""
    return risk.peak_drawdowns(inputs.clean(spark, folder))


def value_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's one-day value at risk (VaR) and expected shortfall over the last year."""
    return risk.value_at_risk(inputs.clean(spark, folder))


def benchmark_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the beta, alpha and correlation of every ticker against every market index."""
    return risk.benchmark_beta(
        inputs.clean(spark, folder), scan_table(spark, folder, INDICES)
    )


def correlated_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each active ticker's five most correlated peers in its industry."""
    return peers.correlated_peers(
        inputs.clean(spark, folder), inputs.read_active_instruments(spark, folder)
    )


def comovement_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of active tickers whose correlated returns limit diversification."""
    return peers.comovement_groups(
        inputs.clean(spark, folder), inputs.read_active_instruments(spark, folder)
    )


def approx_similar_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each ticker's five approximate nearest neighbours by return similarity, across the whole market."""
    return neighbours.approx_similar_tickers(
        ReturnPanel.of(inputs.clean(spark, folder))
    )


def market_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's loading on the dominant market factor."""
    return factors.market_factor(ReturnPanel.of(inputs.clean(spark, folder)))


def risk_parity_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute portfolio weights that give every ticker an equal risk contribution."""
    return factors.risk_parity_weights(ReturnPanel.of(inputs.clean(spark, folder)))


def direction_forecast(
    spark: SparkSession,
    folder: str,
    as_of: date = RUN_DATE,
    split_date: date = FORECAST_SPLIT,
) -> DataFrame:
    """Predict the probability that each ticker's next close is higher."""
    return forecasts.direction_forecast(
        inputs.build_indicators(spark, folder, as_of), split_date
    )


def volatility_forecast(
    spark: SparkSession,
    folder: str,
    as_of: date = RUN_DATE,
    split_date: date = FORECAST_SPLIT,
) -> DataFrame:
    """Predict each ticker's volatility over its next 20 bars."""
    return forecasts.volatility_forecast(
        inputs.build_indicators(spark, folder, as_of), split_date
    )


def risk_return_clusters(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Cluster tickers into five risk-return profiles."""
    return clusters.risk_return_clusters(
        portfolio.current_metrics(inputs.build_staged_prices(spark, folder), as_of)
    )


def bar_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect clean bars that are outliers for their ticker, with the likely cause of each."""
    return anomalies.bar_anomalies(inputs.clean(spark, folder))
