"""Evaluate models on holdout data, against simple baselines, and with injected anomalies."""

import statistics
from datetime import date
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from quotemill.models import anomalies, clusters, forecasts
from quotemill.operators.indicators import fct_technical_indicators
from quotemill.operators.staging import stg_stock_prices
from quotemill.plans import inputs
from quotemill.plans.catalog import QUERIES
from quotemill.plans.research import FORECAST_SPLIT
from tests.support import (
    RUN_DATE,
    assert_same_rows,
    bar,
    column,
    compute_expected,
    make_df,
    get_test_data_path,
    make_price_history,
    collect_rows,
    weekdays,
)


def roc_auc(scores, labels):
    n_pos = labels.sum()
    return (pd.Series(scores).rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def log_loss(probability, labels):
    return -np.mean(np.where(labels, np.log(probability), np.log(1 - probability)))


def test_direction_forecast_is_competitive_with_baselines_on_holdout(spark):
    folder = get_test_data_path("sf0.1")
    actuals = (
        compute_expected(folder, "technical_indicators")
        .to_pandas()
        .sort_values(["ticker", "date"])
    )
    next_bars = actuals.groupby("ticker")[["close", "date"]].shift(-1).dropna()
    actuals = actuals.loc[next_bars.index].assign(
        rose=lambda df: next_bars.close > df.close
    )
    scored = (
        QUERIES["direction_forecast"](spark, folder)
        .toArrow()
        .to_pandas()
        .merge(actuals, on=["ticker", "date"])
    )

    assert (scored.went_up == scored.rose).all()
    assert log_loss(scored.p_up, scored.rose) <= 1.01 * log_loss(
        actuals.rose[next_bars.date < FORECAST_SPLIT].mean(), scored.rose
    )
    assert (
        roc_auc(scored.p_up, scored.rose)
        >= roc_auc(scored.pct_change_1d.fillna(0), scored.rose) - 0.01
    )


def test_volatility_forecast_beats_naive_baseline_on_holdout(spark):
    scored = (
        QUERIES["volatility_forecast"](spark, get_test_data_path("sf0.1"))
        .toArrow()
        .to_pandas()
        .dropna()
    )
    model_mae, baseline_mae = (
        (scored[name] - scored.actual_volatility).abs().mean()
        for name in ("predicted_volatility", "volatility_30d")
    )
    assert len(scored) > 5000
    assert model_mae < baseline_mae


def test_forecasts_score_all_holdout_rows_and_include_actuals(spark, folder):
    expected_directions, expected_vols = [], []
    for _, rows in groupby(
        collect_rows(
            compute_expected(folder, "technical_indicators"), "ticker", "date"
        ),
        key=lambda row: row["ticker"],
    ):
        rows = list(rows)
        for i, row in enumerate(rows):
            if row["date"] >= FORECAST_SPLIT:
                next_rows = rows[i + 1 : i + 21]
                returns = [
                    r["daily_return_pct"]
                    for r in next_rows
                    if r["daily_return_pct"] is not None
                ]
                expected_directions.append(
                    next_rows[0]["close"] > row["close"] if next_rows else None
                )
                if row["volatility_30d"] is not None:
                    expected_vols.append(
                        statistics.stdev(returns)
                        if len(next_rows) == 20 and len(returns) > 1
                        else None
                    )

    scored = collect_rows(
        QUERIES["direction_forecast"](spark, folder), "ticker", "date"
    )
    assert [row["went_up"] for row in scored] == expected_directions
    assert all(0 < row["p_up"] < 1 for row in scored)
    scored = collect_rows(
        QUERIES["volatility_forecast"](spark, folder), "ticker", "date"
    )
    assert [row["actual_volatility"] for row in scored] == [
        value and pytest.approx(value, rel=1e-10) for value in expected_vols
    ]
    assert all(0 <= row["predicted_volatility"] < np.inf for row in scored)


@pytest.mark.parametrize(
    ("model", "score"),
    [
        (forecasts.direction_forecast, "p_up"),
        (forecasts.volatility_forecast, "predicted_volatility"),
    ],
)
def test_forecasts_have_no_lookahead_bias(spark, awkward, model, score):
    indicators = inputs.build_indicators(spark, awkward, RUN_DATE)
    date_filter = f"date <= '{FORECAST_SPLIT}'"
    actual = model(indicators, FORECAST_SPLIT).where(date_filter)
    expected = model(indicators.where(date_filter), FORECAST_SPLIT)
    assert not expected.isEmpty()
    assert_same_rows(
        actual.select("ticker", "date", score), expected.select("ticker", "date", score)
    )


def test_forecasts_fall_back_to_baselines_without_training_data(spark, awkward):
    indicators = inputs.build_indicators(spark, awkward, RUN_DATE)
    early_split = date(2000, 1, 1)
    assert set(
        column(forecasts.direction_forecast(indicators, early_split), "p_up")
    ) == {0.5}
    assert (
        forecasts.volatility_forecast(indicators, early_split)
        .where("predicted_volatility <> volatility_30d")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "closes",
    [[5] * 30, range(1, 31), [5, 6] * 15, [5, 9, 4] * 8],
    ids=["flat", "rising", "zigzag", "short"],
)
def test_forecasts_are_finite_with_degenerate_training_data(spark, closes):
    bars = [
        {**row, "open": 5} for row in make_price_history("A", closes, date(2024, 5, 2))
    ]
    indicators = fct_technical_indicators(
        stg_stock_prices(make_df(spark, "raw_stock_prices", bars)), RUN_DATE
    )
    probabilities = column(
        forecasts.direction_forecast(indicators, FORECAST_SPLIT), "p_up"
    )
    volatilities = column(
        forecasts.volatility_forecast(indicators, FORECAST_SPLIT),
        "predicted_volatility",
    )
    assert (
        [0 < p < 1 for p in probabilities]
        == [0 <= value < 1000 for value in volatilities]
        == [True, True]
    )


def assert_valid_clusters(result):
    rows = result.toArrow().to_pandas().sort_values(["sharpe_ratio", "ticker"])
    features = rows[list(clusters.PROFILE_COLUMNS)].to_numpy()
    scaled = (features - features.mean(axis=0)) / np.where(
        np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf
    )
    cluster_ids = rows.cluster_id.to_numpy()
    assert sorted(set(cluster_ids)) == list(
        range(min(5, len(np.unique(features, axis=0))))
    )

    centroids = np.array(
        [
            scaled[cluster_ids == cluster].mean(axis=0)
            for cluster in sorted(set(cluster_ids))
        ]
    )
    distances = np.linalg.norm(scaled[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), cluster_ids]
    assert np.allclose(rows.distance, assigned_distances, rtol=0, atol=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.98
    if len(rows) >= 100:
        assert (assigned_distances**2).sum() <= sum(
            ((quintile - quintile.mean(axis=0)) ** 2).sum()
            for quintile in np.array_split(scaled, 5)
        ) + 1e-9


@pytest.mark.parametrize(
    "sharpes",
    [
        [1.0],
        [2.0] * 9,
        [0.0] * 500 + [0.01, 0.02, 0.03, 900.0],
        [0.1, 0.1, 0.2, 0.3],
        [n / 100 for n in range(500)],
    ],
    ids=["one row", "one point", "one crowd", "three points", "evenly spread"],
)
def test_clustering_handles_degenerate_inputs(spark, sharpes):
    rows = [
        {"ticker": f"T{n}", "volatility_30d": 0.1, "return_20d": 3.0, "sharpe_ratio": s}
        for n, s in enumerate(sharpes)
    ]
    assert_valid_clusters(
        clusters.risk_return_clusters(spark.createDataFrame(pa.Table.from_pylist(rows)))
    )


@pytest.mark.parametrize("name", ["risk_return_clusters", "bar_anomalies"])
def test_models_return_empty_result_without_bars(spark, barren, name):
    assert collect_rows(QUERIES[name](spark, barren)) == []


def test_injected_anomalies_are_detected_and_classified_without_false_positives(spark):
    rng = np.random.default_rng(8)
    days = weekdays(200)
    volatilities = {
        "CALM": 0.005,
        "WILD": 0.06,
        **dict.fromkeys(
            ["DECIMAL", "SPLIT", "REVERSE", "SPIKE", "RANGE", "VOLUME"], 0.015
        ),
    }
    closes = {
        ticker: 100 * np.exp(np.cumsum(rng.normal(0, sigma, 200)))
        for ticker, sigma in volatilities.items()
    }
    closes["DECIMAL"][50] *= 10
    closes["SPLIT"][60:] /= 2
    closes["REVERSE"][70:] *= 10
    closes["SPIKE"][80] *= 1.6
    # The same price jump is anomalous for a low-volatility ticker but normal for a high-volatility one.
    closes["CALM"][90:] *= 1.12
    closes["WILD"][90:] *= 1.12
    bars = {
        (ticker, n): bar(
            ticker,
            days[n],
            close,
            high=round(close * 1.01, 2),
            low=close,
            volume=int(rng.lognormal(10, 0.3)),
        )
        for ticker, prices in closes.items()
        for n, close in enumerate(prices.round(2))
    }
    bars["RANGE", 100]["high"] = 900
    bars["VOLUME", 110]["volume"] *= 1000

    detected = collect_rows(
        anomalies.bar_anomalies(make_df(spark, "raw_stock_prices", bars.values()))
    )
    assert {
        (row["ticker"], days.index(row["date"])): row["likely_fault"]
        for row in detected
    } == {
        ("DECIMAL", 50): "misplaced_decimal",
        ("SPLIT", 60): "unadjusted_split",
        ("REVERSE", 70): "unadjusted_split",
        ("SPIKE", 80): "price_spike",
        ("CALM", 90): "price_jump",
        ("RANGE", 100): "wide_range",
        ("VOLUME", 110): "unusual_volume",
    }


def test_anomalies_are_small_subset_of_staged_bars_with_finite_scores(spark, folder):
    staged_keys = {
        (row["ticker"], row["date"])
        for row in collect_rows(compute_expected(folder, "staged_prices"))
    }
    detected = collect_rows(QUERIES["bar_anomalies"](spark, folder))
    assert len(detected) <= len(staged_keys) / 20
    assert all(
        (row["ticker"], row["date"]) in staged_keys and np.isfinite(row["score"])
        for row in detected
    )
