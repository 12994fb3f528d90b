"""Compare the blocked and low-rank computations against full-matrix NumPy results."""

import random

import numpy as np
import pyarrow as pa
import pytest

from quotemill.operators import factors, neighbours, peers
from quotemill.operators.components import connected_components
from quotemill.operators.copies import split_duplicate_series
from quotemill.operators.returns import ReturnPanel
from quotemill.plans import inputs
from quotemill.plans.catalog import QUERIES
from tests.support import (
    assert_same_rows,
    compute_expected,
    make_df,
    make_price_history,
    create_input_folder,
    instrument,
    collect_rows,
)


def load_returns_matrix(folder):
    """Return the sorted eligible tickers and a zero-filled returns matrix with one row per ticker."""
    recent_returns = (
        compute_expected(folder, "close_returns").to_pandas().query("age <= 90")
    )
    eligible_returns = recent_returns.groupby("ticker").filter(
        lambda group: len(group) >= 30 and group.r.nunique() > 1
    )
    pivoted = eligible_returns.pivot(index="ticker", columns="date", values="r").fillna(
        0
    )
    return list(pivoted.index), pivoted.to_numpy()


def values_in_ticker_order(result, tickers, column_name):
    values = {row["ticker"]: row[column_name] for row in result}
    assert len(result) == len(tickers)
    return np.array([values[ticker] for ticker in tickers])


def make_panel(spark, returns):
    """Return a panel built from the given returns, its tickers, and the returns recomputed from rounded prices."""
    closes = np.round(
        1000 * np.cumprod(1 + np.c_[np.zeros(len(returns)), returns], axis=1), 4
    )
    tickers = [f"T{i:04d}" for i in range(len(returns))]
    bars = make_df(
        spark,
        "raw_stock_prices",
        [
            row
            for ticker, history in zip(tickers, closes)
            for row in make_price_history(ticker, history)
        ],
    )
    return ReturnPanel.of(bars), tickers, closes[:, 1:] / closes[:, :-1] - 1


def assert_equal_risk(result, tickers, returns):
    covariance = np.atleast_2d(np.cov(returns))
    shrunk_covariance = (covariance + np.diag(np.diag(covariance))) / 2
    weights = values_in_ticker_order(result, tickers, "weight")
    risk_contributions = weights * (shrunk_covariance @ weights)
    assert weights.min() > 0
    assert weights.sum() == pytest.approx(1, abs=1e-12)
    assert risk_contributions / risk_contributions.sum() == pytest.approx(
        1 / len(tickers), rel=1e-10
    )
    assert values_in_ticker_order(result, tickers, "risk_share") == pytest.approx(
        1 / len(tickers), rel=1e-10
    )


def check_neighbours_and_get_recall(result, tickers, returns):
    """Validate neighbour ranks, uniqueness and correlations, then return recall against the exact top five."""
    exact_corr = np.corrcoef(returns)
    ticker_index = {ticker: position for position, ticker in enumerate(tickers)}
    np.fill_diagonal(exact_corr, -2)
    k = min(5, len(tickers) - 1)
    rows = collect_rows(result, "ticker", "place")
    assert [row["place"] for row in rows] == list(range(1, k + 1)) * len(tickers)
    assert len({(row["ticker"], row["peer"]) for row in rows}) == len(rows)
    assert rows == sorted(
        rows, key=lambda row: (row["ticker"], -row["correlation"], row["peer"])
    )
    ticker_positions, peer_positions = (
        np.array([ticker_index[row[column_name]] for row in rows])
        for column_name in ("ticker", "peer")
    )
    assert np.allclose(
        [row["correlation"] for row in rows],
        exact_corr[ticker_positions, peer_positions],
        rtol=0,
        atol=1e-8,
    )
    return np.mean(
        exact_corr[ticker_positions, peer_positions]
        >= np.sort(exact_corr)[ticker_positions, -k] - 1e-8
    )


@pytest.fixture(params=["given", "awkward"])
def market(request):
    return request.getfixturevalue(request.param)


def test_market_factor_is_the_leading_eigenvector(spark, market):
    tickers, returns = load_returns_matrix(market)
    eigenvalues, eigenvectors = np.linalg.eigh(np.corrcoef(returns))
    result = collect_rows(QUERIES["market_factor"](spark, market))
    assert values_in_ticker_order(result, tickers, "loading") == pytest.approx(
        eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum()), abs=1e-10
    )
    assert values_in_ticker_order(result, tickers, "explained_share") == pytest.approx(
        eigenvalues[-1] / len(tickers), abs=1e-12
    )


def test_risk_parity_gives_equal_risk_contributions(spark, market):
    assert_equal_risk(
        collect_rows(QUERIES["risk_parity_weights"](spark, market)),
        *load_returns_matrix(market),
    )


@pytest.mark.parametrize("followers", [0, 400])
def test_risk_parity_handles_one_ticker_anticorrelated_with_all_others(
    spark, followers
):
    base_returns = np.random.default_rng(1).normal(0, 0.02, 40)
    panel, tickers, returns = make_panel(
        spark, np.array([-base_returns, *[base_returns] * followers])
    )
    assert_equal_risk(
        collect_rows(factors.risk_parity_weights(panel)), tickers, returns
    )


def test_neighbours_in_a_small_market_are_exact(spark, market):
    assert (
        check_neighbours_and_get_recall(
            QUERIES["approx_similar_tickers"](spark, market),
            *load_returns_matrix(market),
        )
        == 1
    )


def test_each_of_three_tickers_has_the_other_two_as_neighbours(spark):
    panel, tickers, returns = make_panel(
        spark, np.random.default_rng(2).normal(0, 0.02, (3, 35))
    )
    assert (
        check_neighbours_and_get_recall(
            neighbours.approx_similar_tickers(panel), tickers, returns
        )
        == 1
    )


@pytest.mark.parametrize("structure", [0, 1.5], ids=["pure noise", "industries"])
def test_small_buckets_meet_target_recall(spark, structure):
    rng = np.random.default_rng(4)
    simulated_returns = (
        rng.normal(0, 0.01, (1500, 40))
        + structure * rng.normal(0, 0.01, (30, 40))[rng.integers(30, size=1500)]
    )
    simulated_returns[:100] = simulated_returns[0]
    panel, tickers, returns = make_panel(spark, simulated_returns)
    result = neighbours.approx_similar_tickers(panel, bucket_members=50)
    assert check_neighbours_and_get_recall(result, tickers, returns) > 0.86


@pytest.mark.parametrize(
    "name", ["market_factor", "risk_parity_weights", "approx_similar_tickers"]
)
def test_empty_panel_returns_no_rows(spark, barren, name):
    assert collect_rows(QUERIES[name](spark, barren)) == []


@pytest.mark.parametrize("operator", [peers.correlated_peers, peers.comovement_groups])
@pytest.mark.parametrize("block_tickers", [1, 4])
def test_results_are_independent_of_block_size(spark, awkward, operator, block_tickers):
    result = operator(
        inputs.clean(spark, awkward),
        inputs.read_active_instruments(spark, awkward),
        block_tickers=block_tickers,
    )
    assert_same_rows(result, compute_expected(awkward, operator.__name__))


@pytest.mark.usefixtures("as_if_large")
def test_series_deduplication_preserves_results(spark, tmp_path):
    rng = np.random.default_rng(7)
    price_paths = np.round(
        100
        * np.cumprod(
            1 + rng.normal(0, 0.01, (12, 40)) + rng.normal(0, 0.02, 40), axis=1
        ),
        4,
    )
    path_index_by_ticker = {
        f"T{i:02d}": path_index
        for i, path_index in enumerate(
            rng.permutation([0] * 30 + [1] * 6 + [*range(12)])
        )
    }
    folder = create_input_folder(
        tmp_path,
        raw_stock_prices=[
            row
            for ticker, path_index in path_index_by_ticker.items()
            for row in make_price_history(ticker, price_paths[path_index])
        ],
        stock_metadata=[
            instrument(ticker, industry=str(rng.integers(2)))
            for ticker in path_index_by_ticker
        ],
    )
    retained_series, duplicate_series = split_duplicate_series(
        ReturnPanel.of(inputs.clean(spark, folder)).series, keep=6
    )
    assert (retained_series.count(), duplicate_series.count()) == (22, 26)
    for name in ("correlated_peers", "comovement_groups"):
        assert_same_rows(QUERIES[name](spark, folder), compute_expected(folder, name))
    assert (
        check_neighbours_and_get_recall(
            QUERIES["approx_similar_tickers"](spark, folder),
            *load_returns_matrix(folder),
        )
        == 1
    )


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    chain = list(range(300))
    random.Random(6).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (5001, 5000),
        (5001, 5000),
    ]
    edges_df = spark.createDataFrame(
        pa.table({"node": list(map(max, edges)), "parent": list(map(min, edges))})
    )
    roots = [
        (row["node"], row["parent"])
        for row in collect_rows(connected_components(edges_df), "node")
    ]
    assert roots == [
        *((n, 0) for n in range(1, 300)),
        *((n, 1000) for n in (*range(1001, 1200), 2000)),
        (5001, 5000),
    ]
