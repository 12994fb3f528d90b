"""Market factor loadings and risk parity weights.

Both are defined by the ticker-by-ticker correlation matrix, which is never materialised. With the standardised series
as the rows of ``Z``, that matrix is ``Z Z'``, so both problems can be solved with one unknown per date.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from quotemill.functions.kernels import NormalizedBlock, solve_risk_parity_exposures
from quotemill.operators.returns import ReturnPanel
from quotemill.sources.files import empty_dataframe
from quotemill.sources.schemas import to_ddl

MAX_NEWTON_STEPS = 200
# Newton's method converges quadratically, so one more step from within this tolerance leaves only rounding error.
NEWTON_TOLERANCE = 1e-6


def market_factor(panel: ReturnPanel) -> DataFrame:
    """Compute ticker loadings and the explained variance ratio of the correlation matrix's first principal component.

    ``Z'Z`` has the same nonzero eigenvalues as ``Z Z'``. One pass aggregates it, and a second projects each series onto
    its leading eigenvector.
    """
    schema = {"ticker": "string", "loading": "double", "explained_share": "double"}
    if not panel.members:
        return empty_dataframe(panel.series.sparkSession, schema)

    num_dates = len(panel.ages)
    sums = panel.total(
        lambda block: np.r_[block.unit.sum(axis=0), (block.unit.T @ block.unit).ravel()]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        sums[num_dates:].reshape(num_dates, num_dates)
    )
    direction = eigenvectors[:, -1] / np.sqrt(eigenvalues[-1])
    if sums[:num_dates] @ direction < 0:
        direction = -direction
    explained_share = eigenvalues[-1] / panel.members

    def compute_loadings(block: NormalizedBlock) -> dict:
        loading = block.unit @ direction
        return {
            "ticker": block.tickers,
            "loading": loading,
            "explained_share": np.full_like(loading, explained_share),
        }

    return panel.map(compute_loadings, to_ddl(schema))


class _Evaluation(NamedTuple):
    """The risk parity objective and its derivatives at ``path``, a candidate standardised portfolio return series."""

    path: np.ndarray
    objective: float
    gradient: np.ndarray
    hessian: np.ndarray
    total_weight: float
    own_risk: float


def _evaluate(panel: ReturnPanel, returns: np.ndarray) -> _Evaluation:
    def compute_partial_sums(block: NormalizedBlock) -> np.ndarray:
        exposure = solve_risk_parity_exposures(block.unit @ returns)
        squared_exposure = exposure**2
        curvature = (
            block.unit.T * (squared_exposure / (1 + squared_exposure))
        ) @ block.unit
        scalars = [
            np.log(exposure).sum(),
            squared_exposure.sum(),
            (exposure / block.length).sum(),
        ]
        return np.r_[scalars, exposure @ block.unit, curvature.ravel()]

    num_dates = len(returns)
    (log_sum, own_risk, total_weight), implied_returns, curvature = np.split(
        panel.total(compute_partial_sums), [3, 3 + num_dates]
    )
    hessian = np.eye(num_dates) + curvature.reshape(num_dates, num_dates)
    return _Evaluation(
        returns,
        (returns @ returns + own_risk) / 2 + log_sum,
        returns - implied_returns,
        hessian,
        total_weight,
        own_risk,
    )


def _solve_parity(panel: ReturnPanel) -> _Evaluation:
    """Minimise the strictly convex objective with Newton's method. Each evaluation is one pass over the panel."""
    current = _evaluate(panel, np.zeros(len(panel.ages)))
    for _ in range(MAX_NEWTON_STEPS):
        step = np.linalg.solve(current.hessian, current.gradient)
        decrement = np.sqrt(step @ current.gradient)
        if decrement < NEWTON_TOLERANCE:
            return _evaluate(panel, current.path - step)
        # Backtrack only far from the solution, where a full step can overshoot. Near it, changes in the objective are
        # smaller than its rounding error.
        while (
            trial := _evaluate(panel, current.path - step)
        ).objective > current.objective and decrement > 0.1:
            step, decrement = step / 2, decrement / 2
        current = trial
    raise ArithmeticError(
        f"the risk parity weights did not settle in {MAX_NEWTON_STEPS} steps"
    )


def risk_parity_weights(panel: ReturnPanel) -> DataFrame:
    """Compute positive weights that sum to 1 and give every ticker an equal risk contribution.

    Off-diagonal covariances are shrunk by half, which makes the solution unique. With ``y`` as weight times standard
    deviation and ``p = Z'y`` as the portfolio return series, the risk contribution of ticker ``i`` is proportional to
    ``y[i] * (y[i] + Z[i] p)``. Given ``p``, each ``y[i]`` can be solved independently, so only ``p`` is optimised.
    """
    schema = {"ticker": "string", "weight": "double", "risk_share": "double"}
    if not panel.members:
        return empty_dataframe(panel.series.sparkSession, schema)

    returns, _, gradient, _, total_weight, own_risk = _solve_parity(panel)
    implied_returns = returns - gradient

    def compute_weights(block: NormalizedBlock) -> dict:
        exposure = solve_risk_parity_exposures(block.unit @ returns)
        risk_share = (
            exposure
            * (exposure + block.unit @ implied_returns)
            / (own_risk + implied_returns @ implied_returns)
        )
        return {
            "ticker": block.tickers,
            "weight": exposure / block.length / total_weight,
            "risk_share": risk_share,
        }

    return panel.map(compute_weights, to_ddl(schema))
