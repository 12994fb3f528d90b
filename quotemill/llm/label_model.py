"""Weak supervision from labeler votes instead of ground-truth labels (Ratner et al., "Data Programming", 2016).

Both training steps take one row per distinct pattern along with its count, so their cost does not grow with the corpus.
A vote is 1 (positive), -1 (negative) or 0 (abstain).
"""

from __future__ import annotations

import numpy as np

# Prior labeler accuracy and its weight as a pseudo-count of votes. Estimates are clipped to stay better than chance.
PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 20
RELIABILITY_RANGE = (0.55, 0.99)

MAX_ITERATIONS = 500
TOLERANCE = 1e-9


def logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def compute_posteriors(
    votes: np.ndarray, reliabilities: np.ndarray, prior: float
) -> np.ndarray:
    """Return the posterior probability of a positive label per vote pattern, assuming independent labeler errors."""
    return sigmoid(logit(prior) + votes @ logit(reliabilities))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: float
) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, using expectation-maximisation.

    Only agreement and disagreement between labelers are informative, so patterns with a single vote are excluded.
    """
    weights = counts * (np.abs(votes).sum(axis=1) > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(MAX_ITERATIONS):
        posteriors = compute_posteriors(votes, reliabilities, prior)
        expected_correct = (weights * posteriors) @ (votes > 0) + (
            weights * (1 - posteriors)
        ) @ (votes < 0)
        estimates = (expected_correct + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            weights @ np.abs(votes) + PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = estimates.clip(*RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < TOLERANCE:
            break
    return reliabilities


def fit_classifier(
    features: np.ndarray,
    soft_labels: np.ndarray,
    counts: np.ndarray,
    prior_mean: np.ndarray,
    leeway: float = 1.0,
) -> np.ndarray:
    """Fit a logistic regression to soft labels using damped Newton steps.

    A Gaussian prior with standard deviation ``leeway`` keeps the weights near ``prior_mean`` where evidence is weak.
    """
    weights = prior_mean
    for _ in range(MAX_ITERATIONS):
        predicted = sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (predicted - soft_labels))
            + (weights - prior_mean) / leeway**2
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted)) @ features
            + np.eye(len(prior_mean)) / leeway**2
        )
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1, np.abs(step).max())
        if np.abs(step).max() < TOLERANCE:
            break
    return weights
