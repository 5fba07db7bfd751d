"""Weak supervision: fit a label model and a classifier from labeler votes, without ground truth.

Both steps take one row per distinct combination of PII type, votes and features, weighted by its
candidate count. The size of that table is bounded by the labelers, not by the corpus size.
"""

from __future__ import annotations

import numpy as np

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.8
PRIOR_VOTES = 20
MAX_ITERATIONS = 200


def estimate_reliabilities(
    votes: np.ndarray,
    pii_types: np.ndarray,
    is_known_positive: np.ndarray,
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy, excluding abstentions, and each row's PII probability.

    Uses expectation-maximisation, following Dawid and Skene (1979). ``votes`` holds 1, -1 or 0
    per row and labeler. ``pii_types`` one-hot encodes each row's type, and each type has its own
    class prior. ``is_known_positive`` marks rows known to be PII. Estimates are clipped so that
    every labeler is better than chance and votes can always outweigh a class prior.
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    class_priors = np.full(pii_types.shape[1], 0.5)
    for _ in range(MAX_ITERATIONS):
        log_odds = pii_types @ _logit(class_priors) + votes @ _logit(reliabilities)
        posteriors = np.where(is_known_positive, 1, _sigmoid(log_odds))
        correct_votes = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        total_votes = counts @ (votes != 0)
        estimates = (correct_votes + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            total_votes + PRIOR_VOTES
        )
        prev_reliabilities = reliabilities
        reliabilities = np.clip(estimates, 0.55, 0.99)
        class_priors = ((counts * posteriors) @ pii_types + PRIOR_VOTES / 2) / (
            counts @ pii_types + PRIOR_VOTES
        )
        class_priors = np.clip(class_priors, 0.3, 0.7)
        if np.abs(reliabilities - prev_reliabilities).max() < 1e-7:
            break
    return reliabilities, posteriors


def fit_classifier(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft labels by Newton's method with a small L2 penalty."""
    weights = np.zeros(features.shape[1])
    ridge = 0.05 * np.eye(features.shape[1])
    for _ in range(MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - soft_labels)) + ridge @ weights
        hessian = features.T * (counts * predicted * (1 - predicted)) @ features + ridge
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-7:
            break
    return weights


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
