"""Weak supervision from noisy labeler votes, as in data programming (Ratner et al., 2016).

Both accuracy estimation and logistic regression use distinct vote or feature patterns and their
counts, which Spark aggregates over all candidates. The number of patterns stays small regardless
of corpus size.
"""

import numpy as np

# Weight of a labeler's prior accuracy, expressed as a pseudo-count of votes.
_PRIOR_VOTES = 20
_MAX_ACCURACY = 0.995
_L2_PENALTY = 1.0
_TOLERANCE = 1e-7


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


def logit(probability: np.ndarray) -> np.ndarray:
    """Convert probabilities to log odds."""
    return np.log(probability / (1 - probability))


def estimate_accuracies(
    votes: np.ndarray,
    counts: np.ndarray,
    prior_accuracies: np.ndarray,
    min_accuracy: np.ndarray | float = 0.5,
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximization.

    ``votes`` has one column per labeler, with values 1, -1 or 0 (abstain). The model assumes
    independent labeler errors and a uniform class prior. A single vote is then uninformative about
    accuracy, so only rows with multiple votes are used. Estimates are initialized to
    ``prior_accuracies`` and bounded below by ``min_accuracy``.
    """
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    accuracies = prior_accuracies
    while True:
        positive_prob = sigmoid(votes @ logit(accuracies))[:, None]
        n_correct = counts @ (
            (votes > 0) * positive_prob + (votes < 0) * (1 - positive_prob)
        )
        updated = (n_correct + prior_accuracies * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        updated = np.clip(updated, min_accuracy, _MAX_ACCURACY)
        if np.abs(updated - accuracies).max() < _TOLERANCE:
            return updated
        accuracies = updated


def fit_logistic(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to soft labels, with weights L2-regularized towards ``prior``."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        cross_entropy = counts @ (np.logaddexp(0, log_odds) - soft_labels * log_odds)
        return cross_entropy + _L2_PENALTY / 2 * np.square(weights - prior).sum()

    weights = prior
    while True:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - soft_labels)) + _L2_PENALTY * (
            weights - prior
        )
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(prior)), gradient)
        while np.abs(step).max() >= _TOLERANCE and loss(weights - step) >= loss(
            weights
        ):
            step /= 2
        if np.abs(step).max() < _TOLERANCE:
            return weights
        weights = weights - step
