"""Weak supervision from noisy labelers, fitted on distinct vote patterns and their counts."""

from typing import NamedTuple

import numpy as np

# Prior pseudo-counts: a labeler is 90% accurate when it does not abstain, and 30% of candidate
# spans are positive. The priors also prevent label switching between the two classes.
_PRIOR_RIGHT, _PRIOR_WRONG = 45.0, 5.0
_PRIOR_REAL, _PRIOR_FALSE = 3.0, 7.0
_RIDGE_PENALTY = 0.05


class LabelModel(NamedTuple):
    """Positive-class posterior per vote pattern, and ``reliability[group, labeler, class]``."""

    posterior: np.ndarray
    reliability: np.ndarray


def estimate_reliabilities(
    groups: np.ndarray, votes: np.ndarray, counts: np.ndarray, group_count: int
) -> LabelModel:
    """Fit a Dawid-Skene (1979) model to each group of spans by expectation-maximisation.

    A vote is 1, -1 or 0 (abstain). A labeler's reliability is the accuracy of its votes on negative
    spans (class 0) and on positive spans (class 1). It is clipped to stay above chance.
    """
    group_weights = np.eye(group_count)[groups] * counts[:, None]
    posterior = 1 / (1 + np.exp(1 - 2.0 * votes.sum(axis=1)))
    while True:
        reliability, log_joint = [], []
        for label, class_prob, prior in (
            (-1, 1 - posterior, _PRIOR_FALSE),
            (1, posterior, _PRIOR_REAL),
        ):
            soft_counts = (group_weights * class_prob[:, None]).T
            correct = votes == label
            incorrect = votes == -label
            hits = soft_counts @ correct + _PRIOR_RIGHT
            misses = soft_counts @ incorrect + _PRIOR_WRONG
            accuracy = hits / (hits + misses)
            reliability.append(np.maximum(accuracy, 0.55))
            p_correct = reliability[-1][groups]
            log_likelihood = (
                correct * np.log(p_correct) + incorrect * np.log1p(-p_correct)
            ).sum(axis=1)
            log_joint.append(
                np.log(soft_counts.sum(axis=1) + prior)[groups] + log_likelihood
            )
        prev_posterior = posterior
        posterior = _sigmoid(log_joint[1] - log_joint[0])
        if np.abs(posterior - prev_posterior).max(initial=0) < 1e-7:
            return LabelModel(posterior, np.stack(reliability, axis=-1))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic regression on soft targets using Newton's method with backtracking."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        cross_entropy = np.logaddexp(0, logits) - targets * logits
        return counts @ cross_entropy + _RIDGE_PENALTY * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    while True:
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + _RIDGE_PENALTY * weights
        hessian = features.T @ (features * (counts * probs * (1 - probs))[:, None])
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        while np.abs(step).max() > 1e-6 and loss(weights - step) >= loss(weights):
            step /= 2
        if np.abs(step).max() <= 1e-6:
            return weights
        weights = weights - step


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
