"""Weak supervision: learn from noisy labeling functions (labelers) without ground-truth labels.

Labelers vote +1, -1 or 0 (abstain). The label model and classifier both train on the distinct combinations of votes
and cues, weighted by count. The number of combinations is bounded by the number of labelers and cues, not corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Prior on labeler accuracy and its pseudo-count. Accuracies are clipped so no labeler is treated as worse than random.
_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 10
_ACCURACY_RANGE = (0.5, 0.99)
# Clip the class prior so that the votes can still override the majority class.
_PREVALENCE_RANGE = (0.1, 0.9)
_MAX_STEPS = 500
_TOLERANCE = 1e-7
_RIDGE = 1.0


def _logit(prob: np.ndarray | float) -> np.ndarray:
    return np.log(prob) - np.log1p(-prob)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class Reliabilities:
    """A label model: the positive class prior and each labeler's accuracy when it does not abstain."""

    prevalence: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        return _sigmoid(_logit(self.prevalence) + votes @ _logit(self.accuracies))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> Reliabilities:
    """Fit the label model by expectation-maximisation, assuming labeler errors are independent."""
    estimate = Reliabilities(0.5, np.full(votes.shape[1], _PRIOR_ACCURACY))
    for _ in range(_MAX_STEPS):
        posterior = estimate.posterior(votes)
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        accuracies = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ np.abs(votes) + _PRIOR_VOTES
        )
        prevalence = (counts @ posterior + 1) / (counts.sum() + 2)
        estimate = Reliabilities(
            float(np.clip(prevalence, *_PREVALENCE_RANGE)),
            np.clip(accuracies, *_ACCURACY_RANGE),
        )
        if np.allclose(estimate.posterior(votes), posterior, rtol=0, atol=_TOLERANCE):
            break
    return estimate


def train_classifier(
    votes: np.ndarray, cues: np.ndarray, counts: np.ndarray, label_model: Reliabilities
) -> np.ndarray:
    """Fit a logistic regression to the label model's posteriors. Return the intercept and a weight per vote and cue.

    The training data is augmented by masking each vote in turn, so the classifier learns to use the cues (which no
    labeler sees) when labelers abstain. With little data, L2 regularisation keeps it near the label model's weights.
    """
    masks = np.vstack([np.ones(votes.shape[1]), 1 - np.eye(votes.shape[1])])
    features = np.vstack(
        [np.column_stack([np.ones(len(votes)), votes * mask, cues]) for mask in masks]
    )
    targets = np.tile(label_model.posterior(votes), len(masks))
    sample_weights = np.tile(counts / len(masks), len(masks))
    prior_weights = np.concatenate(
        [
            [_logit(label_model.prevalence)],
            _logit(label_model.accuracies),
            np.zeros(cues.shape[1]),
        ]
    )

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return sample_weights @ (
            np.logaddexp(0, log_odds) - targets * log_odds
        ) + _RIDGE / 2 * np.sum((weights - prior_weights) ** 2)

    weights = prior_weights
    for _ in range(_MAX_STEPS):
        probs = _sigmoid(features @ weights)
        hessian = features.T * (
            sample_weights * probs * (1 - probs)
        ) @ features + _RIDGE * np.eye(len(weights))
        step = np.linalg.solve(
            hessian,
            features.T @ (sample_weights * (targets - probs))
            - _RIDGE * (weights - prior_weights),
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
