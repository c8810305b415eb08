"""Positive-unlabelled (PU) learning for linear models."""

from collections.abc import Callable

import numpy as np

_STEPS = 400
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 2e-3
_CONFIDENCE = 0.9


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_labelled_vs_unlabelled(
    positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a positive-vs-unlabelled logistic regression, which ranks examples like one trained on the true labels."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        unlabelled_errors = sigmoid(unlabelled @ weights)
        positive_errors = sigmoid(-(positives @ weights))
        return unlabelled_errors @ unlabelled / len(
            unlabelled
        ) - positive_errors @ positives / len(positives)

    return _run_adam(compute_gradient, np.zeros(positives.shape[1]))


def estimate_best_bin_prior(
    positive_hist: np.ndarray, unlabelled_hist: np.ndarray
) -> float:
    """Estimate the fraction of positives in the unlabelled data from score histograms with ascending bins.

    Above a high enough score nearly all examples are positive, so the ratio of the two tails is the prior. Uses the
    tail with the lowest upper confidence bound (Garg et al., "Mixture Proportion Estimation and PU Learning", 2021).
    """
    tails = [
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (positive_hist, unlabelled_hist)
    ]
    positive_tail, unlabelled_tail = (tail[tails[0] > 0] for tail in tails)
    error_bound = sum(
        np.sqrt(np.log(4 / (1 - _CONFIDENCE)) / (2 * counts.sum()))
        for counts in (positive_hist, unlabelled_hist)
    )
    best_bin = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return float(min(unlabelled_tail[best_bin] / positive_tail[best_bin], 1))


def compute_risk_and_gradient(examples: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return ``[risk, *gradient]``, where risk is the mean sigmoid loss with all examples labelled negative."""
    scores = sigmoid(examples @ weights)
    return np.append(scores.sum(), (scores * (1 - scores)) @ examples) / len(examples)


def fit_non_negative_pu(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    initial_weights: np.ndarray,
    correction: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Minimise the non-negative risk (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator").

    The negative-class risk is estimated as the risk on the unlabelled examples minus the prior-weighted risk on the
    positives. An estimate below zero indicates overfitting and triggers a gradient ascent step on it. ``correction``
    is added to ``compute_risk_and_gradient`` of the unlabelled examples so that a sample can approximate a larger set.
    """

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_terms = prior * compute_risk_and_gradient(positives, weights)
        negative_terms = (
            compute_risk_and_gradient(unlabelled, weights) + correction - positive_terms
        )
        return (
            negative_terms - positive_terms
            if negative_terms[0] >= 0
            else -negative_terms
        )[1:]

    return _run_adam(compute_gradient, initial_weights)


def _run_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Run Adam with linear learning rate decay. The first weight is the intercept and is exempt from weight decay."""
    weight_decay = np.append(0, np.full(len(weights) - 1, _WEIGHT_DECAY))
    first_moment = second_moment = np.zeros(len(weights))
    for step in range(1, _STEPS + 1):
        gradient = gradient_fn(weights) + weight_decay * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _STEPS) * direction
    return weights
