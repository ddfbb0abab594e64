"""Cumulative-link (proportional odds) regression on sparse features (McCullagh, 1980).

A single weight vector gives each row a latent score, and ordered thresholds map scores to grades:
`P(grade > k) = logistic(score - threshold[k])`.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import row_sums

# A feature's scale is the base scale plus the part of its contrast above the z-score threshold.
_BASE_SCALE = 0.3
_Z_SCORE_THRESHOLD = 3
MAX_WEIGHTS = 2**13


class SparseRows(NamedTuple):
    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return row_sums(weights.take(self.columns) * self.values, self.offsets)

    def transposed_times(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        terms = np.repeat(row_weights, np.diff(self.offsets)) * self.values
        return np.bincount(self.columns, terms, n_features)

    def renumbered(self, index_map: np.ndarray) -> "SparseRows":
        """Remap column indices with `index_map`, dropping columns mapped to a negative index."""
        columns = index_map.take(self.columns)
        selected = np.flatnonzero(columns >= 0)
        return SparseRows(
            columns[selected],
            self.values[selected],
            np.searchsorted(selected, self.offsets),
        )


def logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_calibrated(
    folds: list[list[SparseRows]],
    labels: np.ndarray,
    n_features: int,
    ridge: float,
    max_steps: int,
    max_weights: int = MAX_WEIGHTS,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit on all folds, then calibrate the slope and thresholds on out-of-fold scores.

    With more features than rows, the model overfits and predictions for new rows drift towards the
    most common label. Each fold is therefore also scored by a model trained on the others
    (following Platt, 1999). Returns the uncalibrated fit if a fold is missing a class or the
    calibration slope is not positive.
    """

    def fit_excluding(held_out: int | None) -> tuple[np.ndarray, np.ndarray]:
        batches = [
            batch
            for fold_id, fold in enumerate(folds)
            if fold_id != held_out
            for batch in fold
        ]
        train_labels = labels[fold_ids != held_out]
        return fit_cumulative_link(
            batches, train_labels, n_features, ridge, max_steps, max_weights
        )

    fold_sizes = [sum(len(batch.offsets) - 1 for batch in fold) for fold in folds]
    fold_ids = np.repeat(np.arange(len(folds)), fold_sizes)
    weights, thresholds = fit_excluding(None)
    if len(set(zip(fold_ids, labels))) < len(folds) * (len(thresholds) + 1):
        return weights, thresholds

    oof_scores = []
    for fold_id, fold in enumerate(folds):
        fold_weights, fold_thresholds = fit_excluding(fold_id)
        scores = np.concatenate([batch.times(fold_weights) for batch in fold])
        # Each fold's model has its own score scale. Align it with the full model's by threshold.
        oof_scores.append(
            scores + np.interp(scores, fold_thresholds, thresholds - fold_thresholds)
        )
    offsets = np.arange(len(labels) + 1)
    oof_features = SparseRows(
        np.zeros(len(labels), np.int32), np.concatenate(oof_scores), offsets
    )
    (slope,), calibrated_thresholds = fit_cumulative_link(
        [oof_features], labels, 1, ridge, max_steps
    )
    return (
        (weights * slope, calibrated_thresholds) if slope > 0 else (weights, thresholds)
    )


def fit_cumulative_link(
    batches: list[SparseRows],
    labels: np.ndarray,
    n_features: int,
    ridge: float,
    max_steps: int,
    max_weights: int = MAX_WEIGHTS,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood. `labels` must start at 0 and have no gaps.

    Rows are passed in `batches` to keep intermediate arrays small. Only the `max_weights` features
    with the highest univariate z-scores get a weight, and the most discriminative get a weaker
    ridge penalty. Otherwise, thousands of noise words would fit the sample before the few
    informative ones gained any weight (following Wang and Manning, 2012).
    """
    contrasts, z_scores = _compute_feature_contrasts(batches, labels, n_features)
    selected = np.argsort(-z_scores, kind="stable")[:max_weights]
    n_selected = len(selected)
    scales = _BASE_SCALE + contrasts[selected]
    index_map = np.full(n_features, -1)
    index_map[selected] = np.arange(n_selected)

    cumulative_probs = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = np.concatenate(
        [np.zeros(n_selected), thresholds[:1], np.log(np.diff(thresholds))]
    )
    loss_args = (
        [batch.renumbered(index_map) for batch in batches],
        labels,
        n_selected,
        ridge,
        scales,
    )
    best_params = minimise(
        lambda params: penalised_loss(params, *loss_args), initial_params, max_steps
    )
    weights = np.zeros(n_features)
    weights[selected] = best_params[:n_selected] * scales
    return weights, np.cumsum(_threshold_steps(best_params[n_selected:]))


def penalised_loss(
    params: np.ndarray,
    batches: list[SparseRows],
    labels: np.ndarray,
    n_features: int,
    ridge: float,
    scales: np.ndarray | float = 1.0,
) -> tuple[float, np.ndarray]:
    """Return the ridge-penalised negative log-likelihood and its gradient.

    `params` holds the weights in units of `scales`, followed by the first threshold and the log of
    each gap between thresholds. Using log gaps keeps the thresholds ordered.
    """
    weights = params[:n_features]
    steps = _threshold_steps(params[n_features:])
    cutpoints = np.concatenate([[-np.inf], np.cumsum(steps), [np.inf]])
    scaled_weights = weights * scales
    scores = np.concatenate([batch.times(scaled_weights) for batch in batches])
    lower = cutpoints[labels] - scores
    upper = cutpoints[labels + 1] - scores
    # Compute logistic(upper) - logistic(lower) as a product to avoid catastrophic cancellation.
    gap_factor = -np.expm1(lower - upper)
    loss = (np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)).sum()

    grad_lower = logistic(lower) + (1 - gap_factor) / gap_factor
    grad_upper = -logistic(-upper) - (1 - gap_factor) / gap_factor
    batch_ends = np.cumsum([len(batch.offsets) - 1 for batch in batches])
    grad_scaled = np.zeros(n_features)
    for batch, grad_scores in zip(
        batches, np.split(-grad_lower - grad_upper, batch_ends)
    ):
        grad_scaled += batch.transposed_times(grad_scores, n_features)
    grad_weights = grad_scaled * scales + ridge * weights
    grad_cutpoints = np.bincount(labels, grad_lower, len(cutpoints))
    grad_cutpoints += np.bincount(labels + 1, grad_upper, len(cutpoints))
    grad_steps = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * np.append(1, steps[1:])
    return loss + ridge * _dot(weights, weights) / 2, np.concatenate(
        [grad_weights, grad_steps]
    )


def minimise(objective: Callable, params: np.ndarray, max_steps: int) -> np.ndarray:
    """Run L-BFGS with backtracking line search. `objective` must return its value and gradient."""
    (value, gradient), history = objective(params), deque(maxlen=8)
    for _ in range(max_steps):
        direction = -_inverse_hessian_times(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            step = step_size * direction
            with np.errstate(all="ignore"):
                new_value, new_gradient = objective(params + step)
            if new_value <= value + 1e-4 * _dot(gradient, step):
                break
        else:
            return params
        if _dot(step, grad_delta := new_gradient - gradient) > 0:
            history.append((step, grad_delta))
        params = params + step
        improvement = value - new_value
        value = new_value
        gradient = new_gradient
        if improvement <= 1e-6 * max(value, 1):
            break
    return params


def _compute_feature_contrasts(
    batches: list[SparseRows], labels: np.ndarray, n_features: int
) -> tuple[np.ndarray, ...]:
    """Return each feature's maximum contrast and maximum z-score over all thresholds.

    The contrast is the absolute log ratio of the feature's frequency below and above a threshold,
    shrunk according to its z-score.
    """
    class_counts = np.bincount(labels)
    feature_counts = np.zeros((len(class_counts), n_features))
    batch_ends = np.cumsum([len(batch.offsets) - 1 for batch in batches])
    for batch, batch_labels in zip(batches, np.split(labels, batch_ends)):
        flat_indices = (
            np.repeat(batch_labels * n_features, np.diff(batch.offsets)) + batch.columns
        )
        np.add.at(feature_counts.reshape(-1), flat_indices, 1.0)
    p_below = np.cumsum(class_counts)[:-1, None] / len(labels)
    total = feature_counts.sum(axis=0)
    below = np.cumsum(feature_counts, axis=0)[:-1]
    log_ratio = np.abs(
        np.log1p(below / p_below) - np.log1p((total - below) / (1 - p_below))
    )
    z_scores = np.abs(below - p_below * total) / np.sqrt(
        (total + 1) * p_below * (1 - p_below)
    )
    shrinkage = 1 - _Z_SCORE_THRESHOLD / np.maximum(z_scores, _Z_SCORE_THRESHOLD)
    return (log_ratio * shrinkage).max(axis=0), z_scores.max(axis=0)


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threading overhead dominates on a busy machine."""
    return np.einsum("i,i", a, b)


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(_dot(step, result) / _dot(step, grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= _dot(step, grad_delta) / _dot(grad_delta, grad_delta)
    for step, grad_delta in history:
        result += (
            alphas.pop() - _dot(grad_delta, result) / _dot(step, grad_delta)
        ) * step
    return result


def _threshold_steps(params: np.ndarray) -> np.ndarray:
    return np.concatenate([params[:1], np.exp(params[1:])])
