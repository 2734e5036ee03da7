"""Classifier chains of sparse logistic models (Read, Pfahringer, Holmes and Frank 2011).

Each label has a linear model over the features and the predicted probabilities of earlier labels.
Models are more confident on their training rows than on unseen data, so later models are trained on
out-of-fold probabilities: each comes from a model that was fitted without that row.
"""

from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np

MapFunction = Callable[[Callable[[int], np.ndarray], range], Iterable[np.ndarray]]

_MAX_ITERATIONS = 200
_MEMORY = 10
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * residuals[self.row], self.shape[1])

    def with_column(self, values: np.ndarray) -> "SparseRows":
        num_rows, num_columns = self.shape
        return SparseRows(
            (num_rows, num_columns + 1),
            np.append(self.row, np.arange(num_rows)),
            np.append(self.column, np.full(num_rows, num_columns)),
            np.append(self.value, values),
        )


def fit_chain(
    features: SparseRows,
    labels: np.ndarray,
    fold_ids: np.ndarray,
    l2_penalty: float,
    map_fn: MapFunction = map,
) -> list[np.ndarray]:
    """Fit one model per column of ``labels`` and return the weights. NaN marks a missing label.

    Each weight vector covers the features, the intercept and the earlier labels, in that order. The
    fits for one label are independent, so ``map_fn`` may run them in parallel.
    """
    inputs = features.with_column(np.ones(len(labels)))
    chain = []
    for label in labels.T[:-1]:
        weights, oof_probabilities = cross_fit(
            inputs, label, fold_ids, l2_penalty, map_fn
        )
        chain.append(weights)
        inputs = inputs.with_column(oof_probabilities)
    return [
        *chain,
        fit_logistic(inputs, labels[:, -1], ~np.isnan(labels[:, -1]), l2_penalty),
    ]


def cross_fit(
    inputs: SparseRows,
    label: np.ndarray,
    fold_ids: np.ndarray,
    l2_penalty: float,
    map_fn: MapFunction = map,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights fitted on all labelled rows and each row's out-of-fold probability."""

    def fit_excluding_fold(held_out_fold: int) -> np.ndarray:
        return fit_logistic(
            inputs, label, ~np.isnan(label) & (fold_ids != held_out_fold), l2_penalty
        )

    # The extra last fold is empty, so holding it out fits on the full training set.
    *fold_weights, full_weights = map_fn(fit_excluding_fold, range(fold_ids.max() + 2))
    margins = np.array([inputs.times(weights) for weights in fold_weights])
    return full_weights, _sigmoid(margins[fold_ids, np.arange(len(fold_ids))])


def predict_chain(
    features: SparseRows, chain: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return the predicted probabilities for each label, in chain order."""
    inputs = features.with_column(np.ones(features.shape[0]))
    probabilities = []
    for weights in chain:
        probabilities.append(_sigmoid(inputs.times(weights)))
        inputs = inputs.with_column(probabilities[-1])
    return probabilities


def fit_logistic(
    inputs: SparseRows, label: np.ndarray, train_mask: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Minimise log loss on the ``train_mask`` rows plus ``l2_penalty / 2 * ||weights||^2``."""
    label = np.nan_to_num(label)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margin = inputs.times(weights)
        loss = (
            train_mask @ (np.logaddexp(0, margin) - label * margin)
            + l2_penalty / 2 * weights @ weights
        )
        return (
            loss,
            inputs.transposed_times(train_mask * (_sigmoid(margin) - label))
            + l2_penalty * weights,
        )

    return _minimise(objective, np.zeros(inputs.shape[1]))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_MEMORY)
    loss, gradient = objective(point)
    for _ in range(_MAX_ITERATIONS):
        step = -_times_inverse_hessian(gradient, history)
        if -step @ gradient <= _TOLERANCE * loss:
            break
        while (trial := objective(point + step))[0] > loss + 1e-4 * step @ gradient:
            step = step / 2
        history.append((step, trial[1] - gradient))
        point, (loss, gradient) = point + step, trial
    return point


def _times_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ vector / (step @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    vector = vector * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_delta @ vector / (step @ grad_delta)) * step
    return vector
