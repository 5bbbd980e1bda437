"""The cumulative-link (proportional odds) model: P(grade > k) = sigmoid(weights · x - thresholds[k])."""

from dataclasses import dataclass

import numpy as np

TRAINING_STEPS = 300
INITIAL_STEP_SIZE = 0.3
L1_PENALTY = 0.02
L2_PENALTY = 0.02
MIN_THRESHOLD_GAP = 0.01


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column] * self.value, self.shape[0])

    def transposed(self) -> "SparseRows":
        return SparseRows(self.shape[::-1], self.column, self.row, self.value)


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal regression model with ascending ``grades``, thresholds between adjacent grades and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return the probability of each grade for each row."""
        return -np.diff(
            _sigmoid(
                features.times(self.weights)[:, None] - _pad_thresholds(self.thresholds)
            ),
            axis=1,
        )


def fit(features: SparseRows, labels: np.ndarray) -> OrdinalModel:
    """Maximise the penalised likelihood of the grades in ``labels`` using projected Adam.

    Weights are constrained to be non-negative and thresholds to be increasing. With only one distinct grade, the
    model always predicts that grade. With no rows, it predicts grade 0.
    """
    grades, levels, counts = np.unique(
        labels if len(labels) else [0], return_inverse=True, return_counts=True
    )
    cum_counts = np.cumsum(counts)[:-1]
    parameters = np.concatenate(
        [np.zeros(features.shape[1]), np.log(cum_counts / (counts.sum() - cum_counts))]
    )
    weights, thresholds = np.split(parameters, [features.shape[1]])
    gaps = MIN_THRESHOLD_GAP * np.arange(len(thresholds))
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, TRAINING_STEPS + 1 if len(thresholds) else 0):
        gradient = _gradient(features, levels, weights, thresholds)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
        )
        parameters -= INITIAL_STEP_SIZE * (1 - step / (TRAINING_STEPS + 1)) * direction
        weights[:] = np.maximum(weights, 0)
        thresholds[:] = np.maximum.accumulate(thresholds - gaps) + gaps
    return OrdinalModel(grades, thresholds, weights)


def _gradient(
    features: SparseRows,
    levels: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return the gradient of the penalised negative log likelihood with respect to the weights, then the thresholds."""
    cutpoints = _pad_thresholds(thresholds)
    scores = features.times(weights)
    p_at_least = _sigmoid(scores - cutpoints[levels])
    p_above = _sigmoid(scores - cutpoints[levels + 1])
    weight_grad = (
        features.transposed().times(p_at_least + p_above - 1)
        + L1_PENALTY
        + L2_PENALTY * weights
    )
    # This form avoids dividing by the grade's probability, which may round to zero.
    gap_term = 1 / np.expm1(np.diff(cutpoints))[levels]
    lower_term = np.bincount(levels, 1 - p_at_least + gap_term, len(cutpoints))
    upper_term = np.bincount(levels + 1, p_above + gap_term, len(cutpoints))
    return np.concatenate([weight_grad, (lower_term - upper_term)[1:-1]])


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
