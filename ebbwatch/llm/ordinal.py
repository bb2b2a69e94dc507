"""Cumulative-link regression with a logistic link (McCullagh, 1980) on sparse binary features.

All grades share one weight per feature. A text's score is the sum of its feature weights, and the
probability that its grade exceeds the j-th is sigmoid(score - threshold j). The thresholds are
increasing, which keeps these cumulative probabilities monotonic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbwatch.llm.arrays import lengths_to_offsets, owners_of, concat_ranges

_BATCH_SIZE = 256
_MIN_STEPS = 400
_EPOCHS = 16
_LEARNING_RATE = 0.5
_MIN_THRESHOLD_GAP = 0.01


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted ordinal regression model.

    `grades` holds the distinct ratings in ascending order, with a threshold between adjacent ones.
    """

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def scores(self, feature_lists: pa.ListArray) -> np.ndarray:
        rows, columns = lookup_features(feature_lists, self.features)
        return np.bincount(rows, self.weights[columns], len(feature_lists)).astype(
            np.float64
        )


def lookup_features(
    feature_lists: pa.ListArray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature index of each list element found in `features`."""
    indices = pc.index_in(
        feature_lists.flatten(), value_set=pa.array(features, pa.int32())
    )
    indices = indices.fill_null(-1).to_numpy()
    return (
        owners_of(feature_lists.value_lengths().to_numpy())[indices >= 0],
        indices[indices >= 0],
    )


def fit_ordinal(
    feature_lists: pa.ListArray,
    ratings: np.ndarray,
    features: np.ndarray,
    l1_penalty: float,
) -> OrdinalModel:
    """Fit the model by maximising the L1-regularised log-likelihood with proximal AdaGrad."""
    grades, labels = np.unique(ratings, return_inverse=True)
    weights = np.zeros(len(features))
    if len(grades) < 2:
        return OrdinalModel(features, weights, grades, np.zeros(0))

    rows, columns = lookup_features(feature_lists, features)
    sizes = np.bincount(rows, minlength=len(labels))
    offsets = lengths_to_offsets(sizes)
    cum_probs = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    thresholds = np.log(cum_probs / (1 - cum_probs))
    spacing = _MIN_THRESHOLD_GAP * np.arange(len(thresholds))
    weight_grad_sq = np.ones(len(weights))
    threshold_grad_sq = np.ones(len(thresholds))
    rng = np.random.default_rng(0)

    for _ in range(max(_MIN_STEPS, _EPOCHS * len(labels) // _BATCH_SIZE)):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        row_idx = owners_of(sizes[batch])
        col_idx = columns[concat_ranges(offsets[batch], sizes[batch])]
        scores = np.bincount(row_idx, weights[col_idx], _BATCH_SIZE)
        score_grad, threshold_grad = loss_gradients(scores, labels[batch], thresholds)

        weight_grad = np.bincount(col_idx, score_grad[row_idx], len(weights))
        weight_grad_sq += weight_grad**2
        step_sizes = _LEARNING_RATE / np.sqrt(weight_grad_sq)
        weights -= step_sizes * weight_grad
        shrinkage = step_sizes * l1_penalty * _BATCH_SIZE / len(labels)
        weights -= np.clip(weights, -shrinkage, shrinkage)

        threshold_grad_sq += threshold_grad**2
        thresholds -= _LEARNING_RATE * threshold_grad / np.sqrt(threshold_grad_sq)
        thresholds = np.maximum.accumulate(thresholds - spacing) + spacing
    return OrdinalModel(
        features[weights != 0], weights[weights != 0], grades, thresholds
    )


def loss_gradients(
    scores: np.ndarray, labels: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to scores and thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = edges[labels], edges[labels + 1]
    prob_below = _sigmoid(lower - scores)
    prob_above = _sigmoid(scores - upper)
    gap_term = 1 / np.expm1(upper - lower)
    edge_grad = np.bincount(labels, prob_below + gap_term, len(edges))
    edge_grad -= np.bincount(labels + 1, prob_above + gap_term, len(edges))
    return prob_above - prob_below, edge_grad[1:-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
