"""Classifier for a single feature view, fitted on a bounded sample.

Each token is target-encoded as log odds estimated from the documents that contain it. A logistic regression then
combines aggregates of those log odds with the view's numeric features. Training uses out-of-fold log odds to prevent
target leakage from tokens that merely identify a document.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tillvoice.llm.batches import (
    flatten_list_array,
    offsets_to_row_indices,
    reduce_rows,
)

_NUM_FOLDS = 5
# Minimum document frequency for a token to be used; also the pseudo-count that smooths it towards the class prior.
_MIN_DOC_FREQUENCY = 2
# Absolute log odds above which a single token counts as a strong signal.
_SIGNIFICANCE_THRESHOLD = 3.0
_MAX_NEWTON_STEPS = 50


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class LogisticModel:
    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float = 1.0
) -> LogisticModel:
    """Fit an L2-regularised logistic regression on standardised features using Newton's method.

    Platt's label smoothing keeps the fit well defined when only one class is present.
    """
    n_pos, n_neg = labels.sum(), (~labels).sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    mean = features.mean(axis=0)
    std = features.std(axis=0)
    std = np.where(std > 1e-6, std, np.inf)
    design = np.column_stack([(features - mean) / std, np.ones(len(labels))])
    penalty = np.append(np.full(features.shape[1], ridge), 1e-6)

    def loss(weights):
        log_odds = design @ weights
        return (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + penalty @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        predicted = sigmoid(design @ weights)
        hessian = (design.T * (predicted * (1 - predicted))) @ design + np.diag(penalty)
        step = np.linalg.solve(
            hessian, design.T @ (predicted - targets) + penalty * weights
        )
        while np.abs(step).max() > 1e-6 and loss(weights - step) > loss(weights):
            step /= 2
        if np.abs(step).max() <= 1e-6:
            break
        weights -= step
    coefficients = weights[:-1] / std
    return LogisticModel(coefficients, float(weights[-1] - mean @ coefficients))


@dataclass(frozen=True)
class ViewModel:
    tokens: np.ndarray
    token_odds: np.ndarray
    regression: LogisticModel

    def log_odds(self, view: pa.StructArray) -> np.ndarray:
        tokens, offsets = flatten_list_array(view.field("tokens"))
        token_log_odds = np.append(self.token_odds, np.float32(0))[
            pd.Index(self.tokens).get_indexer(tokens.to_numpy())
        ]
        return self.regression.log_odds(
            _build_feature_matrix(view, token_log_odds, offsets)
        )

    def calibrated(self, view: pa.StructArray, labels: np.ndarray) -> "ViewModel":
        """Apply Platt scaling using held-out labelled documents. A no-op unless both classes are present."""
        if labels.all() or not labels.any():
            return self
        calibrator = fit_logistic(self.log_odds(view)[:, None], labels, ridge=0.01)
        slope = calibrator.weights[0]
        scaled_model = LogisticModel(
            self.regression.weights * slope,
            self.regression.bias * slope + calibrator.bias,
        )
        return ViewModel(self.tokens, self.token_odds, scaled_model)


def fit_view_model(view: pa.StructArray, labels: np.ndarray) -> ViewModel:
    tokens, offsets = flatten_list_array(view.field("tokens"))
    codes, vocabulary = pd.factorize(tokens.to_numpy())
    row_indices = offsets_to_row_indices(offsets)
    # Stratify the folds: round-robin assignment in label order gives each fold the same class balance.
    folds = (np.argsort(np.argsort(labels, kind="stable")) % _NUM_FOLDS).astype(
        np.int8
    )[row_indices]
    is_positive = labels[row_indices]
    prior = (labels.sum() + 1) / (len(labels) + 2)

    def compute_log_odds(train_mask):
        n_pos, n_neg = (
            np.bincount(codes[train_mask & class_mask], minlength=len(vocabulary))
            for class_mask in (is_positive, ~is_positive)
        )
        log_odds = np.log(
            (n_pos / prior + _MIN_DOC_FREQUENCY)
            / (n_neg / (1 - prior) + _MIN_DOC_FREQUENCY)
        )
        return np.where(n_pos + n_neg >= _MIN_DOC_FREQUENCY, log_odds, 0).astype(
            np.float32
        )

    out_of_fold_log_odds = np.zeros(len(codes), np.float32)
    for fold in range(_NUM_FOLDS):
        out_of_fold_log_odds[folds == fold] = compute_log_odds(folds != fold)[
            codes[folds == fold]
        ]
    log_odds = compute_log_odds(np.ones(len(codes), bool))
    regression = fit_logistic(
        _build_feature_matrix(view, out_of_fold_log_odds, offsets), labels
    )
    return ViewModel(vocabulary[log_odds != 0], log_odds[log_odds != 0], regression)


def _build_feature_matrix(
    view: pa.StructArray, token_log_odds: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [
            view.field("measures").flatten().to_numpy().reshape(len(view), -1),
            reduce_rows(np.add, token_log_odds, offsets) / (np.diff(offsets) + 2),
            reduce_rows(np.maximum, token_log_odds, offsets),
            reduce_rows(np.minimum, token_log_odds, offsets),
            np.log1p(
                reduce_rows(np.add, token_log_odds > _SIGNIFICANCE_THRESHOLD, offsets)
            ),
            np.log1p(
                reduce_rows(np.add, token_log_odds < -_SIGNIFICANCE_THRESHOLD, offsets)
            ),
        ]
    )
