"""Logistic regression for document quality on text shape features, which apply to any whitespace-delimited language."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa

from acuity.llm.arrays import sizes_to_offsets, distinct, parent_indices, concat_ranges
from acuity.llm.words import WordSpans, window_hashes

# Each group is one feature. All remaining bytes, mainly non-ASCII, form one additional feature.
BYTE_GROUPS = (ascii_lowercase, ascii_uppercase, digits, " \t", "\n\r", *punctuation)
REPEAT_WIDTHS = (1, 2, 5)
N_FEATURES = len(BYTE_GROUPS) + 1 + len(REPEAT_WIDTHS) + 3

L2_PENALTY = 1.0
MAX_ITERATIONS = 100

# Floor on the standardisation scale, so a feature that is nearly constant in training cannot dominate at inference.
MIN_SCALE = 0.1


def extract_shape_features(texts: pa.Array) -> np.ndarray:
    """Compute per-text features: square roots of byte group fractions, repeated n-gram fractions and three length measures."""
    words = WordSpans(texts)
    byte_to_group = np.zeros(256, np.uint8)
    for group, characters in enumerate(BYTE_GROUPS, 1):
        byte_to_group[list(characters.encode())] = group
    n_groups = len(BYTE_GROUPS) + 1
    n_bytes = np.diff(words.text_bounds)
    counts = np.bincount(
        parent_indices(words.text_bounds) * n_groups + byte_to_group[words.data],
        minlength=len(texts) * n_groups,
    )
    features = [np.sqrt(counts.reshape(-1, n_groups) / np.maximum(n_bytes, 1)[:, None])]

    hashes = words.hashes()
    for width in REPEAT_WIDTHS:
        n_grams = np.maximum(words.counts - width + 1, 0)
        _, offsets = distinct(
            window_hashes(hashes, width)[concat_ranges(words.bounds[:-1], n_grams)],
            sizes_to_offsets(n_grams),
        )
        features.append((n_grams - np.diff(offsets)) / np.maximum(n_grams, 1))
    features += [
        np.log1p(words.counts),
        1 / np.sqrt(1 + words.counts),
        np.log1p(n_bytes / np.maximum(words.counts, 1)),
    ]
    return np.column_stack(features).astype(np.float32)


@dataclass(frozen=True)
class ShapeClassifier:
    """Fitted logistic regression model.

    `base_rate` is the fraction of good documents in the training set. `on_good` and `on_bad` are the mean predicted
    probabilities for the good and bad training documents.
    """

    weights: np.ndarray
    intercept: float
    base_rate: float
    on_good: float
    on_bad: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return (features * self.weights).sum(axis=1) + self.intercept


def fit_classifier(features: np.ndarray, labels: np.ndarray) -> ShapeClassifier:
    """Fit L2-regularised logistic regression by Newton's method. `labels` (True for good) must contain both classes."""
    center = features.mean(axis=0, dtype=float)
    scale = np.maximum(features.std(axis=0, dtype=float), MIN_SCALE)
    design = np.column_stack([(features - center) / scale, np.ones(len(labels))])

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, np.where(labels, -1, 1) * (design @ weights)).sum()
            + L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(MAX_ITERATIONS):
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (
            design.T * (probabilities * (1 - probabilities))
        ) @ design + L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (labels - probabilities) - L2_PENALTY * weights
        )
        while np.abs(step).max() > 1e-6 and loss(weights + step) > loss(weights):
            step /= 2
        if np.abs(step).max() <= 1e-6:
            break
        weights += step
    coefficients = weights[:-1] / scale
    scalar_params = (
        weights[-1] - coefficients @ center,
        labels.mean(),
        probabilities[labels].mean(),
        probabilities[~labels].mean(),
    )
    return ShapeClassifier(coefficients, *map(float, scalar_params))
