"""Reference linear text classifier in pure Python and dense NumPy, used to validate the distributed fits."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np

from acuity.levels import LEVELS


def reference_predictions(train, texts, stop_words, max_features=5000):
    """Fit on (text, level) pairs and return the in-vocabulary term count and level probabilities for each of `texts`."""

    def count_terms(text):
        words = [
            word
            for word in re.findall(r"\w\w+", text.lower())
            if word not in stop_words
        ]
        return Counter([*words, *map(" ".join, pairwise(words))])

    def compute_tfidf(term_counts):
        matrix = np.zeros((len(term_counts), len(vocabulary)))
        for row, counts in enumerate(term_counts):
            for term in counts.keys() & vocabulary.keys():
                idf = math.log((1 + len(train)) / (1 + doc_freq[term])) + 1
                matrix[row, vocabulary[term]] = (1 + math.log(counts[term])) * idf
        return matrix / np.maximum(
            np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300
        )

    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)

    train_counts = [count_terms(text) for text, _ in train]
    doc_freq = Counter(term for counts in train_counts for term in counts)
    corpus_freq = Counter(term for counts in train_counts for term in counts.elements())
    ranked_terms = sorted(
        (-corpus_freq[term], term)
        for term in corpus_freq
        if 2 <= doc_freq[term] <= 0.95 * len(train)
    )
    vocabulary = {
        term: index for index, (_, term) in enumerate(ranked_terms[:max_features])
    }

    # The coefficients are a linear combination of the training rows, so fit the dual coefficients by gradient descent.
    x_train = compute_tfidf(train_counts)
    x_test = compute_tfidf([*map(count_terms, texts)])
    y_train = np.eye(3)[[LEVELS.index(level) for _, level in train]]
    gram = x_train @ x_train.T
    sample_weights = y_train @ (len(train) / (3 * y_train.sum(axis=0)))[:, None]
    dual_coef = 0 * y_train
    intercepts = np.zeros(3)
    for _ in range(3000):
        error = sample_weights * (softmax(gram @ dual_coef + intercepts) - y_train)
        dual_coef = dual_coef - (error + dual_coef) / len(train)
        intercepts = intercepts - error.mean(axis=0)
    return (x_test > 0).sum(axis=1).tolist(), softmax(
        x_test @ x_train.T @ dual_coef + intercepts
    )
