"""Tests that the network uses sparse multiplication for rare terms and matches the dense computation."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from acuity.functions.terms import SparseRows
from acuity.functions.vectors import to_vectors
from acuity.models import descent
from acuity.models.descent import LocalTrainer, init_weights
from acuity.settings import NetworkSettings


def make_example_batch(inputs, labels):
    row_indices, col_indices = np.nonzero(inputs)
    sparse_rows = SparseRows(
        len(inputs), row_indices, col_indices, inputs[row_indices, col_indices]
    )
    return pa.record_batch(
        {"features": to_vectors(sparse_rows, inputs.shape[1]), "label": labels}
    )


@pytest.mark.parametrize("densest", [0, 0.05, 1, 1000])
def test_updates_match_dense_adam_at_any_sparsity(densest, monkeypatch):
    monkeypatch.setattr(descent, "WEIGHTS_PER_BLOCK", 64)
    rng = np.random.default_rng(0)
    sizes = (50, 5, 4, 3)
    settings = NetworkSettings(batch_size=45, l2_penalty=0.1)
    inputs = rng.random((100, 50)) * (
        rng.random((100, 50)) < densest / np.arange(1, 51)
    )
    labels = rng.integers(3, size=100)
    weights = rng.normal(size=init_weights(sizes, 0).shape)
    trainer = LocalTrainer(weights, sizes, settings)
    actual_loss = trainer.learn(make_example_batch(inputs, labels))

    moment1 = moment2 = loss = 0
    for step, indices in enumerate(np.split(np.arange(100), [45, 90]), 1):
        batch_loss, grad = LocalTrainer(weights, sizes, settings).gradient(
            inputs[indices], np.arange(50), labels[indices]
        )
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.999 * moment2 + 0.001 * grad**2
        loss = loss + batch_loss
        denominator = np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8
        weights = (
            weights - settings.learning_rate * moment1 / (1 - 0.9**step) / denominator
        )
    assert actual_loss == pytest.approx(loss) and trainer.weights == pytest.approx(
        weights, abs=1e-10
    )


def test_rare_terms_are_not_densified():
    sizes = (4000, 4, 3)
    inputs = np.tile(np.eye(200), 20)
    trainer = LocalTrainer(init_weights(sizes, 0), sizes, NetworkSettings())
    examples = make_example_batch(inputs, np.arange(200) % 3)
    trainer.learn(examples)
    tracemalloc.start()
    try:
        trainer.learn(examples)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < inputs.astype(np.float32).nbytes / 3
