"""Per-task training on one shard: mini-batch Adam (Kingma and Ba, 2015) on log loss."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from acuity.functions.terms import SparseRows
from acuity.models.classifier import Layer, softmax
from acuity.models.mini_batches import (
    iter_mini_batches,
    sparse_matmul,
    sparse_transpose_matmul,
)
from acuity.settings import NetworkSettings

MOMENTUM_DECAY = 0.9
VARIANCE_DECAY = 0.999
EPSILON = 1e-8

# Weights are updated in blocks of this size, so that they and their moment estimates stay in the CPU cache.
WEIGHTS_PER_BLOCK = 32 * 1024
CACHE_LINE_BYTES = 64


def unflatten_layers(weights: np.ndarray, sizes: Sequence[int]) -> tuple[Layer, ...]:
    """Split a flat weight vector into layers that are views of it."""
    layers, start = [], 0
    for n_inputs, n_outputs in pairwise(sizes):
        block = weights[start : start + (n_inputs + 1) * n_outputs].reshape(
            n_inputs + 1, n_outputs
        )
        layers.append(Layer(block[:-1], block[-1]))
        start += block.size
    return tuple(layers)


def init_weights(sizes: Sequence[int], seed: int) -> np.ndarray:
    """Return Glorot uniform weights, which preserve activation variance across layers (Glorot and Bengio, 2010).

    Biases start at zero. TF-IDF inputs are so small that a negative bias would leave its ReLU permanently inactive.
    """
    rng = np.random.default_rng(seed)
    weights = np.zeros(
        sum((n_inputs + 1) * n_outputs for n_inputs, n_outputs in pairwise(sizes)),
        np.float32,
    )
    for layer in unflatten_layers(weights, sizes):
        layer.weights[:] = rng.uniform(-1, 1, layer.weights.shape) * math.sqrt(
            6 / sum(layer.weights.shape)
        )
    return weights


class LocalTrainer:
    """Trains a task-local copy of the network's weights. Examples have sparse `features` and a `label`."""

    def __init__(
        self, weights: np.ndarray, sizes: Sequence[int], settings: NetworkSettings
    ) -> None:
        self.settings = settings
        self.sizes = sizes
        self.weights, self.momentum, self.variance = (
            _aligned_zeros(weights.shape, weights.dtype) for _ in range(3)
        )
        self.weights[:] = weights
        self.layers = unflatten_layers(self.weights, sizes)
        self.n_steps = 0

        n_terms, n_units = sizes[:2]
        self._term_slopes = _aligned_zeros((1 + n_terms, n_units), weights.dtype)
        self._block, self._penalty = _aligned_zeros(
            (2, math.ceil(WEIGHTS_PER_BLOCK / n_units), n_units), weights.dtype
        )

    def count_right(self, examples: pa.RecordBatch) -> int:
        """Count the examples that the current weights classify correctly."""
        return sum(
            int(
                (
                    self._forward(inputs, terms, sparse_inputs)[-1].argmax(axis=1)
                    == labels
                ).sum()
            )
            for inputs, terms, labels, sparse_inputs in iter_mini_batches(
                examples, self.settings.batch_size, self.weights.dtype
            )
        )

    def learn(self, examples: pa.RecordBatch) -> float:
        """Take one optimizer step per mini-batch, and return the accumulated log loss."""
        log_loss = 0.0
        for mini_batch in iter_mini_batches(
            examples, self.settings.batch_size, self.weights.dtype
        ):
            batch_loss, grad_blocks = self._gradient_in_blocks(*mini_batch)
            self._step(grad_blocks)
            log_loss += batch_loss
        return log_loss

    def gradient(
        self,
        inputs: np.ndarray,
        terms: np.ndarray,
        labels: np.ndarray,
        sparse_inputs: SparseRows | None = None,
    ) -> tuple[float, np.ndarray]:
        """Return a mini-batch's summed log loss, and the gradient of (loss + half the L2 penalty) / batch size."""
        log_loss, grad_blocks = self._gradient_in_blocks(
            inputs, terms, labels, sparse_inputs
        )
        return log_loss, np.concatenate([block.copy() for block in grad_blocks])

    def _gradient_in_blocks(
        self,
        inputs: np.ndarray,
        terms: np.ndarray,
        labels: np.ndarray,
        sparse_inputs: SparseRows | None,
    ) -> tuple[float, Iterator[np.ndarray]]:
        """Return the loss and an iterator over consecutive gradient blocks. Each block overwrites the previous one."""
        *activations, outputs = self._forward(inputs, terms, sparse_inputs)
        delta, label_idx = softmax(outputs), (np.arange(len(labels)), labels)
        log_loss = -float(
            np.log(np.maximum(delta[label_idx], np.finfo(delta.dtype).tiny)).sum()
        )
        delta[label_idx] -= 1
        delta /= len(labels)

        weight_decay = self.settings.l2_penalty / len(labels)
        remaining_grads = []
        for layer, activation in zip(
            self.layers[:0:-1], activations[:0:-1], strict=True
        ):
            remaining_grads[:0] = (
                activation.T @ delta + layer.weights * weight_decay
            ).ravel(), delta.sum(axis=0)
            delta = (delta @ layer.weights.T) * (activation > 0)

        # Only terms in the mini-batch get a gradient row. All others map to row 0, which stays zero.
        first_weights = self.layers[0].weights
        term_grads = self._term_slopes
        np.matmul(inputs.T, delta, out=term_grads[1 : 1 + len(terms)])
        if sparse_inputs is not None:
            terms = np.concatenate(
                [
                    terms,
                    sparse_transpose_matmul(
                        sparse_inputs, delta, out=term_grads[1 + len(terms) :]
                    ),
                ]
            )
        term_to_row = np.zeros(len(first_weights), np.intp)
        term_to_row[terms] = np.arange(1, 1 + len(terms))

        def iter_blocks() -> Iterator[np.ndarray]:
            for start in range(0, len(first_weights), len(self._block)):
                n = min(len(self._block), len(first_weights) - start)
                block = term_grads.take(
                    term_to_row[start : start + n],
                    axis=0,
                    out=self._block[:n],
                    mode="clip",
                )
                block += np.multiply(
                    first_weights[start : start + n],
                    weight_decay,
                    out=self._penalty[:n],
                )
                yield block.ravel()
            yield np.concatenate([delta.sum(axis=0), *remaining_grads])

        return log_loss, iter_blocks()

    def _forward(
        self, inputs: np.ndarray, terms: np.ndarray, sparse_inputs: SparseRows | None
    ) -> list[np.ndarray]:
        """Run the forward pass, and return each layer's input followed by the logits."""
        first_layer, *remaining_layers = self.layers
        activations = [inputs]
        outputs = inputs @ first_layer.weights[terms] + first_layer.bias
        if sparse_inputs is not None:
            outputs += sparse_matmul(sparse_inputs, first_layer.weights)
        for layer in remaining_layers:
            activations.append(np.maximum(outputs, 0))
            outputs = activations[-1] @ layer.weights + layer.bias
        return [*activations, outputs]

    def _step(self, grad_blocks: Iterator[np.ndarray]) -> None:
        """Apply one Adam update, in place because it touches every weight. Moments are stored as decayed sums."""
        self.n_steps += 1
        momentum_correction = (1 - MOMENTUM_DECAY**self.n_steps) / (1 - MOMENTUM_DECAY)
        rms_correction = math.sqrt(
            (1 - VARIANCE_DECAY**self.n_steps) / (1 - VARIANCE_DECAY)
        )
        block = slice(0, 0)
        for grad in grad_blocks:
            block = slice(block.stop, block.stop + len(grad))
            weights = self.weights[block]
            momentum = self.momentum[block]
            variance = self.variance[block]
            momentum *= MOMENTUM_DECAY
            momentum += grad
            variance *= VARIANCE_DECAY
            variance += np.square(grad, out=grad)

            step = np.sqrt(variance, out=grad)
            step += EPSILON * rms_correction
            np.divide(momentum, step, out=step)
            step *= self.settings.learning_rate * rms_correction / momentum_correction
            weights -= step


def _aligned_zeros(shape: Sequence[int], dtype: np.dtype) -> np.ndarray:
    """Allocate a cache-line-aligned array of zeros, so that no SIMD access straddles two cache lines."""
    n_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.zeros(n_bytes + CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % CACHE_LINE_BYTES :][:n_bytes]
        .view(dtype)
        .reshape(shape)
    )
