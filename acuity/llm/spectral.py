"""Symmetric eigendecomposition by spectral divide and conquer (QDWH-eig, Nakatsukasa and Higham 2013).

The orthogonal polar factor of `A - shift I` acts as +1 on eigenvectors above the shift and -1 on those below, so it
yields the projector onto the upper invariant subspace. This splits A into two smaller matrices, which are split
recursively. Only matrix products and QR factorisations are used.
"""

from __future__ import annotations

import math

import numpy as np

EPSILON = float(np.finfo(float).eps)

# A shift fails only if it lies on an eigenvalue or outside the spectrum, so retries are rarely needed.
MAX_SHIFTS = 50


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` largest eigenvalues in descending order and their unit eigenvectors as columns.

    The upper subspace is always split first, so subspaces containing none of the top `k` eigenvalues are never split.
    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    scale = np.abs(matrix).max(initial=0) or 1.0
    matrix = matrix / scale
    rng = np.random.default_rng(0)
    tolerance = 10 * math.sqrt(len(matrix)) * EPSILON * np.linalg.norm(matrix)
    values = []
    vectors = []
    subspaces = [(matrix, np.eye(len(matrix)))]
    while subspaces and len(values) < k:
        block, basis = subspaces.pop()
        if np.linalg.norm(block - np.diag(np.diag(block))) <= tolerance:
            values.extend(np.diag(block))
            vectors.extend(basis.T)
        else:
            subspaces += [
                (_symmetrize(sub_basis.T @ block @ sub_basis), basis @ sub_basis)
                for sub_basis in _split_spectrum(block, tolerance, rng)
            ]
    order = np.argsort(np.negative(values), kind="stable")[:k]
    signed_vectors = [
        vectors[i] * np.sign(vectors[i][np.abs(vectors[i]).argmax()]) for i in order
    ]
    return (
        scale * np.array(values)[order],
        np.array(signed_vectors).reshape(len(order), len(matrix)).T,
    )


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a square matrix by QR-based dynamically weighted Halley (QDWH) iteration.

    `lower_bound` is a lower bound on the singular values. Each iteration uses the weights that maximise it, and six
    iterations raise it from machine epsilon to 1.
    """
    factor = matrix / np.linalg.norm(matrix)
    identity = np.eye(len(matrix))
    lower_bound = EPSILON
    while 1 - lower_bound > 4 * EPSILON:
        gamma = math.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
        root = math.sqrt(1 + gamma)
        a = (
            root
            + math.sqrt(
                8 - 4 * gamma + 8 * (2 - lower_bound**2) / (lower_bound**2 * root)
            )
            / 2
        )
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q1, q2 = np.vsplit(
            np.linalg.qr(np.vstack([math.sqrt(c) * factor, identity])).Q, 2
        )
        factor = b / c * factor + (a - b / c) / math.sqrt(c) * q1 @ q2.T
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return factor


def _split_spectrum(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces below and above a shift. Both are non-empty."""
    size = len(block)
    centred = block - np.trace(block) / size * np.eye(size)
    # The diagonal's median tends to bisect the spectrum. Fallback shifts are close enough to the mean to lie inside it.
    for shift in (
        np.median(np.diag(centred)),
        *rng.uniform(-1, 1, MAX_SHIFTS) * np.linalg.norm(centred) / size,
    ):
        projector = (
            _symmetrize(polar_factor(centred - shift * np.eye(size))) + np.eye(size)
        ) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size:
            initial_basis = np.linalg.qr(
                projector @ rng.standard_normal((size, rank))
            ).Q
            upper_basis, lower_basis = np.hsplit(
                np.linalg.qr(projector @ initial_basis, "complete").Q, [rank]
            )
            if np.linalg.norm(lower_basis.T @ centred @ upper_basis) <= tolerance:
                return lower_basis, upper_basis
    raise ArithmeticError("no shift splits the spectrum")


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2
