"""SetSketch (Ertl 2021): a sketch that is locality-sensitive like MinHash and compact like HyperLogLog.

Each element generates an increasing sequence of points with exponentially distributed spacings, and each point is
assigned to a register. A register stores only the truncated logarithm of its smallest point. The sketch of a union is
therefore the register-wise maximum, and the register collision probability of two sets is almost exactly their
Jaccard similarity.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

from acuity.llm.arrays import GOLDEN_GAMMA, mix64, parent_indices

# The paper's parameters for 16-bit registers: the logarithm base and the rate of points per register.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.uint16

MAX_REGISTERS = 288


def choose_lsh_bands(similarity: float, max_miss_rate: float) -> tuple[int, int]:
    """Return the most selective (band count, band width) with a false negative rate <= `max_miss_rate` at `similarity`."""
    candidates = [
        (
            math.ceil(
                math.log(max_miss_rate)
                / math.log1p(-min(similarity**width, 1 - max_miss_rate))
            ),
            width,
        )
        for width in range(1, 17)
    ]
    return [
        candidates[0],
        *(
            candidate
            for candidate in candidates
            if math.prod(candidate) <= MAX_REGISTERS
        ),
    ][-1]


def sketch(elements: np.ndarray, offsets: np.ndarray, n_registers: int) -> np.ndarray:
    """Compute one row of registers per set in a ragged array of hashes. An empty set has all registers set to 0.

    An element stops generating points once they exceed every register minimum of its set, so most elements of a large
    set need only one draw.
    """
    minima = np.full((len(offsets) - 1, n_registers), np.inf)
    set_ids = parent_indices(offsets)
    last_points = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        draws = np.arange(n_drawn + 1, n_drawn + n_drawn // 2 + 2, dtype=np.uint64)
        bits = mix64(elements + GOLDEN_GAMMA * draws[:, None])
        points = -np.log(((bits >> 24).view(np.int64) + 0.5) / 2**40)
        points[0] += last_points
        for previous, current in zip(points, points[1:]):
            current += previous
        register_indices = (
            (bits & 0xFFFFFF).view(np.int64) * n_registers >> 24
        ) + set_ids * n_registers
        np.minimum.at(minima.ravel(), register_indices.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1, active]
        n_drawn = n_drawn + len(draws)
    levels = np.floor(1 - np.log(minima / (RATE * n_registers)) / math.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def hash_bands(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each band of `width` consecutive registers."""
    keys = np.zeros((len(registers), registers.shape[1] // width), np.uint64)
    for offset in range(width):
        keys = keys * GOLDEN_GAMMA + registers[:, offset::width]
    return mix64(keys)


class JointLikelihood:
    """Likelihood model for the Jaccard similarity of sketch pairs, given the exact cardinalities of their sets.

    A register is larger in one sketch when the smallest point came from an element unique to that sketch's set. The
    counts of larger, smaller and equal registers are therefore multinomial, which is more informative than the count
    of equal registers alone.
    """

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        first_sizes: np.ndarray,
        second_sizes: np.ndarray,
    ):
        self.larger = np.count_nonzero(first > second, axis=1)
        self.smaller = np.count_nonzero(first < second, axis=1)
        self.equal = first.shape[1] - self.larger - self.smaller
        self.u = first_sizes / (first_sizes + second_sizes)
        self.v = 1 - self.u

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity, using the closed form that holds when `BASE` is close to 1."""
        u, v = self.u, self.v
        u_term = u * u * (self.equal + self.smaller)
        v_term = v * v * (self.equal + self.larger)
        root = np.sqrt(
            (u_term - v_term) ** 2 + 4 * self.larger * self.smaller * (u * v) ** 2
        )
        return (u_term + v_term - root) / (
            2 * (self.larger + self.smaller + self.equal) * u * v
        )

    def allows(self, similarity: float, max_miss_rate: float) -> np.ndarray:
        """Return False only where a one-sided likelihood-ratio test rejects a similarity of at least `similarity`."""
        estimate = self.estimate()
        deviance = 2 * (
            self._log_likelihood(estimate) - self._log_likelihood(similarity)
        )
        return (estimate >= similarity) | (
            deviance <= NormalDist().inv_cdf(max_miss_rate) ** 2
        )

    def _log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        p_larger, p_smaller = (
            -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / math.log(BASE)
            for exclusive_fraction in (
                self.u - self.v * similarity,
                self.v - self.u * similarity,
            )
        )
        outcomes = (
            (self.larger, p_larger),
            (self.smaller, p_smaller),
            (self.equal, 1 - p_larger - p_smaller),
        )
        return sum(
            n * np.log(np.maximum(probability, 1e-12)) for n, probability in outcomes
        )
