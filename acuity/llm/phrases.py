"""Locally consistent parsing (Mehlhorn, Sundar and Uhrig 1997) of a batch of texts.

Level 0 is a text's code points. To build the next level, runs of the same symbol are collapsed so that adjacent symbols
differ. Deterministic coin tossing (Cole and Vishkin 1986) then reduces the symbols to six colours, and a phrase starts
at every local maximum. Each phrase is identified by a hash of its symbols, and these hashes become the symbols of the
next level, until only one remains.

A phrase boundary depends only on the five symbols before it and the one after. A passage is therefore split and hashed
the same way wherever it occurs, except for a few phrases at either end of each level.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from acuity.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges

# Each round maps a value below 2^b to one below 2b: from 64 bits to below 128, 14, 8 and 6.
COIN_TOSS_ROUNDS = 4

# With six colours, local maxima are at most ten positions apart, which bounds the number of symbols in a phrase.
MAX_PHRASE_SYMBOLS = 11

_POSITION_MULTIPLIERS = mix64(
    GOLDEN_GAMMA * np.arange(1, MAX_PHRASE_SYMBOLS + 1, dtype=np.uint64)
) | np.uint64(1)


class PhraseLevel(NamedTuple):
    """The phrases of one level in reading order, each with its `text` index, hash (`name`) and span in code points."""

    text: np.ndarray
    name: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @property
    def is_root(self) -> np.ndarray:
        """Boolean mask of the phrases that span a whole text."""
        is_text_start = self.start == 0
        return is_text_start & _roll_left(is_text_start)

    def where(self, mask: np.ndarray) -> PhraseLevel:
        indices = np.flatnonzero(mask)
        return PhraseLevel(*(column.take(indices) for column in self))

    def joined(self, starts: np.ndarray, hashes: np.ndarray) -> PhraseLevel:
        """Merge consecutive phrases into longer ones, each running from one index in `starts` up to the next."""
        return PhraseLevel(
            self.text.take(starts),
            hashes,
            self.start.take(starts),
            self.end.take(_roll_left(starts) - 1),
        )


def parse(texts: list[str]) -> Iterator[PhraseLevel]:
    """Yield the levels from 1 upwards. Each text appears in every level up to its root; empty texts appear in none."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    starts = concat_ranges(0, sizes).astype(np.int32)
    level = PhraseLevel(
        np.repeat(np.arange(len(texts), dtype=np.int32), sizes),
        code_points + np.uint64(1),
        starts,
        starts + 1,
    )
    while len(level.name):
        level = _build_next_level(level)
        yield level
        if (is_root := level.is_root).any():
            level = level.where(~is_root)


def color_symbols(symbols: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Assign colours from 0 to 5 so that distinct adjacent symbols get different colours.

    `is_text_start` marks the first symbol of each text. Each round replaces a symbol with an encoding of the lowest bit
    position at which it differs from its predecessor, and its own bit at that position.
    """
    for _ in range(COIN_TOSS_ROUNDS):
        diff_bits = symbols ^ _roll_right(symbols)
        diff_bits[is_text_start] = 1
        lowest_bit = diff_bits & -diff_bits
        symbols = 2 * np.bitwise_count(lowest_bit - 1) + (symbols & lowest_bit != 0)
    return symbols


def _collapse_runs(
    symbols: np.ndarray, is_text_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each run of equal symbols. A run of length one keeps its original symbol."""
    is_run_start = (symbols != _roll_right(symbols)) | is_text_start
    run_starts = np.flatnonzero(is_run_start)
    repeat_indices = np.flatnonzero(~is_run_start)
    repeated_runs, n_repeats = np.unique(
        repeat_indices - np.arange(1, len(repeat_indices) + 1), return_counts=True
    )
    symbols = symbols.take(run_starts)
    symbols[repeated_runs] = mix64(
        mix64(symbols[repeated_runs]) + GOLDEN_GAMMA * (n_repeats + 1).astype(np.uint64)
    )
    return run_starts, symbols


def _build_next_level(level: PhraseLevel) -> PhraseLevel:
    is_text_start = level.start == 0
    run_starts, symbols = _collapse_runs(level.name, is_text_start)
    is_text_start = is_text_start.take(run_starts)
    colors = color_symbols(symbols, is_text_start)
    # A text's last symbol never starts a phrase, so every level is shorter than the previous one.
    is_phrase_start = is_text_start | (colors > _roll_right(colors)) & (
        colors > _roll_left(colors)
    ) & ~_roll_left(is_text_start)
    phrase_starts = np.flatnonzero(is_phrase_start)
    positions = np.arange(len(symbols))
    positions -= np.maximum.accumulate(positions * is_phrase_start)
    symbols *= _POSITION_MULTIPLIERS.take(positions, mode="wrap")
    phrase_sums = np.cumsum(symbols).take(_roll_left(phrase_starts) - 1)
    phrase_sums[1:] -= phrase_sums[:-1]
    return level.joined(run_starts.take(phrase_starts), mix64(phrase_sums))


def _roll_right(values: np.ndarray) -> np.ndarray:
    """Shift the values right by one position, wrapping the last value around to the front."""
    return np.concatenate((values[-1:], values[:-1]))


def _roll_left(values: np.ndarray) -> np.ndarray:
    return np.concatenate((values[1:], values[:1]))
