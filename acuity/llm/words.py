"""Word tokenization and 64-bit hashing for batches of texts. A word is a maximal run without ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from acuity.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    distinct,
    binary_to_ragged,
    mix64,
    concat_ranges,
    sums,
)


class WordSpans:
    """Byte offsets of words. Word i is `data[starts[i]:ends[i]]`. Text t spans words `bounds[t]` to `bounds[t + 1]`."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_bounds = binary_to_ragged(texts)
        is_space = (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))
        can_start = np.append(True, is_space)
        can_end = np.append(is_space, True)
        can_start[self.text_bounds] = can_end[self.text_bounds] = True
        self.starts = np.flatnonzero(can_start[:-1] & ~is_space)
        self.ends = np.flatnonzero(can_end[1:] & ~is_space) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Hash each word in 8-byte chunks, mixing each chunk with the number of bytes remaining."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(offsets: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = (ends - offsets).astype(np.uint64)
            return mix64(
                mix64(uint64_view[offsets] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining * GOLDEN_GAMMA
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        starts = self.starts[long_words]
        ends = self.ends[long_words]
        n_tail_chunks = (ends - starts - 1) // 8
        tail_hashes = hash_chunks(
            np.repeat(starts, n_tail_chunks) + 8 * concat_ranges(1, n_tail_chunks),
            np.repeat(ends, n_tail_chunks),
        )
        hashes[long_words] += sums(tail_hashes, sizes_to_offsets(n_tail_chunks))
        return hashes


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of `window_size` hashes."""
    combined = np.zeros(max(len(hashes) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + len(combined)]
    return mix64(combined)


def shingle_sets(words: WordSpans, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of `shingle_size` words.

    A shorter text produces one shingle, and a text with no words produces none.
    """
    offsets = sizes_to_offsets(np.maximum(words.counts, shingle_size))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    n_shingles = np.maximum(
        words.counts - shingle_size + 1, np.minimum(words.counts, 1)
    )
    return distinct(
        window_hashes(padded, shingle_size)[concat_ranges(offsets[:-1], n_shingles)],
        sizes_to_offsets(n_shingles),
    )
