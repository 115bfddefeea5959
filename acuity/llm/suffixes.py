"""Per-batch steps of passage deduplication: sampling suffixes, sorting them, and removing matched spans.

A window is a sequence of `min_words` words. Its anchor (minimiser) is the subsequence of `anchor_words` consecutive
words with the smallest hash, with ties going to the leftmost. Identical windows therefore have the same anchor at the
same offset wherever they occur, and adjacent windows usually share an anchor. An anchor covers the windows that start
between `least_left` and `most_left` words before it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from acuity.llm.arrays import (
    GOLDEN_GAMMA,
    Batches,
    sizes_to_offsets,
    binary_to_ragged,
    lists_to_ragged,
    mix64,
    to_numpy_columns,
    parent_indices,
    concat_ranges,
    sums,
    ragged_to_binary,
    ragged_to_lists,
)
from acuity.llm.documents import DOC_KEY_COLUMNS
from acuity.llm.words import WordSpans, window_hashes

SUFFIXES_PER_STEP = 16_384

_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class SparseSuffixIndex:
    min_words: int

    @property
    def anchor_words(self) -> int:
        """Anchor length in words: long enough to make chance matches rare, short enough to retain few suffixes."""
        return math.ceil(0.4 * self.min_words)

    @property
    def reach(self) -> int:
        """Total number of words, left plus right, needed to extend an anchor to a full window."""
        return self.min_words - self.anchor_words

    def anchors(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return each text's minimiser positions, skipping those whose windows all occur earlier in the same text."""
        words = WordSpans(batch["text"])
        hashes = words.hashes()
        window_starts, window_ids = self._windows(words, hashes)
        keys = window_hashes(hashes, self.anchor_words)
        rolling_min = keys & ~_POSITION_MASK | np.arange(len(keys), dtype=np.uint64)
        width = 1
        while step := min(width, self.reach + 1 - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        minimisers = (rolling_min[window_starts] & _POSITION_MASK).view(np.int64)

        run_offsets = np.append(
            np.flatnonzero(np.diff(minimisers, prepend=-1)), len(minimisers)
        )
        has_new_window = (
            sums(np.diff(np.maximum.accumulate(window_ids), prepend=-1), run_offsets)
            > 0
        )
        first_windows = run_offsets[:-1][has_new_window]
        last_windows = run_offsets[1:][has_new_window] - 1
        anchor_starts = minimisers[first_windows]
        row_indices = np.searchsorted(words.bounds, anchor_starts, "right") - 1
        return pa.record_batch(
            {name: batch[name].take(row_indices) for name in DOC_KEY_COLUMNS}
            | {
                "key": keys[anchor_starts].view(np.int64),
                "position": (anchor_starts - words.bounds[row_indices]).astype(
                    np.int32
                ),
                "least_left": (anchor_starts - window_starts[last_windows]).astype(
                    np.int32
                ),
                "most_left": (anchor_starts - window_starts[first_windows]).astype(
                    np.int32
                ),
            }
        )

    def with_context(self, batch: pa.RecordBatch) -> Batches:
        """Explode `anchors` to one row each, adding the hashes of the words `before` and `after`, nearest first."""
        words = WordSpans(batch["text"])
        hashes = words.hashes()
        all_anchors, all_row_indices = _explode_structs(batch["anchors"])
        for start in range(0, len(all_anchors), SUFFIXES_PER_STEP):
            anchors, row_indices = (
                all_anchors.slice(start, SUFFIXES_PER_STEP),
                all_row_indices[start : start + SUFFIXES_PER_STEP],
            )
            positions, least_left, n_before = to_numpy_columns(
                anchors, "position", "least_left", "most_left"
            )
            anchor_starts = words.bounds[row_indices] + positions
            n_after = self.reach - least_left
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in DOC_KEY_COLUMNS}
                | {name: anchors[name] for name in anchors.column_names}
                | {
                    "before": ragged_to_binary(
                        hashes[-concat_ranges(1 - anchor_starts, n_before)],
                        sizes_to_offsets(n_before),
                    ),
                    "after": ragged_to_binary(
                        hashes[
                            concat_ranges(anchor_starts + self.anchor_words, n_after)
                        ],
                        sizes_to_offsets(n_after),
                    ),
                }
            )

    def matches(
        self, suffixes: pa.RecordBatch, shard_offsets: np.ndarray
    ) -> pa.RecordBatch:
        """Find runs of windows that also occur in another document in the shard (`repeated`) or an earlier one (`later`).

        Input rows must be sorted by document within each shard. If an anchor spans several shards, a window with no
        earlier occurrence in this shard may have one in another, so it is returned as its own row with a `fingerprint`.
        """
        columns = "doc_id", "key", "position", "least_left", "most_left", "n_shards"
        doc_ids, keys, positions, least_left, most_left, n_shards = to_numpy_columns(
            suffixes, *columns
        )
        before = self._matrix(suffixes["before"])
        after = self._matrix(suffixes["after"])
        shard_ids = parent_indices(shard_offsets)
        suffix_indices = np.repeat(np.arange(len(suffixes)), most_left - least_left + 1)
        left = -concat_ranges(-most_left, most_left - least_left + 1)
        right = self.reach - left

        context_keys = (
            _rank_prefixes(shard_ids, before)[suffix_indices, left] * len(suffixes)
            + _rank_prefixes(shard_ids, after)[suffix_indices, right]
        )
        _, first_indices, passage_ids = np.unique(
            context_keys * (self.reach + 1) + left,
            return_index=True,
            return_inverse=True,
        )
        is_later = (
            doc_ids[suffix_indices]
            != doc_ids[suffix_indices[first_indices]][passage_ids]
        )
        is_repeated = np.bincount(passage_ids, is_later)[passage_ids] > 0
        is_unresolved = (n_shards[suffix_indices] > 1) & ~is_later

        run_starts = np.flatnonzero(
            (np.diff(4 * suffix_indices + is_repeated + is_later, prepend=-1) != 0)
            | is_unresolved
        )
        run_lengths = np.diff(run_starts, append=len(suffix_indices))
        keep_mask = (is_repeated | is_unresolved)[run_starts]
        run_starts = run_starts[keep_mask]
        run_lengths = run_lengths[keep_mask]
        suffix_indices, left, right = (
            suffix_indices[run_starts],
            left[run_starts],
            right[run_starts],
        )
        fingerprints = (
            _prefix_hashes(before)[suffix_indices, left] * GOLDEN_GAMMA
            + _prefix_hashes(after)[suffix_indices, right]
        )
        return pa.record_batch(
            {name: suffixes[name].take(suffix_indices) for name in DOC_KEY_COLUMNS}
            | {
                "first_window": positions[suffix_indices] - left,
                "n_windows": run_lengths,
                "repeated": is_repeated[run_starts],
                "later": is_later[run_starts],
                "fingerprint": pa.array(
                    fingerprints.view(np.int64) ^ keys[suffix_indices],
                    mask=~is_unresolved[run_starts],
                ),
            }
        )

    def cut(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Count the words covered by each text's `matches` and remove the passages that occur in an earlier document."""
        words = WordSpans(batch["text"])
        window_starts, window_ids = self._windows(words, words.hashes())
        matches, row_indices = _explode_structs(batch["matches"])
        first_windows, n_windows, is_later = to_numpy_columns(
            matches, "first_window", "n_windows", "later"
        )
        first_windows = np.searchsorted(
            window_starts, words.bounds[row_indices] + first_windows
        )

        def build_coverage_mask(selection: np.ndarray | slice) -> np.ndarray:
            starts = window_starts[
                np.isin(
                    window_ids,
                    window_ids[
                        concat_ranges(first_windows[selection], n_windows[selection])
                    ],
                )
            ]
            deltas = np.zeros(len(words.starts) + 1, np.int32)
            deltas[starts] += 1
            deltas[starts + self.min_words] -= 1
            return np.cumsum(deltas[:-1]) > 0

        remove_mask = build_coverage_mask(is_later)
        spans, remaining_text = _remove_words(words, remove_mask)
        counts = {
            "n_repeated_words": sums(build_coverage_mask(slice(None)), words.bounds),
            "n_removed_words": sums(remove_mask, words.bounds),
        }
        return pa.record_batch(
            counts | {"removed_spans": spans, "text": remaining_text}
        )

    def _windows(
        self, words: WordSpans, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's first word index and an id shared by identical windows in a text, in first-seen order."""
        n_windows = np.maximum(words.counts - self.min_words + 1, 0)
        window_starts = concat_ranges(words.bounds[:-1], n_windows)
        per_text_hashes = window_hashes(hashes, self.min_words)[
            window_starts
        ] + parent_indices(sizes_to_offsets(n_windows)).view(np.uint64)
        return (
            window_starts,
            pa.array(per_text_hashes).dictionary_encode().indices.to_numpy(),
        )

    def _matrix(self, contexts: pa.Array) -> np.ndarray:
        data, offsets = binary_to_ragged(contexts)
        matrix = np.zeros((len(contexts), self.reach), np.uint64)
        matrix[8 * np.arange(self.reach) < np.diff(offsets)[:, None]] = data.view(
            np.uint64
        )
        return matrix


def _explode_structs(lists: pa.ListArray) -> tuple[pa.RecordBatch, np.ndarray]:
    """Explode a list-of-structs column into rows and return them with each row's parent index."""
    items, offsets = lists_to_ragged(lists)
    return pa.RecordBatch.from_struct_array(items), parent_indices(offsets)


def _rank_prefixes(shard_ids: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Rank context prefixes by sorting each shard. Rows in a shard share a rank in column d if their first d words match."""
    rows = np.column_stack([shard_ids.view(np.uint64), contexts])
    order = np.argsort(rows.view(f"S{rows[0].nbytes}").ravel())
    prefix_differs = np.logical_or.accumulate(
        rows[order[1:]] != rows[order[:-1]], axis=1
    )
    ranks = np.zeros(rows.shape, np.int64)
    ranks[order[1:]] = np.cumsum(prefix_differs, axis=0)
    return ranks


def _prefix_hashes(contexts: np.ndarray) -> np.ndarray:
    """Return a matrix whose column d is the hash of each context's first d words."""
    terms = mix64(
        contexts + GOLDEN_GAMMA * np.arange(contexts.shape[1], dtype=np.uint64)
    )
    return np.cumsum(np.pad(terms, ((0, 0), (1, 0))), axis=1)


def _remove_words(
    words: WordSpans, remove_mask: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return each text's runs of removed words as code point spans, and the text with those spans removed."""
    can_start = np.append(True, ~remove_mask)
    can_end = np.append(~remove_mask, True)
    can_start[words.bounds] = can_end[words.bounds] = True
    first_words = np.flatnonzero(remove_mask & can_start[:-1])
    starts = words.starts[first_words]
    ends = words.ends[remove_mask & can_end[1:]]
    span_offsets = np.searchsorted(first_words, words.bounds)

    char_offsets = sizes_to_offsets(words.data & 0xC0 != 0x80)
    text_starts = char_offsets[words.text_bounds[parent_indices(span_offsets)]]
    spans = pa.StructArray.from_arrays(
        [char_offsets[starts] - text_starts, char_offsets[ends] - text_starts],
        ["start", "end"],
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    remaining_text = ragged_to_binary(
        words.data[keep_mask], sizes_to_offsets(sums(keep_mask, words.text_bounds))
    )
    return ragged_to_lists(spans, span_offsets), remaining_text.cast(pa.string())
