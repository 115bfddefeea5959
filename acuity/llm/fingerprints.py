"""Document fingerprints that are robust to edits and shifts, based on locally consistent parsing (see `phrases`).

A fingerprint consists of `root`, the hash of the whole text, and `signatures`, a bottom-k MinHash sketch of its longer
phrases across all parse levels. Each occurrence of a phrase is hashed separately, so passages are weighted by length.
Texts that share a passage share the phrases inside it regardless of position, so the signatures estimate how much two
texts overlap. No shuffle is required.

Edge cases: null text is treated as empty, with 0 as its root and only signature. Invalid UTF-8 is replaced with U+FFFD.
Every row is parsed in full and independently of its id, so identical texts get identical results. There is no length
limit, other columns are passed through or ignored, and empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    size,
    sort_array,
    transform,
)

from acuity.llm.arrays import (
    GOLDEN_GAMMA,
    Batches,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    sliced_udf,
    slice_batches,
    ragged_to_lists,
)
from acuity.llm.phrases import parse
from acuity.settings import require_positive

# Small enough for the arrays of one parse level to fit in the CPU cache.
_PARSE_BATCH_BYTES = 1 << 16


@dataclass(frozen=True)
class Fingerprinter:
    """Compute and compare document fingerprints.

    Phrases shorter than `min_chars` code points match by chance, so they are excluded unless they are the root.
    The similarity estimate has a standard error of at most 1 / (2 sqrt(`n_signatures`)), and is exact if the two texts
    have at most `n_signatures` phrases combined.
    """

    n_signatures: int = 64
    min_chars: int = 8

    def __post_init__(self) -> None:
        require_positive(n_signatures=self.n_signatures, min_chars=self.min_chars)

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Return a struct of the text's `root` hash and its `signatures` in ascending order."""
        return sliced_udf(
            self._describe,
            "root long, signatures array<int>",
            text=_sanitize_utf8(text),
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' phrases from their fingerprints. Identical texts score 1."""
        sketches = left["signatures"], right["signatures"]
        union_sketch = F.slice(sort_array(array_union(*sketches)), 1, self.n_signatures)
        return size(array_intersect(union_sketch, array_intersect(*sketches))) / size(
            union_sketch
        )

    def _describe(self, batch: pa.RecordBatch) -> pa.Array:
        return pa.concat_arrays(
            [
                self._of(chunk["text"].to_pylist())
                for chunk in slice_batches([batch], size=_PARSE_BATCH_BYTES)
            ]
        )

    def _of(self, texts: list[str]) -> pa.Array:
        roots = np.zeros(len(texts), np.uint64)
        empty_indices = np.flatnonzero([not text for text in texts])
        keys = [_sort_keys(empty_indices, roots[empty_indices])]
        for level in parse(texts):
            is_root = level.is_root
            root_phrases = level.where(is_root)
            eligible_phrases = level.where(
                is_root | (level.end - level.start >= self.min_chars)
            )
            roots[root_phrases.text] = root_phrases.name
            keys.append(_sort_keys(eligible_phrases.text, eligible_phrases.name))
        keys = np.sort(np.concatenate(keys))
        positions = np.arange(len(keys), dtype=np.uint64)
        is_first = np.append(True, keys[1:] != keys[:-1])
        occurrence_idx = positions - np.maximum.accumulate(positions * is_first)
        keys = np.sort(
            _sort_keys(
                keys >> 32,
                mix64(keys.astype(np.uint32) + GOLDEN_GAMMA * occurrence_idx),
            )
        )
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
        offsets = np.searchsorted(keys >> 32, np.arange(len(texts) + 1))
        sizes = np.minimum(np.diff(offsets), self.n_signatures)
        signatures = ragged_to_lists(
            keys[concat_ranges(offsets[:-1], sizes)].astype(np.int32),
            sizes_to_offsets(sizes),
        )
        return pa.StructArray.from_arrays(
            [pa.array(roots.view(np.int64)), signatures], ["root", "signatures"]
        )


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as hexadecimal: 16 digits for the root, a colon, and 8 digits per signature."""
    signatures = transform(
        fingerprint["signatures"], lambda signature: lpad(F.hex(signature), 8, "0")
    )
    return lower(
        concat(
            lpad(F.hex(fingerprint["root"]), 16, "0"),
            lit(":"),
            array_join(signatures, ""),
        )
    )


def extract_phrase_hashes(docs: DataFrame, min_chars: int = 64) -> DataFrame:
    """Return `doc_id`, `level`, `name`, `start` and `end` (exclusive) for phrases of at least `min_chars` code points.

    `name` is the phrase hash. Equal hashes identify equal passages, so grouping by it shows where documents overlap.
    """

    def extract_phrases(batches: Batches) -> Batches:
        for batch in slice_batches(batches, size=_PARSE_BATCH_BYTES):
            for level_number, level in enumerate(parse(batch["text"].to_pylist()), 1):
                text_indices, hashes, *span = level.where(
                    level.end - level.start >= min_chars
                )
                columns = [
                    batch["doc_id"].take(text_indices),
                    np.full(len(text_indices), level_number, np.int32),
                    hashes.view(np.int64),
                    *span,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "level", "name", "start", "end"]
                )

    texts = docs.select(
        col("doc_id").cast("long"), _sanitize_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        extract_phrases, "doc_id long, level int, name long, start int, end int"
    )


def _sanitize_utf8(text: Column | str) -> Column:
    return make_valid_utf8(coalesce(text, lit("")))


def _sort_keys(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Build 64-bit keys that sort by text index, then by the top 31 bits of the hash."""
    return text_indices.astype(np.int64) << 32 | (hashes >> 33).astype(np.int64)
