"""Pack tokenised documents into as few training sequences as possible, using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, whose row count is bounded
by the sequence capacity. This gives one global plan for the corpus, with no space wasted at shard boundaries. Spark
then numbers the pieces within each length, split into ranges to avoid skew on the most common length, and that number
determines each piece's sequence and offset.

Edge cases: a null or empty text becomes a one-token document containing only the separator. Every row is packed, even
if its id is null or duplicated. Texts are never truncated. Pieces of equal length are assigned in an order that depends
only on their content. Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod, struct, when, xxhash64

from acuity.errors import DataError
from acuity.llm.arrays import (
    Batches,
    sizes_to_offsets,
    concat_ranges,
    slice_batches,
    ragged_to_binary,
)
from acuity.llm.documents import select_key_and_text
from acuity.llm.storage import TableStore
from acuity.llm.tokens import TextEncoder, read_vocabulary
from acuity.operators.frames import broadcast_if_small, get_parallelism
from acuity.operators.ordering import RANGES_PER_TASK, with_cumulative_weight

SEQUENCE_CAPACITY = 2048

SLOT_COLUMNS = (
    "slot_length",
    "first_number",
    "end_number",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    separator_id: int = 0,
) -> DataFrame:
    """Tokenise each text, append the separator, and split the result only if it exceeds `capacity`.

    Returns one row per piece: `doc_id`, the zero-based `piece` index, its `start` offset in the document, `length`, and
    `ids` as little-endian unsigned 32-bit values. Every piece after a document's first has exactly `capacity` tokens.
    """
    encode = TextEncoder(read_vocabulary(docs.sparkSession, tokenizer_path).decode())

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            ids, offsets = encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = concat_ranges(0, n_pieces)
            ends = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": ragged_to_binary(
                        np.insert(ids, offsets[1:], separator_id),
                        sizes_to_offsets(lengths),
                    ),
                }
            )

    texts = select_key_and_text(docs).select("doc_id", "text")
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Add or overwrite the `sequence_id` and `offset` columns. Every `length` must be between 1 and `capacity`."""
    store = TableStore.lasting(pieces.sparkSession, "packing")
    pieces = store.put("pieces", pieces.drop("sequence_id", "offset"))
    length_if_valid = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(length_if_valid).count().collect())
    if None in histogram:
        raise DataError(f"{histogram[None]} pieces have no length from 1 to {capacity}")
    slots = store.put(
        "slots",
        _build_slot_table(pieces.sparkSession, plan_sequences(histogram, capacity)),
    )

    join_condition = expr(
        "length = slot_length AND before >= first_number AND before < end_number"
    )
    return (
        _number_pieces_by_length(pieces, histogram)
        .join(broadcast_if_small(slots), join_condition)
        .selectExpr(
            "row.*",
            "first_sequence + (before - first_number) div per_sequence AS sequence_id",
            "first_offset + (before - first_number) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, `ids`, and the `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield (length pattern, sequence count) pairs that together cover the histogram exactly.

    Each sequence takes the longest remaining piece plus the combination that best fills the remaining space (Fleszar
    and Hindi 2002). That combination stays optimal until its pieces run out, so all its repeats are removed in one
    step, and the running time depends on the capacity rather than on the number of pieces.
    """
    remaining = Counter(histogram)
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = _solve_subset_sum(lengths, remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        repeats = min(remaining[length] // n for length, n in pattern.items())
        for length, n in pattern.items():
            remaining[length] -= n * repeats
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, repeats


def _number_pieces_by_length(
    pieces: DataFrame, histogram: Mapping[int, int]
) -> DataFrame:
    """Return each piece as a `row` struct, with its `length` and its zero-based index within that length (`before`).

    Each length is split into a number of ranges proportional to its piece count. Counting the ranges reads only the
    integer columns, not the token ids.
    """
    range_size = (
        sum(histogram.values())
        // (RANGES_PER_TASK * get_parallelism(pieces.sparkSession))
        + 1
    )
    n_ranges = [
        histogram.get(length, 0) // range_size + 1
        for length in range(max(histogram, default=0) + 1)
    ]
    row_hash = xxhash64(
        *(
            pieces[f"`{name}`"]
            for name, dtype in pieces.dtypes
            if dtype in ("int", "bigint")
        )
    )
    range_id = pmod(
        row_hash, expr(f"get(from_json('{n_ranges}', 'array<long>'), int(length))")
    )
    salted = pieces.select(
        "length",
        range_id.alias("range"),
        row_hash.alias("draw"),
        struct("*").alias("row"),
    )
    return with_cumulative_weight(
        salted, ["length"], ["range", "draw", "row"], col("range")
    )


def _solve_subset_sum(
    lengths: list[int], remaining: Mapping[int, int], target: int
) -> Counter[int]:
    """Return the combination of remaining lengths with the largest sum that does not exceed `target`.

    Uses a bitset in which bit s is set if some pieces sum to s. Long pieces are tried first and the search stops at an
    exact fit, which saves short pieces for later gaps.
    """
    reachable, mask, steps = 1, (2 << target) - 1, []
    for length in reversed(lengths[: bisect_right(lengths, target)]):
        for _ in range(min(remaining[length], target // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & mask
        if reachable >> target:
            break
    total = reachable.bit_length() - 1
    combination = Counter()
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            combination[length] += 1
            total -= length
    return combination


def _build_slot_table(
    spark: SparkSession, plan: Iterator[tuple[Counter[int], int]]
) -> DataFrame:
    """Build one row per pattern and length, with its range of piece numbers and the first piece's sequence and offset."""
    slots, n_assigned, sequence_id = [], Counter(), 0
    for pattern, repeats in plan:
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            slots.append(
                (
                    length,
                    n_assigned[length],
                    n_assigned[length] + n * repeats,
                    n,
                    sequence_id,
                    offset,
                )
            )
            n_assigned[length] += n * repeats
            offset += n * length
        sequence_id += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), names=SLOT_COLUMNS)).coalesce(
        1
    )
