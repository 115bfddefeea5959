"""NumPy views of Arrow batches, for vectorized text processing instead of per-word loops.

A ragged array is a flat array of values plus `offsets`: row i is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are tens of times larger than the input text, so batches are processed in slices of this size.
SLICE_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + size - 1`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array of booleans or integers. Unsigned values wrap around on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values within each row of a ragged array."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], sizes_to_offsets(sums(is_first[:-1], offsets))


def binary_to_ragged(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to a ragged array of bytes. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def ragged_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to a binary column holding the raw bytes of each row."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lists_to_ragged(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Convert a list column to a ragged array. Nulls become empty rows."""
    return column.flatten(), sizes_to_offsets(
        pc.list_value_length(column).fill_null(0).to_numpy()
    )


def ragged_to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return ragged_to_binary(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def matrix_from_binary(column: pa.Array, dtype: type) -> np.ndarray:
    return binary_to_ragged(column)[0].view(dtype).reshape(len(column), -1)


def to_numpy_columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to about one slice. The setting persists for the session.

    Spark's default batches hold up to 64 MB of text, and a task keeps several copies outside the executor's heap.
    """
    spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)


@contextmanager
def batch_size_restored(spark: SparkSession) -> Iterator[None]:
    """Restore the session's original Arrow batch size on exit."""
    original_size = spark.conf.get(BATCH_BYTES_SETTING)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_SETTING, original_size)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices of about `size` bytes, or list elements, of `column`. Rows are never split."""
    for batch in filter(len, batches):
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        row_offsets = sizes_to_offsets(
            length_fn(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(row_offsets // size)) + 1, len(batch)]
        ):
            yield batch.slice(start, end - start)


def sliced_udf(
    func: Callable[[pa.RecordBatch], pa.Array], return_type: str, **columns: Column
) -> Column:
    """Apply `func` as an Arrow UDF to slices of the named columns, which must include `text`.

    All other columns stay in the JVM.
    """

    def apply_to_slices(rows: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(batch)
                for batch in slice_batches([pa.RecordBatch.from_struct_array(rows)])
            ]
        )

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for a downstream filter.
    udf = arrow_udf(apply_to_slices, return_type).asNondeterministic()
    return udf(struct(*(column.alias(name) for name, column in columns.items())))


def whole_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `keys` so that no group spans batches, and yield each batch with its group offsets.

    This lets one call process many small groups. Keys must be non-null, and the caller must limit the group size.
    """
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        key_changed = np.logical_or.reduce(
            [key[1:] != key[:-1] for key in to_numpy_columns(rows, *keys)]
        )
        starts = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
        pending = rows.slice(starts[-1])
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts
    if pending is not None:
        yield pending, np.array([0, len(pending)])
