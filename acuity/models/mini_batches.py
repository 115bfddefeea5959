"""Mini-batches of sparse features, laid out so that multiplication cost scales with the number of nonzero entries.

A batch of a few hundred texts covers most of the vocabulary, but each text uses only about 1% of it. So only terms
that occur in many rows are stored as a dense matrix, and the rest stay sparse.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from acuity.functions.terms import SparseRows

# A term is rare in a mini-batch if it occurs in at most this many rows.
MAX_RARE_ROWS = 6

# Sparse entries are multiplied in bands of this many rows, with one small matrix product per band.
ROWS_PER_BAND = 8


class MiniBatch(NamedTuple):
    """Dense `inputs` for the common `terms`, the `labels`, and sparse entries for the `rare` terms."""

    inputs: np.ndarray
    terms: np.ndarray
    labels: np.ndarray
    rare: SparseRows


def iter_mini_batches(
    examples: pa.RecordBatch, batch_size: int, dtype: np.dtype
) -> Iterator[MiniBatch]:
    """Yield mini-batches of up to `batch_size` rows. `examples` must have sparse `features` and a `label`."""
    indices = examples["features"].field("indices")
    values = examples["features"].field("values")
    lengths = indices.value_lengths().to_numpy()
    labels = examples["label"].to_numpy()
    columns = indices.flatten().to_numpy()
    values = values.flatten().to_numpy().astype(dtype, copy=False)
    entry_slice = slice(0, 0)
    for start in range(0, len(examples), batch_size):
        n_rows = min(batch_size, len(examples) - start)
        row = np.repeat(np.arange(n_rows), lengths[start : start + batch_size])
        entry_slice = slice(entry_slice.stop, entry_slice.stop + len(row))
        column = columns[entry_slice].astype(np.intp)
        value = values[entry_slice]

        is_common = np.bincount(column) > MAX_RARE_ROWS
        terms = np.flatnonzero(is_common)
        is_common_entry = is_common[column]
        common = np.flatnonzero(is_common_entry)
        rare = np.flatnonzero(~is_common_entry)
        inputs = np.zeros((n_rows, len(terms)), dtype)
        inputs.ravel()[
            row[common] * len(terms) + (is_common.cumsum() - 1)[column[common]]
        ] = value[common]
        rare_entries = SparseRows(n_rows, row[rare], column[rare], value[rare])
        yield MiniBatch(inputs, terms, labels[start : start + batch_size], rare_entries)


def sparse_matmul(sparse: SparseRows, dense: np.ndarray) -> np.ndarray:
    """Return the matrix product `sparse @ dense`."""
    nnz = len(sparse.row)
    bands = np.zeros((ROWS_PER_BAND, nnz), dense.dtype)
    bands.ravel()[
        (np.arange(sparse.n_rows) % ROWS_PER_BAND * nnz)[sparse.row] + np.arange(nnz)
    ] = sparse.value
    bounds = np.searchsorted(
        sparse.row, np.arange(0, sparse.n_rows + ROWS_PER_BAND, ROWS_PER_BAND)
    ).tolist()
    result = np.empty((len(bounds) - 1, ROWS_PER_BAND, dense.shape[1]), dense.dtype)
    for band, (start, end) in zip(result, pairwise(bounds), strict=True):
        np.matmul(
            bands[:, start:end], dense.take(sparse.column[start:end], axis=0), out=band
        )
    return result.reshape(-1, dense.shape[1])[: sparse.n_rows]


def sparse_transpose_matmul(
    sparse: SparseRows, dense: np.ndarray, out: np.ndarray
) -> np.ndarray:
    """Compute `sparse.T @ dense` for the non-empty columns of `sparse`, and return their indices.

    The result rows are written to the start of `out`, in the order of the returned indices. Columns with the same
    number of entries are summed in one vectorized operation.
    """
    column_nnz = np.bincount(sparse.column)[sparse.column]
    order = np.lexsort(
        [_downcast_for_sort(sparse.column), _downcast_for_sort(column_nnz)]
    )
    row = sparse.row[order]
    column = sparse.column[order]
    value = sparse.value[order]
    columns = [column[:0]]
    for nnz, (start, end) in enumerate(
        pairwise(np.bincount(column_nnz).cumsum().tolist()), 1
    ):
        factors = dense.take(row[start:end].reshape(-1, nnz), axis=0)
        np.einsum(
            "tc,tcu->tu",
            value[start:end].reshape(-1, nnz),
            factors,
            out=out[: len(factors)],
        )
        columns.append(column[start:end:nnz])
        out = out[len(factors) :]
    return np.concatenate(columns)


def _downcast_for_sort(values: np.ndarray) -> np.ndarray:
    """Cast to the smallest integer type that fits, because NumPy sorts integers of up to 16 bits in linear time."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))
