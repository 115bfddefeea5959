"""Conversions between sparse matrices and Arrow arrays of MLlib vectors or packed binary vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import size, unwrap_udt
from pyspark.sql.pandas.types import to_arrow_type

from acuity.functions.terms import SparseRows

# Value of the `VectorUDT` `type` field for sparse vectors. Dense vectors have no indices.
SPARSE_VECTOR_TYPE = 0


def to_vectors(
    cells: SparseRows, width: int, is_null: pa.Array | None = None
) -> pa.Array:
    """Convert each row to an MLlib sparse vector of size `width`."""
    fields = list(to_arrow_type(VectorUDT.sqlType()))
    offsets = cells.offsets()
    field_arrays = [
        np.full(cells.n_rows, SPARSE_VECTOR_TYPE, np.int8),
        np.full(cells.n_rows, width, np.int32),
        pa.ListArray.from_arrays(
            offsets, cells.column.astype(np.int32), fields[2].type
        ),
        pa.ListArray.from_arrays(
            offsets, cells.value.astype(np.float64, copy=False), fields[3].type
        ),
    ]
    return pa.StructArray.from_arrays(field_arrays, fields=fields, mask=is_null)


def vectors_to_sparse_rows(vectors: pa.Array) -> SparseRows:
    """Convert sparse or dense vectors to a matrix of their stored entries. Null vectors become empty rows."""
    vector_types, _, indices, values = vectors.flatten()
    sizes = pc.list_value_length(values).fill_null(0).to_numpy()
    row = np.repeat(np.arange(len(vectors)), sizes)
    column = np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]
    column[
        vector_types.fill_null(SPARSE_VECTOR_TYPE).to_numpy()[row] == SPARSE_VECTOR_TYPE
    ] = indices.flatten().to_numpy()
    return SparseRows(len(vectors), row, column, values.flatten().to_numpy())


def to_packed(cells: SparseRows, width: int) -> pa.Array:
    """Pack each row into one binary value, in single precision, to avoid Spark's per-element serialization."""
    packed = np.empty(len(cells.row), _packed_entry_dtype(width))
    packed["indices"], packed["values"] = cells.column, cells.value
    buffers = [
        None,
        pa.py_buffer(cells.offsets() * packed.itemsize),
        pa.py_buffer(packed.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), cells.n_rows, buffers)


def unpack_vectors(packed: pa.Array, width: int) -> pa.Array:
    """Unpack each binary vector into a struct of `indices` and `values`."""
    dtype = _packed_entry_dtype(width)
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64)[packed.offset :][: len(packed) + 1]
    entries = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    row_offsets = (offsets - offsets[0]) // dtype.itemsize
    field_arrays = [
        pa.ListArray.from_arrays(row_offsets.astype(np.int32), entries[name].copy())
        for name in dtype.names
    ]
    return pa.StructArray.from_arrays(field_arrays, dtype.names)


def count_stored_entries(vector_col: Column | str) -> Column:
    """Count a vector's stored entries. For TF-IDF features, this is the number of distinct in-vocabulary terms."""
    return size(unwrap_udt(vector_col)["values"])


def _packed_entry_dtype(width: int) -> np.dtype:
    return np.dtype([("indices", np.min_scalar_type(width)), ("values", np.float32)])
