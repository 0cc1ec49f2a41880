"""Conversions between Arrow columns and NumPy arrays, for use inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Transpose this many rows at a time so that each chunk fits in the CPU cache.
_ROWS_PER_CHUNK = 256


def to_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array. Nulls become NaN."""
    flat = arrays.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(arrays), len(flat) // max(len(arrays), 1))


def transpose_contiguous(values: np.ndarray) -> np.ndarray:
    """Return a transposed, C-contiguous copy of a matrix."""
    result = np.empty(values.shape[::-1], values.dtype)
    source, target = (
        (values, result.T) if len(values) >= len(result) else (values.T, result)
    )
    for start in range(0, len(source), _ROWS_PER_CHUNK):
        target[start : start + _ROWS_PER_CHUNK] = source[
            start : start + _ROWS_PER_CHUNK
        ]
    return result


def to_zero_filled_columns(arrays: pa.ListArray) -> np.ndarray:
    """Convert equal-length arrays to a matrix with one row per array index, replacing null and NaN with 0."""
    columns = transpose_contiguous(to_matrix(arrays))
    np.putmask(columns, np.isnan(columns), 0.0)
    return columns


def to_sparse_coo(arrays: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert equal-length arrays to COO format: row indices, column indices and values, in row-major order.

    Zero, null and NaN entries are omitted. Unlike `to_matrix`, this never copies them.
    """
    flat = arrays.flatten()
    flat_indices = pc.indices_nonzero(pc.or_(pc.less(flat, 0.0), pc.greater(flat, 0.0)))
    row_indices, col_indices = np.divmod(
        flat_indices.to_numpy().astype(np.int32),
        max(len(flat) // max(len(arrays), 1), 1),
    )
    return row_indices, col_indices, flat.take(flat_indices).to_numpy()


def to_list_column(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build a list column by splitting `values` into consecutive slices of the given `lengths`."""
    return pa.ListArray.from_arrays(_offsets(lengths), values.ravel())


def encode_binary_column(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Like `to_list_column`, but encode each row as raw bytes, which Spark stores and transfers as a single value."""
    buffers = [
        None,
        pa.py_buffer(_offsets(lengths * values.itemsize)),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def decode_binary_column(
    column: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_binary_column` into flattened values and per-row lengths."""
    single_list = pa.ListArray.from_arrays([0, len(column)], column)
    values = np.frombuffer(
        pc.binary_join(single_list, pa.scalar(b"", column.type))[0].as_buffer(), dtype
    )
    return values, pc.binary_length(column).to_numpy() // values.itemsize


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths)).astype(np.int32)
