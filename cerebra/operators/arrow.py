"""Helpers for Arrow-batched NumPy stages (``mapInArrow``).

Array columns travel between the JVM and Python workers as Arrow list
arrays.  These helpers turn them into NumPy arrays without per-element
Python work and build list columns back from NumPy arrays.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def list_values(column: pa.Array) -> list[np.ndarray]:
    """Per-row float arrays of a list<double> column; null elements become NaN.

    A null list becomes an empty array.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return []
    offsets = column.offsets.to_numpy()
    flat = column.values.fill_null(np.nan).to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return [flat[offsets[i]:offsets[i + 1]] for i in range(len(column))]


def list_null_counts(column: pa.Array) -> np.ndarray:
    """Number of null elements in each row of a list column."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = column.offsets.to_numpy()
    nulls = ~column.values.is_valid().to_numpy(zero_copy_only=False)
    csum = np.concatenate([[0], np.cumsum(nulls)])
    return csum[offsets[1:]] - csum[offsets[:-1]]


def to_list_array(arrays: Iterable[np.ndarray], value_type: pa.DataType = pa.float64()) -> pa.Array:
    """Build a list array from per-row NumPy arrays (NaN stays NaN)."""
    arrays = list(arrays)
    lengths = np.fromiter((len(a) for a in arrays), dtype=np.int64, count=len(arrays))
    offsets = np.zeros(len(arrays) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    values = np.concatenate(arrays) if arrays else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, value_type))


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))
