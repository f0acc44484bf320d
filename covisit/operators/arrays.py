"""Conversions between Arrow columns and NumPy matrices for executor-side code."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    """Wrap all values in a single-row Arrow list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def iter_single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield each row as a separate table. Intended for large rows."""
    for batch in batches:
        for row_idx in range(len(batch)):
            yield pa.Table.from_batches([batch.slice(row_idx, 1)])


def rebatch(
    batches: Iterable[pa.RecordBatch],
    target_size: int,
    size_fn: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[pa.Table]:
    """Combine a partition's batches into tables, flushing when the buffered size reaches `target_size`."""
    buffer, buffered_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_size += size_fn(batch)
        if buffered_size >= target_size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_size = [], 0
    if buffered_size:
        yield pa.Table.from_batches(buffer)
