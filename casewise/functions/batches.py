"""NumPy helpers for the Arrow record batches that Spark passes to tasks."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Rows are processed in slices whose dense intermediate has about this many elements (16 MB).
SLICE_CELLS = 1 << 21


def slice_batch(batch: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    """Slice a batch to bound the size of a dense matrix with ``width`` columns."""
    rows_per_slice = max(1, SLICE_CELLS // width)
    for start in range(0, batch.num_rows, rows_per_slice):
        yield batch.slice(start, rows_per_slice)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_dense_matrix(
    indices: pa.ListArray, values: pa.ListArray, width: int
) -> np.ndarray:
    """Convert sparse rows to a dense float64 matrix."""
    row_indices = np.repeat(np.arange(len(indices)), indices.value_lengths().to_numpy())
    matrix = np.zeros((len(indices), width))
    matrix[row_indices, indices.flatten().to_numpy()] = values.flatten().to_numpy()
    return matrix


class SparseColumn(NamedTuple):
    """Row indices and values of one feature's nonzero entries in a batch."""

    feature_no: int
    rows: np.ndarray
    values: np.ndarray


def to_sparse_columns(batch: pa.RecordBatch, precision: np.dtype) -> list[SparseColumn]:
    """Convert sparse rows to sparse columns, ordered by feature index."""
    indices = batch["feature_indices"]
    flat_indices = indices.flatten().to_numpy()
    order = np.argsort(flat_indices, kind="stable")
    row_indices = np.repeat(
        np.arange(len(indices)), indices.value_lengths().to_numpy()
    )[order]
    values = batch["feature_values"].flatten().to_numpy().astype(precision)[order]
    offsets = np.cumsum([0, *np.bincount(flat_indices)]).tolist()
    return [
        SparseColumn(feature_no, row_indices[start:end], values[start:end])
        for feature_no, (start, end) in enumerate(pairwise(offsets))
        if start < end
    ]


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)
