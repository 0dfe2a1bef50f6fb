"""Executor-side helpers for chunking Arrow batches and converting between Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def iter_chunk_slices(
    column: pa.Array, chunk_size: int, row_overhead: int = 64
) -> Iterator[slice]:
    """Return row slices of about ``chunk_size`` bytes for a text column, or elements for a list column.

    Values are never split. ``row_overhead`` is added to each row's size to limit the number of short rows per chunk.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    sizes = length_fn(column).fill_null(0).to_numpy().astype(np.int64) + row_overhead
    return starmap(
        slice,
        pairwise(
            find_run_bounds(lengths_to_offsets(sizes)[:-1] // chunk_size).tolist()
        ),
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch], chunk_size: int) -> Batches:
    """Split batches into chunks with about ``chunk_size`` bytes in the ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["text"], chunk_size)
    )


def rebatch_by_group(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input that is sorted by integer keys so that no group spans two batches.

    Yields each batch with its group boundaries. This amortises the per-batch overhead over many small groups.
    """
    pending: pa.RecordBatch | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        bounds = find_run_bounds(*(combined[key].to_numpy() for key in keys))[:-1]
        pending = combined.slice(bounds[-1])
        if bounds[-1]:
            yield combined.slice(0, bounds[-1]), bounds
    if pending is not None:
        yield pending, np.array([0, pending.num_rows])


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_range_chunks(
    starts: np.ndarray, lengths: np.ndarray, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield :func:`concat_ranges` in chunks of about ``chunk_size`` values, as ``(range_indices, values)``."""
    for first, end in pairwise(
        find_run_bounds(lengths_to_offsets(lengths)[:-1] // chunk_size).tolist()
    ):
        yield np.repeat(np.arange(first, end), lengths[first:end]), concat_ranges(
            starts[first:end], lengths[first:end]
        )


def lookup_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the matching queries and their positions in ``sorted_values``."""
    positions = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    matched_indices = np.flatnonzero(sorted_values[positions] == queries)
    return matched_indices, positions[matched_indices]


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def build_list_column(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a list column from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_column(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list column. Null lists are treated as empty."""
    return column.flatten(), lengths_to_offsets(
        pc.list_value_length(column).fill_null(0).to_numpy()
    )


def build_binary_column(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary column over the bytes of ``data``."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary column. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_matrix_rows(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack each matrix row into a binary value, which Spark transfers much faster than an array."""
    return build_binary_column(
        np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize, matrix
    )


def unpack_matrix_rows(column: pa.Array, dtype: type) -> np.ndarray:
    """Restore the matrix packed by :func:`pack_matrix_rows`. The column must have at least one row."""
    return flatten_binary_column(column)[0].view(dtype).reshape(len(column), -1)
