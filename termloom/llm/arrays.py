"""Vectorised operations on ragged arrays, stored as flat values plus one length per row."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def bounds(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat values, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = bounds(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_rows(
    values: np.ndarray, lengths: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each row with ``ufunc`` (sum by default). Empty rows reduce to 0."""
    non_empty = lengths > 0
    result = np.zeros(len(lengths), np.result_type(values, np.int64))
    result[non_empty] = ufunc.reduceat(
        values, bounds(lengths)[:-1][non_empty], dtype=result.dtype
    )
    return result


def distinct_in_rows(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values, their counts, and the distinct count per row."""
    values, offsets = values.copy(), bounds(lengths)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts[:-1]],
        np.diff(run_starts),
        np.diff(np.searchsorted(run_starts, offsets)),
    )


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``. Oversized rows get their own."""
    offsets, start = bounds(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row lengths."""
    return pa.ListArray.from_arrays(pa.array(bounds(lengths), pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row lengths of an Arrow list array, which must have no nulls."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
