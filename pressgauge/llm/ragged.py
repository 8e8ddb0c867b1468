"""Helpers for ragged arrays: variable-length lists stored as a flat array of values plus the length of each list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1`` into one array."""
    offsets = offsets_from_lengths(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return the sum of each list. Empty lists sum to 0."""
    totals = np.zeros(len(lengths), dtype)
    non_empty = lengths > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets_from_lengths(lengths)[:-1][non_empty], dtype=dtype
    )
    return totals


def groups(lengths: np.ndarray, max_elements: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges that batch consecutive lists up to ``max_elements`` in total. Longer lists get their own batch."""
    offsets, start = offsets_from_lengths(lengths), 0
    while start < len(lengths):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, side="right"))
            - 1,
        )
        yield start, stop
        start = stop


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        offsets_from_lengths(lengths).astype(np.int32), values
    )
