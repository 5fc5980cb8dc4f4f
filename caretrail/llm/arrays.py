"""Vectorised helpers used inside tasks for hashing, run-length encoding and Arrow list arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    hashes = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    hashes ^= hashes >> np.uint64(31)
    return hashes


def overlapping_view(buffer: bytes, dtype: str) -> np.ndarray:
    """Return a view of ``buffer`` as overlapping ``dtype`` values with a one-byte stride."""
    count = max(len(buffer) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray((count,), dtype, buffer, strides=(1,))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups, followed by the last group's end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - group_offsets(sizes)[group_indices],
    )


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. For hashes, sorting is several times faster than np.unique."""
    sorted_values = np.sort(values)
    return sorted_values[find_runs(sorted_values)[0]]


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return non-negative 64-bit keys in ascending order, along with their original indices.

    When a key and its index fit in one word, sorting the packed words is much faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if keys.max(initial=0) >> (63 - index_bits):
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def find_in_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split values into an Arrow list array with the given list sizes."""
    return pa.ListArray.from_arrays(
        group_offsets(sizes).astype(np.int32), pa.array(values)
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def collect_by_key(key: str, **columns: np.ndarray) -> pa.RecordBatch:
    """Group by the ``key`` column and collect the other columns into lists.

    Shuffles have per-row overhead, so small values are much cheaper to shuffle in lists.
    """
    order = np.argsort(columns[key], kind="stable")
    keys = columns.pop(key)[order]
    starts, sizes = find_runs(keys)
    lists = {
        name: to_list_array(values[order], sizes) for name, values in columns.items()
    }
    return pa.record_batch({key: keys[starts], **lists})
