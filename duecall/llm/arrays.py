"""Helpers for ragged arrays: many short lists stored in one flat array."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_matching_indices(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``queries`` and ``sorted_values`` of every pair of equal values."""
    starts = np.searchsorted(sorted_values, queries)
    counts = np.searchsorted(sorted_values, queries, "right") - starts
    return counts_to_parent_indices(counts), concat_ranges(starts, counts)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten ``lists`` into a NumPy array, preserving order."""
    return pc.list_flatten(lists).to_numpy()


def pack_by_destination(destinations: np.ndarray, *values: np.ndarray) -> list:
    """Group by destination, returning a destination column and one list column per value array.

    Shuffling these packed rows costs a few bytes per value instead of a full row.
    """
    order = np.argsort(destinations, kind="stable")
    unique_destinations, counts = np.unique(destinations, return_counts=True)
    return [
        unique_destinations,
        *(to_list_array(column[order], counts) for column in values),
    ]
