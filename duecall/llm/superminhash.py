"""Shingling, SuperMinHash signatures (Ertl, 2017), and exact Jaccard comparison of small batches."""

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duecall.llm.arrays import (
    splitmix64,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    is_run_start,
)
from duecall.llm.words import Words

# Must be prime so that every stride visits all slots.
SIGNATURE_SIZE = 251

_EMPTY_SLOT = np.uint64(2**64 - 1)
_MULTIPLIER = 0xD1342543DE82EF95
_MAX_MATRIX_CELLS = 2**22


class PackedSets(NamedTuple):
    """Sets of 64-bit elements, stored as one flat array plus the size of each set."""

    elements: np.ndarray
    sizes: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> PackedSets:
    """Return the distinct ``width``-word shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than ``width`` words forms a single shingle; a text with no words has none.
    """
    words = Words(pc.ascii_lower(texts))
    widths = np.clip(words.counts, 1, width)
    counts = words.counts - widths + 1
    shingles = words.window_hashes(
        concat_ranges(words.offsets[:-1], counts), widths.repeat(counts)
    )
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = is_run_start(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return PackedSets(shingles[is_first], np.diff(counts_to_offsets(is_first)[offsets]))


def compute_signatures(sets: PackedSets) -> np.ndarray:
    """Compute one signature per set; slots match with probability equal to the Jaccard similarity.

    Each element visits the slots in its own permutation, producing the rank of the visit plus a
    random fraction; each slot keeps the minimum value. Since an element uses each rank only once,
    slots are negatively correlated and estimates have lower variance than MinHash's. A set
    terminates early once all its slots are filled, since later ranks cannot lower any minimum.

    The permutations are random affine maps. Any two slots have the same distribution of ranks as
    under a full shuffle, so mean and variance are the same, and no permutation is stored per element.
    """
    signatures = np.full((len(sets.sizes), SIGNATURE_SIZE), _EMPTY_SLOT)
    active_sets = np.flatnonzero(sets.sizes)
    row_offsets = counts_to_parent_indices(sets.sizes) * SIGNATURE_SIZE
    slots = (sets.elements.astype(np.uint32) % SIGNATURE_SIZE).astype(np.uint16)
    strides = ((sets.elements >> 32) % (SIGNATURE_SIZE - 1) + 1).astype(np.uint16)
    fractions = splitmix64(sets.elements) | 1
    for rank in range(SIGNATURE_SIZE):
        np.minimum.at(
            signatures.ravel(), row_offsets + slots, fractions >> 8 | rank << 56
        )
        has_empty_slots = signatures[active_sets].max(axis=1) == _EMPTY_SLOT
        if not has_empty_slots.any():
            break
        if not has_empty_slots.all():
            is_active, active_sets = (
                has_empty_slots.repeat(sets.sizes[active_sets]),
                active_sets[has_empty_slots],
            )
            row_offsets, slots, strides, fractions = (
                a[is_active] for a in (row_offsets, slots, strides, fractions)
            )
        slots += strides
        slots = np.minimum(slots, slots - SIGNATURE_SIZE)
        fractions *= _MULTIPLIER
    return signatures


def choose_rows_per_band(threshold: float, miss_rate: float) -> int:
    """Return the largest band size that meets ``miss_rate`` at ``threshold``, or 1 if none does."""
    band_sizes = range(1, SIGNATURE_SIZE + 1)
    valid_sizes = (
        n
        for n in band_sizes
        if (1 - threshold**n) ** (SIGNATURE_SIZE // n) <= miss_rate
    )
    return max(valid_sizes, default=1)


def compute_band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Compute one hash per LSH band of ``rows_per_band`` slots for each signature."""
    num_bands = SIGNATURE_SIZE // rows_per_band
    slot_hashes = splitmix64(
        signatures[:, : num_bands * rows_per_band]
        + splitmix64(np.arange(num_bands * rows_per_band, dtype=np.uint64))
    )
    return slot_hashes.reshape(-1, num_bands, rows_per_band).sum(axis=2).view(np.int64)


def compute_fingerprints(sets: PackedSets) -> np.ndarray:
    """Fingerprint each set as two 64-bit integers that depend on all its elements."""
    prefix_sums = np.zeros((len(sets.elements) + 1, 2), np.uint64)
    prefix_sums[1:, 0], prefix_sums[1:, 1] = np.cumsum(sets.elements), np.cumsum(
        splitmix64(sets.elements)
    )
    return np.diff(prefix_sums[counts_to_offsets(sets.sizes)], axis=0).view(np.int64)


def find_similar_pairs(
    sets: PackedSets, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Find pairs in a bounded batch of sets with exact Jaccard similarity of at least ``threshold``.

    Intersection sizes are the product of the incidence matrix with its transpose, restricted to
    elements that occur in more than one set.
    """
    num_sets = len(sets.sizes)
    order = np.argsort(sets.elements)
    is_first = is_run_start(sets.elements[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_ids = counts_to_parent_indices(sets.sizes)[order[is_shared]]
    element_ids = np.cumsum(is_first[is_shared]) - 1
    intersection_sizes = np.zeros((num_sets, num_sets), np.int64)
    block_size = max(_MAX_MATRIX_CELLS // num_sets, 1)
    for first_id in range(0, element_ids.max(initial=-1) + 1, block_size):
        start, end = np.searchsorted(element_ids, [first_id, first_id + block_size])
        incidence = np.zeros(
            (element_ids[end - 1] - first_id + 1, num_sets), np.float32
        )
        incidence[element_ids[start:end] - first_id, set_ids[start:end]] = 1
        intersection_sizes += (incidence.T @ incidence).astype(np.int64)
    union_sizes = sets.sizes[:, None] + sets.sizes - intersection_sizes
    return np.nonzero(
        np.triu(
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator,
            1,
        )
    )
