"""Vectorised tokenisation of text batches into word offsets and hashes."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duecall.llm.arrays import (
    to_list_array,
    splitmix64,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)

WHITESPACE = string.whitespace.encode()

_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


class Words:
    """A batch of texts split into words on the bytes in ``separators``; null texts have no words.

    Attributes:
        counts: Number of words in each text.
        offsets: Index of each text's first word in the batch, followed by the total word count.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE) -> None:
        encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
        # Pad the buffer so that an 8-byte read from the start of any word stays in bounds.
        self._bytes = b" ".join([b"", *encoded, b" " * 8])
        mask_bytes = self._bytes.translate(
            bytes(byte not in separators for byte in range(256))
        )
        in_word = np.frombuffer(mask_bytes, bool)
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        text_starts = counts_to_offsets(
            np.array([len(text) + 1 for text in encoded], np.int64)
        )
        self.offsets = np.searchsorted(self._edges[::2], text_starts + 1)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self._edges) // 2

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        starts, ends = self._edges[::2], self._edges[1::2]
        lengths = ends - starts
        hashes = (
            self._eight_bytes(starts, ends)
            + lengths.astype(np.uint64) * _GOLDEN_RATIO_64
        )
        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) // 8
        block_idx = concat_ranges(1, tail_counts)
        tail_blocks = self._eight_bytes(
            starts[long_idx].repeat(tail_counts) + 8 * block_idx,
            ends[long_idx].repeat(tail_counts),
        )
        block_hashes = splitmix64(splitmix64(tail_blocks) + block_idx.view(np.uint64))
        hashes[long_idx] += np.add.reduceat(
            block_hashes, counts_to_offsets(tail_counts)[:-1]
        )
        return splitmix64(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word n-gram in a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return counts_to_parent_indices(counts), concat_ranges(
            self.offsets[:-1], counts
        )

    def window_hashes(
        self, starts: np.ndarray, width: int | np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of the ``width`` words at each index in ``starts``.

        Different seeds give independent hashes.
        """
        base = pow(_GOLDEN_RATIO_64, 2 * seed + 1, 2**64)
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * _powers(base, len(self)), out=prefix_sums[1:])
        inverse_powers = _powers(pow(base, -1, 2**64), len(self))[starts]
        return splitmix64(
            (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers
        )

    def joined(self, keep_mask: np.ndarray, keep_spacing: bool) -> pa.Array:
        """Rebuild each text from the words selected by ``keep_mask``.

        Words are joined by their original preceding separators if ``keep_spacing`` is set, and by
        a single space otherwise.
        """
        buffers = [
            None,
            pa.py_buffer(np.append(0, self._edges)),
            pa.py_buffer(self._bytes),
        ]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_string(), len(self._edges), buffers
        )
        indices = 2 * np.flatnonzero(keep_mask) + 1
        counts = np.diff(counts_to_offsets(keep_mask)[self.offsets])
        if keep_spacing:
            indices = np.column_stack([indices - 1, indices]).ravel()
            counts = 2 * counts
        tokens = to_list_array(gaps_and_words.take(indices).cast(pa.string()), counts)
        return pc.ascii_ltrim_whitespace(
            pc.binary_join(tokens, "" if keep_spacing else " ")
        )

    def _eight_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(
            len(self._bytes) - 7, "<u8", self._bytes, strides=(1,)
        )
        return strided_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(ends - starts, 8)]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
