"""Elias-Fano encoding of sorted integers, using about ``2 + log2(mean gap)`` bits per value.

The low bits of all values are bit-packed contiguously. The high bits are unary-coded: value ``i``
sets bit ``high + i`` of a bit vector. Reading value ``i`` therefore requires selecting the ``i``-th
set bit, so the position of every 256th set bit is stored as a select sample.
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_SAMPLE_STEP = 256
_HEADER = struct.Struct("<IIB")
_ONE = np.uint64(1)


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of up to a billion unsigned 64-bit integers."""

    count: int
    low_width: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode ``values``, which must be sorted in ascending order. Duplicates are allowed."""
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("Elias-Fano coding needs values in ascending order")
        mean_gap = int(values[-1]) // len(values) if len(values) else 0
        width = max(mean_gap.bit_length() - 1, 0)
        bits = np.unpackbits(values.astype("<u8").view(np.uint8), bitorder="little")
        positions = (values >> width).astype(np.int64) + np.arange(len(values))
        unary = np.zeros(positions.max(initial=0) + 1, bool)
        unary[positions] = True
        lows = _words(bits.reshape(-1, 64)[:, :width].ravel())
        return cls(
            len(values),
            width,
            lows,
            _words(unary),
            positions[::_SAMPLE_STEP].astype("<u4"),
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        """Deserialize a sequence produced by :meth:`to_bytes`, advancing ``stream`` past it."""
        count, high_words, width = _HEADER.unpack(stream.read(_HEADER.size))
        lows = np.frombuffer(stream.read(8 * (count * width // 64 + 1)), "<u8")
        highs = np.frombuffer(stream.read(8 * high_words), "<u8")
        samples = np.frombuffer(stream.read(4 * -(-count // _SAMPLE_STEP)), "<u4")
        return cls(count, width, lows, highs, samples)

    def to_bytes(self) -> bytes:
        """Serialize the sequence and its select samples in little-endian byte order."""
        header = _HEADER.pack(self.count, len(self.highs), self.low_width)
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` without decoding neighbouring values."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self.count)):
            raise IndexError(f"The sequence has {self.count} values")
        high = self._positions_of_ones(indices) - indices.astype(np.uint64)
        return high << self.low_width | self._low_bits(indices)

    def _positions_of_ones(self, indices: np.ndarray) -> np.ndarray:
        word_idx, shift = np.divmod(
            self.samples[indices // _SAMPLE_STEP].astype(np.uint64), 64
        )
        word = self.highs[word_idx] >> shift << shift
        rank = indices % _SAMPLE_STEP
        while len(pending := np.flatnonzero(np.bitwise_count(word) <= rank)):
            rank[pending] -= np.bitwise_count(word[pending])
            word_idx[pending] += _ONE
            word[pending] = self.highs[word_idx[pending]]
        bit_offset = np.zeros(len(indices), np.uint64)
        for half_width in (32, 16, 8, 4, 2, 1):
            popcount = np.bitwise_count(word >> bit_offset & (2**half_width - 1))
            in_upper_half = popcount <= rank
            rank -= popcount * in_upper_half
            bit_offset += np.uint64(half_width) * in_upper_half
        return word_idx * 64 + bit_offset

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        word_idx, shift = np.divmod((indices * self.low_width).astype(np.uint64), 64)
        next_word = self.lows[np.minimum(word_idx + _ONE, len(self.lows) - 1)]
        return (self.lows[word_idx] >> shift | next_word << _ONE << 63 - shift) & (
            2**self.low_width - 1
        )


def _words(bits: np.ndarray) -> np.ndarray:
    padded = np.pad(bits, (0, 64 - len(bits) % 64))
    return np.packbits(padded, bitorder="little").view("<u8")
