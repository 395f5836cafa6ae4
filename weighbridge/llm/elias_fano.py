"""Elias-Fano encoding of sorted integers, with batched search that needs no full decode.

The low bits of each value are bit-packed. The high bits are unary-coded: value ``i`` sets bit
``high + i`` of the upper bit vector. A cumulative popcount before each 64-bit word of that vector
supports select queries, which locate the n-th one or zero.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from weighbridge.llm import arrays

_MAX_LOW_BITS = 56
# Select lookup table: for each byte value, its bit positions with the set bits listed first.
_SET_BIT_POSITIONS = np.argsort(
    1
    - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"),
    kind="stable",
).astype(np.uint8)


def encode(values: np.ndarray) -> list[np.ndarray]:
    """Encode non-negative, non-decreasing values as the arrays that ``EliasFano.read`` takes."""
    size = len(values)
    max_value = int(values.max(initial=0))
    width = min((max_value // max(size, 1) // 2).bit_length(), _MAX_LOW_BITS)
    value_bytes = values.astype("<i8").view(np.uint8).reshape(size, 8)
    low_bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
    low_bytes = np.append(
        np.packbits(low_bits, bitorder="little"), np.zeros(8, np.uint8)
    )
    upper_bits = np.zeros(((max_value >> width) + size) // 64 * 64 + 64, bool)
    upper_bits[(values >> width) + np.arange(size)] = True
    upper_words = np.packbits(upper_bits, bitorder="little").view("<u8")
    rank_index = arrays.lengths_to_offsets(np.bitwise_count(upper_words))[:-1]
    return [
        np.array([size, max_value, width], "<i8"),
        low_bytes,
        upper_words,
        rank_index.astype("<u4"),
    ]


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded sequence. Its arrays may be views of a memory-mapped file."""

    size: int
    top: int
    width: int
    low_words: np.ndarray
    uppers: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def read(
        cls,
        header: np.ndarray,
        low_bytes: np.ndarray,
        upper_bytes: np.ndarray,
        rank_index: np.ndarray,
    ):
        """Create a zero-copy view over the bytes of the arrays returned by ``encode``."""
        # Use overlapping words with a one-byte stride, so any value's low bits fit in a single word.
        low_words = np.ndarray(len(low_bytes) - 7, "<i8", low_bytes, strides=1)
        return cls(
            *header.view("<i8").tolist(),
            low_words,
            upper_bytes.view("<u8"),
            rank_index.view("<u4")
        )

    def at(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at the given indexes."""
        high_bits = _select(self.uppers, self.ones_before, indexes) - indexes
        return high_bits << self.width | self._lows(indexes)

    def successors(
        self, targets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each target's lower bound in ``[start, end)``, and whether it is an exact match.

        The lower bound is the index of the first value >= the target, or ``end`` if there is none.
        """
        high_bits = np.minimum(targets, self.top) >> self.width
        low_bits = targets % (1 << self.width)
        # Values with the same high bits form a bucket between two consecutive zeros.
        first = _select(*self._zeros, np.maximum(high_bits - 1, 0)) - high_bits + 1
        first = np.where(
            targets > self.top, ends, (first * (high_bits > 0)).clip(starts, ends)
        )
        last = (_select(*self._zeros, high_bits) - high_bits).clip(starts, ends)

        active = np.flatnonzero(first < last)
        left, sizes, keys = first[active], (last - first)[active], low_bits[active]
        while len(active):
            halves = sizes >> 1
            left += (self._lows(left + halves) < keys) * (sizes - halves)
            first[active], remaining = left, np.flatnonzero(halves > 0)
            active, left, sizes, keys = (
                a[remaining] for a in (active, left, halves, keys)
            )
        return first, (first < last) & (self._lows(first) == low_bits)

    @cached_property
    def decoded(self) -> "Decoded":
        """The fully decoded sequence, which is faster when a large fraction of it will be read."""
        upper_bits = np.unpackbits(self.uppers.view(np.uint8), bitorder="little").view(
            bool
        )
        indexes = np.arange(self.size)
        return Decoded(
            (np.flatnonzero(upper_bits) - indexes) << self.width | self._lows(indexes)
        )

    @cached_property
    def _zeros(self) -> tuple[np.ndarray, np.ndarray]:
        return ~self.uppers, 64 * np.arange(len(self.uppers)) - self.ones_before

    def _lows(self, indexes: np.ndarray) -> np.ndarray:
        bit_offsets = indexes * self.width
        return self.low_words[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self.width) - 1
        )


@dataclass(frozen=True)
class Decoded:
    """An uncompressed sorted sequence with the same query interface as ``EliasFano``."""

    values: np.ndarray

    def at(self, indexes: np.ndarray) -> np.ndarray:
        return self.values[indexes]

    def successors(
        self, targets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        first = np.searchsorted(self.values, targets).clip(starts, ends)
        is_equal = first < ends
        is_equal[first < ends] = self.values[first[is_equal]] == targets[is_equal]
        return first, is_equal


def _select(words: np.ndarray, rank_index: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of the set bit with each zero-based rank in ``ranks``."""
    word_idx = np.searchsorted(rank_index, ranks.astype(rank_index.dtype), "right") - 1
    word = words[word_idx]
    local_rank = (ranks - rank_index[word_idx]).astype(np.uint8)
    offsets = np.zeros(len(ranks), np.uint8)
    for half_width in (32, 16, 8):
        lower_popcount = np.bitwise_count(word & ((1 << half_width) - 1))
        in_upper_half = (local_rank >= lower_popcount).view(np.uint8)
        local_rank -= in_upper_half * lower_popcount
        offsets += in_upper_half * half_width
        word >>= in_upper_half * half_width
    return (
        64 * word_idx + offsets + _SET_BIT_POSITIONS[word.astype(np.uint8), local_rank]
    )
