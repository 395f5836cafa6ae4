"""NumPy helpers for flattened ragged arrays, such as the words of many documents."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The golden-ratio multiplier, and the two multipliers of the SplitMix64 finaliser.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges ``[start, start + length)`` of all spans."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that sort rows of integers from 0 to 2**36 lexicographically."""
    return np.argsort(pack_sort_keys(*columns))


def pack_sort_keys(*columns: np.ndarray) -> np.ndarray:
    """Build one order-preserving key per row, bit-packing as many columns at a time as fit."""
    keys = np.zeros(len(columns[0]), np.int64)
    used_bits = 0
    for column in columns:
        width = int(column.max(initial=0)).bit_length()
        if used_bits + width > 63:
            keys, used_bits = (
                np.unique(keys, return_inverse=True)[1],
                len(keys).bit_length(),
            )
        keys = keys << width | column
        used_bits = used_bits + width
    return keys


def count_distinct_rows(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct rows and their counts. Values must be integers from 0 to 2**36."""
    widths = [int(column.max(initial=0)).bit_length() for column in columns]
    keys = pack_sort_keys(*columns)
    if sum(widths) > 63:
        order = np.argsort(keys)
        offsets = run_offsets(keys[order])
        return [column[order[offsets[:-1]]] for column in columns], np.diff(offsets)
    # The keys encode entire rows, and sorting them directly is much faster than an argsort.
    keys, counts = np.unique(keys, return_counts=True)
    shifts = sum(widths) - np.cumsum(widths)
    return [
        keys >> s & ((1 << w) - 1) for s, w in zip(shifts, widths, strict=True)
    ], counts


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Return a non-negative 63-bit hash of each row of 64-bit integers, for even partitioning."""
    state = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        state += column.view(np.uint64)
        state *= np.uint64(_GOLDEN_GAMMA)
    for multiplier in _MIX_MULTIPLIERS:
        state ^= state >> np.uint64(30)
        state *= np.uint64(multiplier)
    return ((state ^ (state >> np.uint64(31))) >> np.uint64(1)).view(np.int64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each byte string with seed 42, matching Spark's ``xxhash64``."""
    hashes = map(
        xxhash.xxh64_intdigest, strings.to_numpy(zero_copy_only=False), repeat(42)
    )
    return np.fromiter(hashes, np.uint64, len(strings)).view(np.int64)


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return whether each value is in ``value_set``. A hash lookup is faster than sorting."""
    return pc.is_in(values, value_set=pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow integer column without nulls to an int64 NumPy array."""
    return column.to_numpy().astype(np.int64, copy=False)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View a flat byte array as an Arrow binary array, split at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_binary_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of all strings. Inverse of ``to_binary_array``."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, strings.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def join_runs(
    strings: pa.Array, offsets: np.ndarray, separator: bytes = b" "
) -> pa.Array:
    """Concatenate the byte strings between consecutive ``offsets``, delimited by ``separator``."""
    runs = pa.LargeListArray.from_arrays(offsets, strings)
    return pc.binary_join(runs, pa.scalar(separator, strings.type))
