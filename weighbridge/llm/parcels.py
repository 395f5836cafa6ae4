"""Pack many small records into a few compressed rows for shuffling.

One Spark row per word would take several times the space of the corpus. Instead, a group of rows
(the sender) packs all its records for another group (the receiver) into one compressed row (a
message), and Spark groups the messages by receiver. A record is a few integers plus optional words.

As the corpus grows, there are more receivers and fewer records per message. Small messages are
therefore encoded in one vectorised pass, which bounds the cost per record for any distribution.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from weighbridge.llm import arrays
from weighbridge.llm.texts import Words
from weighbridge.session import IntSetting

MESSAGE_SCHEMA = "receiver long, sender long, size long, numbers binary, words binary"

# Maximum number of senders per task. This splits the receiver of a hot key across tasks.
MAX_FAN_IN = IntSetting("spark.weighbridge.llm.fanIn", 16_384)

# Minimum length at which a byte plane is worth its own entropy table.
_ENTROPY_TABLE_MIN_BYTES = 256

# Minimum number of records, or bytes of words, that justifies a call to the compressor.
_COMPRESSION_MIN_RECORDS = 64
_COMPRESSION_MIN_BYTES = 256

# Prefix that marks uncompressed words. No zstandard frame starts with this byte.
_UNCOMPRESSED_MARKER = b" "


@dataclass(frozen=True)
class UnpackedRecords:
    """Records from unpacked messages, ordered by ascending sender and then by packing order."""

    senders: np.ndarray
    columns: np.ndarray
    words: Words


def pack_messages(
    sender: int,
    receivers: np.ndarray,
    columns: Sequence[np.ndarray],
    words: pa.Array | None = None,
) -> pa.Table:
    """Pack records into one message per receiver. The records must be sorted by receiver."""
    offsets = arrays.run_offsets(receivers)
    n_messages = len(offsets) - 1
    packed_words = (
        pa.nulls(n_messages) if words is None else _pack_words(words, offsets)
    )
    return pa.table(
        {
            "receiver": pa.array(receivers[offsets[:-1]], pa.int64()),
            "sender": np.full(n_messages, sender, np.int64),
            "size": np.diff(offsets),
            "numbers": _pack_numbers(np.array(columns, np.int64, order="C"), offsets),
            "words": packed_words.cast(pa.binary()),
        }
    )


def unpack_messages(
    messages: pa.Table | pa.RecordBatch, n_columns: int
) -> UnpackedRecords:
    """Unpack messages whose records have ``n_columns`` integers each."""
    messages = pa.table(messages).sort_by("sender")
    sizes = arrays.numbers(messages["size"])
    return UnpackedRecords(
        senders=np.repeat(arrays.numbers(messages["sender"]), sizes),
        columns=_unpack_numbers(messages["numbers"].combine_chunks(), sizes, n_columns),
        words=_unpack_words(messages["words"].combine_chunks().drop_null()),
    )


def tree_merge(
    messages: DataFrame, n_senders: int, merge_func: Callable
) -> tuple[DataFrame, list[GroupedData]]:
    """Merge messages in stages until no receiver has more than ``MAX_FAN_IN`` senders.

    Returns the merged messages and each stage's grouped input. ``merge_func`` takes the messages
    for one ``receiver`` and ``salt``, and repacks them with that salt as the sender.
    """
    fan_in = max(MAX_FAN_IN.read(messages.sparkSession), 2)
    stages = []
    while (n_senders := math.ceil(n_senders / fan_in)) > 1:
        salted = messages.withColumn("salt", F.col("sender") % n_senders)
        stages.append(salted.groupBy("receiver", "salt"))
        messages = stages[-1].applyInArrow(merge_func, MESSAGE_SCHEMA)
    return messages, stages


def pack_merged_group(
    group: pa.Table, columns: Sequence[np.ndarray], words: pa.Array | None = None
) -> pa.Table:
    """Pack the output of one ``tree_merge`` group for its receiver, with its salt as the sender."""
    receivers = np.full(len(columns[0]), group["receiver"][0].as_py())
    return pack_messages(group["salt"][0].as_py(), receivers, columns, words)


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches of messages into slices of at most ``size`` records plus one message."""
    for batch in batches:
        record_offsets = arrays.lengths_to_offsets(arrays.numbers(batch["size"]))[:-1]
        for start, end in pairwise(arrays.run_offsets(record_offsets // size)):
            yield batch[start:end]


def _pack_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    texts = arrays.join_runs(words, offsets).cast(pa.large_binary())
    should_compress = pc.greater_equal(pc.binary_length(texts), _COMPRESSION_MIN_BYTES)
    frames = map(
        zstandard.ZstdCompressor(level=1).compress,
        texts.filter(should_compress).to_pylist(),
    )
    uncompressed = pc.binary_replace_slice(texts, 0, 0, _UNCOMPRESSED_MARKER)
    return pc.replace_with_mask(
        uncompressed, should_compress, pa.array(frames, texts.type)
    )


def _unpack_words(blobs: pa.Array) -> Words:
    blobs = blobs.cast(pa.large_binary())
    is_compressed = pc.invert(pc.starts_with(blobs, _UNCOMPRESSED_MARKER))
    texts = map(
        zstandard.ZstdDecompressor().decompress, blobs.filter(is_compressed).to_pylist()
    )
    return Words(
        pc.replace_with_mask(blobs, is_compressed, pa.array(texts, blobs.type))
    )


def _pack_numbers(matrix: np.ndarray, offsets: np.ndarray) -> pa.Array:
    sizes = np.diff(offsets)
    compressor = zstandard.ZstdCompressor(level=1)
    is_large = sizes >= _COMPRESSION_MIN_RECORDS
    small_sizes = np.where(is_large, 0, sizes)
    small_blobs = _encode_delta_varints(
        matrix[:, arrays.spans(offsets[:-1], small_sizes)], small_sizes
    )
    large_blobs = [
        _compress(matrix[:, offsets[i] : offsets[i + 1]], compressor)
        for i in np.flatnonzero(is_large)
    ]
    return pc.replace_with_mask(
        small_blobs, is_large, pa.array(large_blobs, small_blobs.type)
    ).cast(pa.binary())


def _unpack_numbers(blobs: pa.Array, sizes: np.ndarray, n_columns: int) -> np.ndarray:
    offsets = arrays.lengths_to_offsets(sizes)
    decompressor = zstandard.ZstdDecompressor()
    is_small = sizes < _COMPRESSION_MIN_RECORDS
    matrix = np.empty((n_columns, offsets[-1]), np.int64)
    small_indices = arrays.spans(offsets[:-1][is_small], sizes[is_small])
    matrix[:, small_indices] = _decode_delta_varints(
        blobs.filter(is_small), sizes[is_small], n_columns
    )
    for i in np.flatnonzero(~is_small):
        records = matrix[:, offsets[i] : offsets[i + 1]]
        _decompress_into(records, blobs[i].as_py(), decompressor)
    return matrix


def _encode_delta_varints(matrix: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Delta-encode each run of records and write the deltas as zigzag varints."""
    deltas = np.diff(matrix, axis=1, prepend=0)
    run_starts = arrays.lengths_to_offsets(sizes)[:-1][sizes > 0]
    deltas[:, run_starts] = matrix[:, run_starts]
    zigzag = (deltas << 1 ^ deltas >> 63).T.ravel().view(np.uint64)
    lengths = 1 + np.searchsorted(
        128 ** np.arange(1, 10, dtype=np.uint64), zigzag, "right"
    )
    data = (np.repeat(zigzag, lengths) >> _varint_shifts(lengths)).astype(
        np.uint8
    ) | 128
    offsets = arrays.lengths_to_offsets(lengths)
    data[offsets[1:] - 1] &= 127
    return arrays.to_binary_array(
        data, offsets[arrays.lengths_to_offsets(sizes) * len(matrix)]
    )


def _decode_delta_varints(
    blobs: pa.Array, sizes: np.ndarray, n_columns: int
) -> np.ndarray:
    data, _ = arrays.flatten_binary_array(blobs)
    offsets = np.append(0, np.flatnonzero(data < 128) + 1)
    payload_bits = (data & 127).astype(np.uint64) << _varint_shifts(np.diff(offsets))
    zigzag = np.add.reduceat(payload_bits, offsets[:-1])
    deltas = (zigzag >> 1 ^ -(zigzag & 1)).view(np.int64).reshape(-1, n_columns)
    prefix_sums = np.cumsum(deltas, axis=0)
    run_starts = np.repeat(arrays.lengths_to_offsets(sizes)[:-1], sizes)
    return (prefix_sums - (prefix_sums - deltas)[run_starts]).T


def _varint_shifts(lengths: np.ndarray) -> np.ndarray:
    """Return the bit shift of each byte in varints of the given byte lengths."""
    return 7 * arrays.spans(np.zeros_like(lengths), lengths).astype(np.uint64)


def _compress(matrix: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress integers as little-endian varints, grouping each row's n-th bytes into a byte plane.

    The top bit of each byte is the continuation bit. Rows in ascending order are delta-encoded.
    """
    is_sorted = (matrix[:, 1:] >= matrix[:, :-1]).all(axis=1)
    planes = []
    for row, use_deltas in zip(matrix, is_sorted, strict=True):
        remaining = (np.diff(row, prepend=0) if use_deltas else row).view(np.uint64)
        while len(remaining):
            has_more = remaining > 127
            planes.append(remaining.astype(np.uint8) | has_more.view(np.uint8) << 7)
            remaining = remaining.compress(has_more) >> 7
    stream = compressor.compressobj(sum(map(len, planes)))
    chunks = [is_sorted.tobytes()]
    for plane in planes:
        chunks.append(stream.compress(plane))
        if len(plane) >= _ENTROPY_TABLE_MIN_BYTES:
            chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, stream.flush()])


def _decompress_into(
    matrix: np.ndarray, blob: bytes, decompressor: zstandard.ZstdDecompressor
) -> None:
    n_rows, size = matrix.shape
    data = np.frombuffer(decompressor.decompress(blob[n_rows:]), np.uint8)
    for row, use_deltas in zip(matrix, blob[:n_rows], strict=True):
        row[:], pending, shift = data[:size] & 127, np.flatnonzero(data[:size] > 127), 7
        data = data[size:]
        while len(pending):
            plane = data[: len(pending)]
            data = data[len(pending) :]
            row[pending] |= (plane & 127).astype(np.int64) << shift
            pending = pending.compress(plane > 127)
            shift = shift + 7
        if use_deltas:
            np.cumsum(row, out=row)
