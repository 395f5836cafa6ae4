"""Remove passages that occur in an earlier document, using a count-min sketch as a prefilter.

A window is a fixed number of consecutive words. Documents are hash-partitioned into blocks once, and
each block is read in three passes:

1. Build a count-min sketch of the block's windows. The sketches are merged, and each block receives
   its candidate duplicates. The sketch never underestimates, so there are no false negatives.
2. Shuffle the words of only the candidate windows, once per distinct window, for exact comparison.
3. Remove the windows that were found in a document with a smaller id.

A sketch is only selective while it has more counters than there are windows. It therefore grows with
the corpus, in fixed-size shards that are merged and queried in place and never broadcast.
"""

import math
from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from weighbridge.functions.columns import named
from weighbridge.llm import arrays
from weighbridge.llm.parcels import (
    MESSAGE_SCHEMA,
    UnpackedRecords,
    pack_merged_group,
    tree_merge,
    pack_messages,
    unpack_messages,
)
from weighbridge.llm.texts import Words, estimate_num_blocks

# A shard has 2**20 lines, each with 16 counters in each of the sketch's 3 rows. A window's
# address encodes its shard, its line and its counter index in every row.
_LINE_BITS = 20
_COUNTER_BITS = 4
_SKETCH_ROWS = 3
_ADDRESS_BITS = _LINE_BITS + _SKETCH_ROWS * _COUNTER_BITS
_BLOCKS_PER_SHARD = 3

# Windows are partitioned by the minimum hash of their n-grams of this length, co-locating duplicates.
_ANCHOR_WORDS = 5


def remove_duplicate_substrings(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Returns every row with the deduplicated ``text``, the original word count ``n_words`` and
    ``n_removed``. Windows are matched against the original input and compared word by word, not by
    hash. Each word is removed with its trailing whitespace; all other bytes are preserved. Null
    texts, texts shorter than a window and texts with only internal repetition are unchanged. Rows
    with the same id are not deduplicated against each other, and null ids sort last. Texts are never
    split or truncated, regardless of length.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    n_blocks = estimate_num_blocks(docs)
    sketch_params = {
        "window": window,
        "n_shards": math.ceil(n_blocks / _BLOCKS_PER_SHARD),
    }
    passthrough_cols = docs.drop("text", "n_words", "n_removed").columns
    rows = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).alias("block"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"),
        F.col("text").cast("string"),
        F.struct(*map(named, passthrough_cols)).alias("rest"),
    )
    schema = (
        rows.select("rest", "text")
        .schema.add("n_words", "long")
        .add("n_removed", "long")
    )

    blocks = rows.groupBy("block")
    sketches = blocks.applyInArrow(
        lambda block: _build_sketch(block, **sketch_params), MESSAGE_SCHEMA
    )
    candidates = _tree_reduce_with_replies(
        sketches, n_blocks, _find_repeated_addresses, _merge_sketches
    )
    passages = blocks.cogroup(candidates.groupBy("receiver")).applyInArrow(
        partial(_emit_candidate_windows, n_groups=n_blocks, **sketch_params),
        MESSAGE_SCHEMA,
    )
    duplicates = _tree_reduce_with_replies(
        passages,
        n_blocks,
        lambda group: _find_exact_duplicates(group, window),
        lambda group: _keep_earliest_passages(group, window),
    )
    deduplicated = blocks.cogroup(duplicates.groupBy("receiver")).applyInArrow(
        partial(
            _remove_duplicate_windows, window=window, schema=to_arrow_schema(schema)
        ),
        schema,
    )
    original_cols = docs.drop("n_words", "n_removed").columns
    flattened = deduplicated.select("rest.*", "text", "n_words", "n_removed")
    return flattened.select(*map(named, original_cols), "n_words", "n_removed")


def _tree_reduce_with_replies(
    messages: DataFrame, n_blocks: int, reply_fn: Callable, merge_fn: Callable
) -> DataFrame:
    """Tree-merge messages and union the replies from every level.

    A duplicate within a subset of blocks is also a global duplicate, so each level can reply early.
    """
    merged, levels = tree_merge(messages, n_blocks, merge_fn)
    replies = [
        level.applyInArrow(reply_fn, MESSAGE_SCHEMA)
        for level in [*levels, merged.groupBy("receiver")]
    ]
    return reduce(lambda acc, df: acc.union(df), replies)


class _DocumentBlock:
    """A block's documents, sorted by id. A window is identified by the position of its first word."""

    def __init__(self, rows: pa.Table, window: int) -> None:
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.words = Words(self.rows["text"].combine_chunks())
        self.doc_ids = np.repeat(arrays.numbers(self.rows["doc_id"]), self.words.counts)
        encoded = self.words.strings.dictionary_encode()
        self.word_ids = encoded.indices.to_numpy()
        self._word_hashes = arrays.hash_strings(encoded.dictionary)[self.word_ids]
        n_windows = np.maximum(self.words.counts - window + 1, 0)
        self.places = arrays.spans(self.words.bounds[:-1], n_windows)
        self.hashes = self.phrase_hashes(window)[self.places]

    def phrase_hashes(self, length: int) -> np.ndarray:
        """Return the hash of the ``length``-word n-gram starting at each position."""
        size = max(len(self._word_hashes) - length + 1, 0)
        return arrays.hash_rows(
            *[self._word_hashes[i : i + size] for i in range(length)]
        )

    def addresses(self, n_shards: int) -> np.ndarray:
        return self.hashes % (n_shards << _ADDRESS_BITS)


def _build_sketch(rows: pa.Table, window: int, n_shards: int) -> pa.Table:
    """Build a block's sparse sketch: its distinct addresses and their counts, capped at 2."""
    block = _DocumentBlock(rows, window)
    addresses, counts = np.unique(block.addresses(n_shards), return_counts=True)
    columns = [np.full_like(counts, block.number), addresses, np.minimum(counts, 2)]
    return pack_messages(block.number, addresses >> _ADDRESS_BITS, columns)


def _merge_sketches(sketches: pa.Table) -> pa.Table:
    """Sum sparse sketches, keeping one block per address. Blocks that share one are already notified."""
    blocks, addresses, counts = unpack_messages(sketches, 3).columns
    addresses, first_indices, inverse = np.unique(
        addresses, return_index=True, return_inverse=True
    )
    return pack_merged_group(
        sketches,
        [blocks[first_indices], addresses, 1 + (np.bincount(inverse, counts) > 1)],
    )


def count_min(addresses: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Add ``counts`` to one shard's counters and return the count-min estimate for each address."""
    lines = (addresses % (1 << _ADDRESS_BITS)) >> (_SKETCH_ROWS * _COUNTER_BITS)
    estimates = np.full(len(addresses), np.iinfo(np.uint32).max, np.uint32)
    for row in range(_SKETCH_ROWS):
        cells = (addresses >> (row * _COUNTER_BITS)) % (1 << _COUNTER_BITS)
        cells += lines << _COUNTER_BITS
        counters = np.zeros(1 << (_LINE_BITS + _COUNTER_BITS), np.uint32)
        np.add.at(counters, cells, counts.astype(np.uint32))
        np.minimum(estimates, counters[cells], out=estimates)
    return estimates


def _find_repeated_addresses(sketches: pa.Table) -> pa.Table:
    """Merge one shard of the sketches and send each block its addresses with an estimate above 1."""
    blocks, addresses, counts = unpack_messages(sketches, 3).columns
    is_repeated = count_min(addresses, counts) > 1
    return _pack_by_block(blocks[is_repeated], addresses[is_repeated])


def _emit_candidate_windows(
    rows: pa.Table, repeated: pa.Table, *, window: int, n_shards: int, n_groups: int
) -> pa.Table:
    """Emit the block's first occurrence of each candidate window, partitioned by its anchor.

    The anchor is the window's minimizer: its n-gram with the smallest hash. Adjacent windows usually
    share an anchor, in which case they are coalesced into a single passage.
    """
    block = _DocumentBlock(rows, window)
    (addresses,) = unpack_messages(repeated, 1).columns
    positions = block.places[arrays.is_in(block.addresses(n_shards), addresses)]
    positions = positions[
        _is_first_occurrence(_factorize_windows(block.word_ids, positions, window))
    ]

    anchor_length = min(_ANCHOR_WORDS, window)
    ngram_hashes = block.phrase_hashes(anchor_length)
    anchors = ngram_hashes[positions]
    for shift in range(1, window - anchor_length + 1):
        np.minimum(anchors, ngram_hashes[positions + shift], out=anchors)
    groups = anchors % n_groups

    run_offsets = arrays.run_offsets(
        groups, block.doc_ids[positions], positions - np.arange(len(positions))
    )
    order = np.argsort(groups[run_offsets[:-1]], kind="stable")
    run_starts = run_offsets[:-1][order]
    n_windows = np.diff(run_offsets)[order]
    passage_starts = positions[run_starts]
    passages = block.words.phrases(passage_starts, n_windows + window - 1)
    columns = [
        np.full_like(passage_starts, block.number),
        block.doc_ids[passage_starts],
        passage_starts,
        n_windows,
    ]
    return pack_messages(block.number, groups[run_starts], columns, passages)


def _find_exact_duplicates(passages: pa.Table, window: int) -> pa.Table:
    """Send each block the positions of its windows that also occur in a document with a smaller id."""
    records = unpack_messages(passages, 4)
    blocks, _, passage_starts, n_windows = records.columns
    is_duplicate = _flag_duplicate_windows(records, window)
    positions = arrays.spans(passage_starts, n_windows)
    return _pack_by_block(
        np.repeat(blocks, n_windows)[is_duplicate], positions[is_duplicate]
    )


def _keep_earliest_passages(passages: pa.Table, window: int) -> pa.Table:
    """Forward only passages with at least one window that could still be the earliest occurrence."""
    records = unpack_messages(passages, 4)
    n_windows = records.columns[3]
    lengths = records.columns[3] + window - 1
    starts = arrays.lengths_to_offsets(n_windows)[:-1]
    keep_mask = np.logical_or.reduceat(
        ~_flag_duplicate_windows(records, window), starts
    )
    words = records.words.phrases(
        arrays.lengths_to_offsets(lengths)[:-1][keep_mask], lengths[keep_mask]
    )
    return pack_merged_group(passages, records.columns[:, keep_mask], words)


def _flag_duplicate_windows(passages: UnpackedRecords, window: int) -> np.ndarray:
    _, doc_ids, _, n_windows = passages.columns
    word_ids = passages.words.strings.dictionary_encode().indices.to_numpy()
    starts = arrays.spans(
        arrays.lengths_to_offsets(n_windows + window - 1)[:-1], n_windows
    )
    return _occurs_in_earlier_doc(
        _factorize_windows(word_ids, starts, window), np.repeat(doc_ids, n_windows)
    )


def _pack_by_block(blocks: np.ndarray, values: np.ndarray) -> pa.Table:
    order = np.argsort(blocks, kind="stable")
    return pack_messages(0, blocks[order], [values[order]])


def _remove_duplicate_windows(
    rows: pa.Table, repeats: pa.Table, *, window: int, schema: pa.Schema
) -> pa.Table:
    """Remove windows that occur in an earlier document, whether in this block or another."""
    block = _DocumentBlock(rows, window)
    words = block.words
    is_remote_duplicate = np.zeros(len(words.starts), bool)
    is_remote_duplicate[unpack_messages(repeats, 1).columns[0]] = True
    sorted_hashes = np.sort(block.hashes)
    has_repeated_hash = arrays.is_in(
        block.hashes, sorted_hashes[~arrays.run_start_mask(sorted_hashes)]
    )
    positions = block.places[has_repeated_hash | is_remote_duplicate[block.places]]
    window_ids = _factorize_windows(block.word_ids, positions, window)
    id_is_remote_duplicate = is_remote_duplicate[
        positions[_is_first_occurrence(window_ids)]
    ]
    positions = positions[
        id_is_remote_duplicate[window_ids]
        | _occurs_in_earlier_doc(window_ids, block.doc_ids[positions])
    ]

    removed_indices = np.flatnonzero(
        _span_coverage_mask(len(words.starts), positions, positions + window)
    )
    n_removed = np.diff(np.searchsorted(removed_indices, words.bounds))
    next_starts = np.append(words.starts, len(words.data))[removed_indices + 1]
    ends = np.minimum(next_starts, np.repeat(words.text_bounds[1:], n_removed))
    starts = words.starts[removed_indices]
    cumulative_bytes_removed = arrays.lengths_to_offsets(ends - starts)[
        arrays.lengths_to_offsets(n_removed)
    ]
    retained_bytes = words.data[~_span_coverage_mask(len(words.data), starts, ends)]
    deduplicated = arrays.to_binary_array(
        retained_bytes, words.text_bounds - cumulative_bytes_removed
    )
    texts = pc.if_else(
        n_removed > 0,
        deduplicated.cast(pa.binary()).view(pa.string()),
        block.rows["text"],
    )
    return pa.table([block.rows["rest"], texts, words.counts, n_removed], schema=schema)


def _factorize_windows(
    word_ids: np.ndarray, positions: np.ndarray, window: int
) -> np.ndarray:
    """Assign ids to the windows at ``positions`` by exact content, in order of first appearance."""
    if not len(positions):
        return positions
    windows = np.lib.stride_tricks.sliding_window_view(word_ids, window)[positions]
    key_type = pa.binary(window * word_ids.itemsize)
    keys = pa.Array.from_buffers(
        key_type, len(positions), [None, pa.py_buffer(windows.ravel())]
    )
    return arrays.numbers(keys.dictionary_encode().indices)


def _is_first_occurrence(window_ids: np.ndarray) -> np.ndarray:
    return arrays.run_start_mask(np.maximum.accumulate(window_ids))


def _occurs_in_earlier_doc(window_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = doc_ids[_is_first_occurrence(window_ids)]
    np.minimum.at(min_doc_ids, window_ids, doc_ids)
    return doc_ids > min_doc_ids[window_ids]


def _span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by any span. Starts must be unique, as must ends."""
    deltas = np.zeros(size + 1, np.int8)
    deltas[starts] = 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
