"""Partition a corpus into token blocks, and build and query its sharded vocabulary.

The vocabulary grows with the corpus, so it is hash-partitioned by word and never broadcast. Each
block sends each distinct word to its shard only once, regardless of the word's frequency.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from weighbridge.llm import arrays
from weighbridge.llm.ngram_trie import CODE_OF_ONE, NO_WORD, quantise
from weighbridge.llm.parcels import (
    MESSAGE_SCHEMA,
    pack_merged_group,
    tree_merge,
    pack_messages,
    unpack_messages,
)
from weighbridge.llm.texts import BLOCK_BYTES, Words, slice_bounds, text_or_empty

# Words are lowercased, so this token cannot collide with a real word.
_END_TOKEN = b"END"


class TokenBlock:
    """A block's texts, dictionary-encoded as ``tokens`` that index into its distinct ``words``.

    Each text's tokens are its ASCII-lowercased words followed by an end token, and ``sizes`` holds
    the token count per text. The order of texts and words depends only on the block's content, and
    words are sorted by shard.
    """

    def __init__(self, messages: pa.Table, n_shards: int) -> None:
        self.number = messages["receiver"][0].as_py()
        records = unpack_messages(messages, 4)
        order = np.argsort(records.columns[0])
        starts = arrays.lengths_to_offsets(records.columns[3])[order]
        _, doc_ids, is_null, self.sizes = records.columns[:, order]
        self.doc_ids = pa.array(doc_ids, mask=is_null.astype(bool))
        encoded = records.words.strings.take(
            arrays.spans(starts, self.sizes)
        ).dictionary_encode()
        shards = arrays.hash_strings(encoded.dictionary) % n_shards
        shard_order = np.argsort(
            shards.astype(np.min_scalar_type(n_shards)), kind="stable"
        )
        self.words = encoded.dictionary.take(shard_order)
        self.shards = shards[shard_order]
        inverse_order = np.empty_like(shard_order)
        inverse_order[shard_order] = np.arange(len(shard_order))
        self.tokens = inverse_order.take(encoded.indices.to_numpy())


def group_into_token_blocks(docs: DataFrame, n_blocks: int) -> GroupedData:
    """Hash-partition the documents into groups that can each be loaded as a ``TokenBlock``."""
    keyed_docs = docs.select(
        F.xxhash64("doc_id", "text", F.col("doc_id").isNull()).alias("key"),
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )
    return keyed_docs.mapInArrow(
        partial(_partition_batches, n_blocks=n_blocks), MESSAGE_SCHEMA
    ).groupBy("receiver")


def word_counts(blocks: GroupedData, n_shards: int) -> DataFrame:
    """Return each block's word counts as messages addressed to the vocabulary shards."""

    def count_words(messages: pa.Table) -> pa.Table:
        block = TokenBlock(messages, n_shards)
        return pack_messages(
            block.number, block.shards, [np.bincount(block.tokens)], block.words
        )

    return blocks.applyInArrow(count_words, MESSAGE_SCHEMA)


def build_vocabulary(counts: DataFrame, n_blocks: int) -> DataFrame:
    """Build one message per shard with its words, counts, backoff codes and ``n_tokens``."""

    def merge_counts(messages: pa.Table) -> pa.Table:
        words, totals = _sum_word_counts(messages)
        return pack_merged_group(messages, [totals], words)

    def finalise_shard(messages: pa.Table) -> pa.Table:
        words, totals = _sum_word_counts(messages)
        codes = np.full(len(totals), CODE_OF_ONE)
        return _pack_vocabulary_shard(
            messages["receiver"][0].as_py(), words, totals, codes
        )

    merged, _ = tree_merge(counts, n_blocks, merge_counts)
    return merged.groupBy("receiver").applyInArrow(
        finalise_shard, f"{MESSAGE_SCHEMA}, n_tokens long"
    )


def look_up_words(
    counts: DataFrame, vocabulary: DataFrame, n_shards: int, n_replicas: int = 1
) -> DataFrame:
    """Return each word's id, corpus count and backoff code as messages to the requesting blocks.

    Out-of-vocabulary words get the id ``NO_WORD``. Each shard is replicated across ``n_replicas`` tasks.
    """

    def look_up_in_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        requested = unpack_messages(requests, 1)
        entries = unpack_messages(shard, 2)
        shard_id = (requests if len(requests) else shard)["receiver"][0].as_py()
        ranks = arrays.numbers(
            pc.index_in(requested.words.strings, entries.words.strings).fill_null(-1)
        )
        ids = np.where(ranks < 0, NO_WORD, ranks * n_shards + shard_id + 1)
        counts_and_codes = np.column_stack([entries.columns, [0, CODE_OF_ONE]])[
            :, ranks
        ]
        return pack_messages(shard_id, requested.senders, [ids, *counts_and_codes])

    group_keys = ["receiver"]
    if n_replicas > 1:
        group_keys.append("copy")
        vocabulary = vocabulary.withColumn(
            "copy", F.expr(f"explode(sequence(0L, {n_replicas - 1}))")
        )
        counts = counts.withColumn("copy", F.col("sender") % n_replicas)
    return (
        counts.groupBy(*group_keys)
        .cogroup(vocabulary.groupBy(*group_keys))
        .applyInArrow(look_up_in_shard, MESSAGE_SCHEMA)
    )


def pack_successor_counts(
    sender: int, ids: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.Table:
    """Pack each word's number of distinct successors into messages for ``with_backoff_weights``."""
    ranks, shards = np.divmod(ids - 1, n_shards)
    order = np.argsort(shards, kind="stable")
    return pack_messages(sender, shards[order], [ranks[order], counts[order]])


def with_backoff_weights(
    vocabulary: DataFrame, successors: DataFrame, n_senders: int, discount: float
) -> DataFrame:
    """Set each word's backoff weight to the probability mass discounted from its successors."""

    def merge_counts(messages: pa.Table) -> pa.Table:
        n_successors = np.bincount(*unpack_messages(messages, 2).columns).astype(
            np.int64
        )
        return pack_merged_group(
            messages, [np.flatnonzero(n_successors), n_successors[n_successors > 0]]
        )

    def update_shard(shard: pa.Table, messages: pa.Table) -> pa.Table:
        entries, (ranks, n_successors) = (
            unpack_messages(shard, 2),
            unpack_messages(messages, 2).columns,
        )
        counts = entries.columns[0]
        codes = quantise(
            discount * np.bincount(ranks, n_successors, len(counts)) / counts
        )
        return _pack_vocabulary_shard(
            shard["receiver"][0].as_py(), entries.words.strings, counts, codes
        )

    merged, _ = tree_merge(successors, n_senders, merge_counts)
    cogrouped = vocabulary.groupBy("receiver").cogroup(merged.groupBy("receiver"))
    return cogrouped.applyInArrow(update_shard, vocabulary.schema)


def _partition_batches(
    batches: Iterable[pa.RecordBatch], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(slice_bounds(batch["text"], BLOCK_BYTES.default)):
            order = np.argsort(arrays.numbers(batch["key"][start:end]) % n_blocks)
            keys, doc_ids, texts = batch[start:end].take(order).columns
            terminated_texts = pc.binary_join_element_wise(
                pc.ascii_lower(texts).cast(pa.binary()), _END_TOKEN, b" "
            )
            keys = arrays.numbers(keys)
            is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
            columns = [
                keys,
                arrays.numbers(doc_ids.fill_null(0)),
                is_null,
                Words(terminated_texts).counts,
            ]
            yield from pack_messages(
                0, keys % n_blocks, columns, terminated_texts
            ).to_batches()


def _sum_word_counts(messages: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Sum counts per word, most frequent first, so frequent words get small ids that compress well."""
    records = unpack_messages(messages, 1)
    encoded = records.words.strings.dictionary_encode()
    counts = np.bincount(encoded.indices.to_numpy(), records.columns[0]).astype(
        np.int64
    )
    order = np.argsort(-counts, kind="stable")
    return encoded.dictionary.take(order), counts[order]


def _pack_vocabulary_shard(
    shard_id: int, words: pa.Array, counts: np.ndarray, codes: np.ndarray
) -> pa.Table:
    message = pack_messages(
        shard_id, np.full(len(counts), shard_id), [counts, codes], words
    )
    return message.append_column("n_tokens", pa.array([counts.sum()]))
