"""Train an n-gram language model on a whole corpus, and score texts with it.

The model interpolates all orders with absolute discounting, down to unigrams with add-0.5
smoothing. Nothing is pruned, so it grows with the corpus. It is sharded into tries by a hash of
each n-gram's first two words. Lookups are shuffled to the shards instead of broadcasting the model:
a block sends one request per distinct n-gram, and a single trie traversal resolves all of that
n-gram's prefixes.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.llm import arrays, ngram_trie, vocabulary
from weighbridge.llm.ngram_trie import NO_WORD, PROBABILITY_CODEBOOK, Trie
from weighbridge.llm.parcels import (
    MAX_FAN_IN,
    MESSAGE_SCHEMA,
    split_batches,
    tree_merge,
    pack_messages,
    unpack_messages,
)
from weighbridge.llm.texts import estimate_num_blocks
from weighbridge.llm.vocabulary import TokenBlock
from weighbridge.sources.tables import create_small_dataframe
from weighbridge.sources.workspace import new_folder, qualify_path

_BLOCKS_PER_TRIE = 2
_BLOCKS_PER_WORD_SHARD = 4
_NGRAM_BATCH_SIZE = 1 << 19
_SUMMARY_SCHEMA = (
    "order int, n_tries long, n_word_shards long, n_tokens long, n_words long"
)
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class LanguageModel:
    """Metadata of a saved model: location, order, shard counts, token count and vocabulary size."""

    folder: str
    order: int
    n_tries: int
    n_word_shards: int
    n_tokens: int = 0
    n_words: int = 0

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the model that ``train`` saved to ``folder``."""
        return cls(
            qualify_path(spark, folder),
            *spark.read.parquet(f"{folder}/summary").first(),
        )

    def trie_path(self, trie_id: int) -> str:
        return f"{self.folder}/tries/{trie_id}.trie"


def train(
    docs: DataFrame, order: int = 3, discount: float = 0.9, folder: str | None = None
) -> LanguageModel:
    """Count the n-grams in all rows and save the model to a new ``folder`` shared by the executors.

    Tokens are words with ASCII letters lowercased, plus one end-of-text token, which also serves as
    the context of a text's first word. A null or empty text contains only that token. Duplicate
    rows are each counted. A model trained on no rows assigns probability 1 to every text.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            "The order must be at least 2, and the discount between 0 and 1."
        )
    spark = docs.sparkSession
    n_blocks = estimate_num_blocks(docs)
    model = LanguageModel(
        folder=qualify_path(spark, folder or new_folder(spark, "language-model")),
        order=order,
        n_tries=math.ceil(n_blocks / _BLOCKS_PER_TRIE),
        n_word_shards=math.ceil(n_blocks / _BLOCKS_PER_WORD_SHARD),
    )

    def merge_counts(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        (trie_id, salt), totals = [part.as_py() for part in key], _merge_ngram_counts(
            batches, order
        )
        yield from pack_messages(
            salt, np.full(totals.shape[1], trie_id), totals
        ).to_batches()

    def build_trie(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        trie_id = key[0].as_py()
        totals = _merge_ngram_counts(batches, order)
        ngram_trie.write(
            model.trie_path(trie_id), totals[:order], *totals[order:], discount
        )
        word_ids, n_successors = np.unique(
            totals[0, arrays.run_start_mask(*totals[:2])], return_counts=True
        )
        yield from vocabulary.pack_successor_counts(
            trie_id, word_ids, n_successors, model.n_word_shards
        ).to_batches()

    blocks = vocabulary.group_into_token_blocks(docs, n_blocks)
    word_counts = vocabulary.word_counts(blocks, model.n_word_shards)
    vocab = vocabulary.build_vocabulary(word_counts, n_blocks)
    n_replicas = math.ceil(n_blocks / MAX_FAN_IN.read(spark))
    word_responses = vocabulary.look_up_words(
        word_counts, vocab, model.n_word_shards, n_replicas
    )
    ngram_counts = blocks.cogroup(word_responses.groupBy("receiver")).applyInArrow(
        partial(_count_ngrams, model=model), MESSAGE_SCHEMA
    )
    ngram_counts, _ = tree_merge(ngram_counts, n_blocks, merge_counts)
    # Send an empty message to every shard so that each one writes a file.
    empty_messages = spark.range(model.n_tries).selectExpr(
        "id receiver", "0L sender", "0L size"
    )
    ngram_counts = ngram_counts.unionByName(empty_messages, allowMissingColumns=True)
    successor_counts = ngram_counts.groupBy("receiver").applyInArrow(
        build_trie, MESSAGE_SCHEMA
    )
    vocab = vocabulary.with_backoff_weights(
        vocab, successor_counts, model.n_tries, discount
    )
    with _eager_shuffle_cleanup(spark):
        vocab.write.parquet(f"{model.folder}/words")

    saved_vocab = spark.read.parquet(f"{model.folder}/words")
    n_tokens, n_words = saved_vocab.agg(F.sum("n_tokens"), F.sum("size")).first()
    model = replace(model, n_tokens=n_tokens or 0, n_words=n_words or 0)
    create_small_dataframe(spark, [astuple(model)[1:]], _SUMMARY_SCHEMA).write.parquet(
        f"{model.folder}/summary"
    )
    return model


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return only ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the whole text, and ``base_score`` is the same using only
    exact unigram counts. Out-of-vocabulary words are treated as a single word with count 0. A null
    text is scored as empty, and rows with duplicate or null ids each get their own result.
    """
    spark = docs.sparkSession
    n_blocks = estimate_num_blocks(docs)
    n_replicas = max(
        n_blocks // (model.n_tries * _BLOCKS_PER_TRIE),
        math.ceil(n_blocks / MAX_FAN_IN.read(spark)),
    )

    def look_up_ngrams(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        trie = Trie(model.trie_path(key[0].as_py()), model.order)
        for batch in split_batches(batches, _NGRAM_BATCH_SIZE):
            requests = unpack_messages(batch, model.order)
            yield from pack_messages(
                key[0].as_py(), requests.senders, trie.codes(requests.columns)
            ).to_batches()

    blocks = vocabulary.group_into_token_blocks(docs, n_blocks)
    vocab = spark.read.parquet(f"{model.folder}/words")
    word_counts = vocabulary.word_counts(blocks, model.n_word_shards)
    # Word and n-gram responses are co-partitioned, so their union needs no extra shuffle.
    partitioning = int(spark.conf.get("spark.sql.shuffle.partitions")), "receiver"
    word_responses = vocabulary.look_up_words(
        word_counts, vocab, model.n_word_shards, n_replicas
    )
    word_responses = word_responses.repartition(*partitioning)
    ngram_responses = (
        blocks.cogroup(word_responses.groupBy("receiver"))
        .applyInArrow(partial(_build_ngram_requests, model=model), MESSAGE_SCHEMA)
        .withColumn("copy", F.col("sender") % n_replicas)
        .groupBy("receiver", "copy")
        .applyInArrow(look_up_ngrams, MESSAGE_SCHEMA)
        .repartition(*partitioning)
    )
    responses = word_responses.withColumn("of_words", F.lit(True)).union(
        ngram_responses.withColumn("of_words", F.lit(False))
    )
    return blocks.cogroup(responses.groupBy("receiver")).applyInArrow(
        partial(_score_block, model=model),
        "doc_id long, n_tokens long, n_known long, base_score double, score double",
    )


class _BlockNgrams:
    """The n-grams of a block: one per token, starting at the preceding token."""

    def __init__(
        self, parcels: pa.Table, word_facts: pa.Table, model: LanguageModel
    ) -> None:
        self.block = block = TokenBlock(parcels, model.n_word_shards)
        word_ids, self.word_counts, self.back_offs = unpack_messages(
            word_facts, 3
        ).columns
        self.tokens_after = -arrays.spans(1 - block.sizes, block.sizes)
        # Block-local ranks preserve the order of the ids, and several fit into one sort key.
        self.ids, ranks = np.unique(np.append(word_ids, NO_WORD), return_inverse=True)
        self.counts_by_rank = np.zeros_like(self.ids)
        self.counts_by_rank[ranks[:-1]] = self.word_counts
        ranks = ranks[block.tokens]
        ngrams = [np.roll(ranks, 1)]
        for shift in range(model.order - 1):
            has_next = (ngrams[-1] != NO_WORD) & (self.tokens_after >= shift)
            ngrams.append(np.where(has_next, np.roll(ranks, -shift), NO_WORD))
        trie_ids = (
            arrays.hash_rows(self.ids[ngrams[0]], self.ids[ngrams[1]]) % model.n_tries
        )
        self._rows = [trie_ids, *ngrams]

    def distinct(self) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Return the trie id, word ranks and count of each distinct n-gram, sorted by trie id."""
        (trie_ids, *ranks), counts = arrays.count_distinct_rows(*self._rows)
        return trie_ids, ranks, counts

    def places(self) -> np.ndarray:
        """Return the index of each token's n-gram in the output of ``distinct``."""
        return np.unique(arrays.pack_sort_keys(*self._rows), return_inverse=True)[1]


def _count_ngrams(
    parcels: pa.Table, word_facts: pa.Table, *, model: LanguageModel
) -> pa.Table:
    ngrams = _BlockNgrams(parcels, word_facts, model)
    trie_ids, ranks, counts = ngrams.distinct()
    columns = [*map(ngrams.ids.take, ranks), counts, ngrams.counts_by_rank[ranks[0]]]
    return pack_messages(ngrams.block.number, trie_ids, columns)


def _merge_ngram_counts(batches: Batches, order: int) -> np.ndarray:
    """Merge n-gram counts incrementally, so memory use scales with the distinct n-grams."""

    def sum_counts(chunks: list[np.ndarray]) -> np.ndarray:
        rows = np.hstack(chunks)
        rows = rows.take(arrays.argsort_rows(*rows[:order]), axis=1)
        offsets = arrays.run_offsets(*rows[:order])
        distinct = rows.take(offsets[:-1], axis=1)
        distinct[order] = np.diff(arrays.lengths_to_offsets(rows[order])[offsets])
        return distinct

    chunks = [np.zeros((order + 2, 0), np.int64)]
    for batch in split_batches(batches, _NGRAM_BATCH_SIZE):
        if sum(chunk.shape[1] for chunk in chunks) > 2 * max(
            chunks[0].shape[1], _NGRAM_BATCH_SIZE
        ):
            chunks = [sum_counts(chunks)]
        chunks.append(unpack_messages(batch, order + 2).columns)
    return sum_counts(chunks)


def _build_ngram_requests(
    parcels: pa.Table, word_facts: pa.Table, *, model: LanguageModel
) -> pa.Table:
    ngrams = _BlockNgrams(parcels, word_facts, model)
    trie_ids, ranks, _ = ngrams.distinct()
    return pack_messages(
        ngrams.block.number, trie_ids, list(map(ngrams.ids.take, ranks))
    )


def _score_block(
    parcels: pa.Table, facts: pa.Table, *, model: LanguageModel
) -> pa.Table:
    ngrams = _BlockNgrams(parcels, facts.filter(facts["of_words"]), model)
    codes = unpack_messages(
        facts.filter(pc.invert(facts["of_words"])), 2 * model.order - 3
    ).columns
    tokens = ngrams.block.tokens
    codes = [
        np.roll(ngrams.back_offs[tokens], 1),
        *codes.astype(np.uint8).take(ngrams.places(), 1),
    ]
    word_counts = ngrams.word_counts[tokens]
    unigram_probs = (word_counts + 0.5) / (model.n_tokens + 0.5 * (model.n_words + 1))
    probs = unigram_probs.copy()
    for shift, (backoff_codes, prob_codes) in enumerate(
        zip(codes[::2], codes[1::2], strict=True)
    ):
        starts = np.flatnonzero(ngrams.tokens_after >= shift)
        lower_order_term = (
            PROBABILITY_CODEBOOK[backoff_codes[starts]] * probs[starts + shift]
        )
        probs[starts + shift] = np.minimum(
            PROBABILITY_CODEBOOK[prob_codes[starts]] + lower_order_term, 1
        )

    doc_starts = arrays.lengths_to_offsets(ngrams.block.sizes)[:-1]
    return pa.table(
        {
            "doc_id": ngrams.block.doc_ids,
            "n_tokens": ngrams.block.sizes,
            "n_known": np.add.reduceat(word_counts > 0, doc_starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(unigram_probs), doc_starts),
            "score": np.add.reduceat(np.log10(probs), doc_starts),
        }
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files when it ends, not at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
