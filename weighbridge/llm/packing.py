"""Batch sequences of similar length, minimising padding for a given number of buckets.

Every sequence is padded to its bucket's length. Bucket lengths are chosen by dynamic programming
over the length histogram, and each bucket is then split into batches that fit a token budget.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.llm.ordering import with_hashed_row_number
from weighbridge.llm.texts import text_or_empty, split_words
from weighbridge.sources.tables import write_table
from weighbridge.sources.workspace import new_folder


def chunk_texts(docs: DataFrame, max_length: int = 2048) -> DataFrame:
    """Split documents into sequences of at most ``max_length`` words, without dropping any words.

    Returns only ``doc_id``, ``piece`` (zero-based), ``n_tokens`` and ``text``. A text that fits is
    unchanged; the words of a longer one are joined with spaces. A null text, or one without words,
    yields one sequence with zero tokens. Rows are chunked independently, regardless of their ids.
    """
    tokenized = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        split_words(text_or_empty()).alias("all"),
    )
    chunks = _chunk_array(F.col("all"), max_length)
    fits_in_one_chunk = F.size("all") <= max_length

    def build_sequence(tokens: Column) -> Column:
        text = F.when(fits_in_one_chunk, F.col("text")).otherwise(
            F.array_join(tokens, " ")
        )
        return F.struct(F.size(tokens).alias("n_tokens"), text.alias("text"))

    exploded = tokenized.select(
        "doc_id", F.posexplode_outer(F.transform(chunks, build_sequence))
    )
    return exploded.select("doc_id", F.col("pos").alias("piece"), "col.*")


def chunk_token_ids(docs: DataFrame, max_length: int = 2048) -> DataFrame:
    """Chunk encoded documents like ``chunk_texts``, with ``token_ids`` in place of ``text``."""
    chunks = _chunk_array(F.coalesce("token_ids", F.array()), max_length)
    exploded = docs.select(
        "doc_id", F.posexplode_outer(chunks).alias("piece", "token_ids")
    )
    return exploded.select(
        "doc_id", "piece", F.size("token_ids").alias("n_tokens"), "token_ids"
    )


def batch_by_length(
    sequences: DataFrame,
    n_buckets: int = 16,
    token_budget: int = 32_768,
    keys: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Add ``padded_length``, ``batch_id`` and ``batch_slot`` to sequences with ``n_tokens``.

    A batch holds as many sequences of one padded length as fit into ``token_budget``; only the last
    batch of each bucket may hold fewer. Batch ids and slots are contiguous and zero-based. Each
    bucket is ordered deterministically by a hash of ``keys``, and rows with duplicate or null keys
    each get their own slot. A length that is null or below 1 is treated as 1, and a length above
    the budget raises ``ValueError``.
    """
    if n_buckets < 1 or token_budget < 1:
        raise ValueError(
            "Batches need at least one bucket and a budget of at least one token."
        )
    materialised = write_table(
        sequences, new_folder(sequences.sparkSession, "sequences")
    )
    length = F.greatest(F.col("n_tokens"), F.lit(1))
    # Collects at most one row per length up to the budget, plus one for all longer sequences.
    histogram = dict(
        materialised.groupBy(F.least(length, F.lit(token_budget + 1))).count().collect()
    )
    if token_budget + 1 in histogram:
        raise ValueError(f"Cut the sequences to at most {token_budget} tokens first.")

    boundaries = optimal_buckets(histogram, n_buckets) or [token_budget]
    batch_offsets = [0]
    for lower, upper in zip([0, *boundaries], boundaries, strict=False):
        bucket_size = sum(
            count
            for seq_length, count in histogram.items()
            if lower < seq_length <= upper
        )
        batch_offsets.append(
            batch_offsets[-1] - (-bucket_size // (token_budget // upper))
        )

    padded_length = F.array_min(
        F.filter(F.lit(boundaries), lambda boundary: boundary >= length)
    )
    bucketed = materialised.withColumn("padded_length", padded_length)
    numbered = with_hashed_row_number(bucketed, "padded_length", keys, "batch_id")
    batch_offset_map = F.map_from_arrays(F.lit(boundaries), F.lit(batch_offsets[:-1]))
    batch_size_sql = f"({token_budget} DIV padded_length)"
    return numbered.withColumns(
        {
            "batch_id": batch_offset_map[F.col("padded_length")]
            + F.expr(f"batch_id DIV {batch_size_sql}"),
            "batch_slot": (F.col("batch_id") % F.expr(batch_size_sql)).cast("int"),
        }
    )


def optimal_buckets(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` padded lengths, in ascending order, that minimise total padding."""
    lengths = sorted(histogram)
    n_buckets = min(n_buckets, len(lengths))
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    # cost[k, j] is the minimum padded size of the j shortest lengths using at most k buckets.
    cost = np.full((n_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[:, 0] = 0
    best_start = np.zeros_like(cost)
    for end, length in enumerate(lengths, 1):
        candidate_costs = cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        best_start[1:, end], cost[1:, end] = candidate_costs.argmin(
            axis=1
        ), candidate_costs.min(axis=1)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = best_start[n_buckets + 1 - len(boundaries), end]
    return boundaries[::-1]


def _chunk_array(tokens: Column, max_length: int) -> Column:
    if max_length < 1:
        raise ValueError("A sequence must be allowed at least one token.")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(tokens), F.lit(1)), F.lit(max_length)
    )
    return F.transform(starts, lambda start: F.slice(tokens, start, max_length))
