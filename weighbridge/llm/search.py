"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are hash-partitioned into blocks, and each (query block, candidate block) pair
is processed in one task. The task builds an inverted index of its candidates. For each query, it
accumulates the weighted postings into a dense score array and selects the top k; Spark then merges
the per-block results. Neither side is broadcast, so both can be arbitrarily large.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weighbridge.llm import arrays
from weighbridge.session import IntSetting
from weighbridge.sources.workspace import checkpoint_dataframe

# Number of candidate postings that a task holds in memory at once.
POSTINGS_PER_BLOCK = IntSetting("spark.weighbridge.llm.blockPostings", 1 << 19)

_MIN_BLOCK_ROWS = 2_000
_INT64_INFO = np.iinfo(np.int64)


def quantise_to_sparse(vector: Column, scale: int = 256) -> Column:
    """Convert a dense vector to a sparse vector of ``floor(scale * x)``, using positions as terms.

    Returns null if the vector is null or has a null, NaN or infinite component.
    """

    def to_entry(value: Column, position: Column) -> Column:
        weight = F.floor(value.cast("double") * scale)
        return F.struct(position.alias("term"), weight.alias("weight"))

    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return F.when(
        is_finite, F.filter(F.transform(vector, to_entry), lambda e: e["weight"] != 0)
    )


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need an integer ``vec_id`` and a sparse ``vector``: an array of structs with integer
    ``term`` and ``weight`` fields. Other columns are ignored. A query never matches its own id, and
    ties are broken by the smaller id. Empty vectors and candidates with no term in common with the
    query score 0. Rows with a null id or vector, and entries containing a null, are dropped. Rows are
    deduplicated by id, keeping the smallest vector. Scores are clamped to the int64 range.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = candidates.sparkSession
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    n_query_blocks = _choose_num_blocks(queries, 1)
    n_candidate_blocks = _choose_num_blocks(
        candidates, spark.sparkContext.defaultParallelism
    )

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_block_col: str,
        n_other_blocks: int,
    ):
        df = df.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
        )
        df = df.withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
        )
        return df.groupBy("query_block", "block")

    matches = (
        group_by_block_pair(
            queries, "query_block", n_query_blocks, "block", n_candidate_blocks
        )
        .cogroup(
            group_by_block_pair(
                candidates, "block", n_candidate_blocks, "query_block", n_query_blocks
            )
        )
        .applyInArrow(
            partial(_search_block, k=k), "query_id long, vec_id long, score long"
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    entries = F.filter(
        "vector", lambda e: e["term"].isNotNull() & e["weight"].isNotNull()
    )
    vector_struct = F.struct(
        *[entries[name].cast("array<long>").alias(name) for name in ("term", "weight")]
    )
    valid_df = df.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
    deduplicated_df = valid_df.groupBy("vec_id").agg(
        F.min(vector_struct).alias("vector")
    )
    return checkpoint_dataframe(
        deduplicated_df.select(F.col("vec_id").cast("long"), "vector.*")
    )


def _choose_num_blocks(df: DataFrame, target_blocks: int) -> int:
    n_rows, n_postings = df.agg(F.count("*"), F.sum(F.size("term") + 1)).first()
    min_blocks = math.ceil((n_postings or 1) / POSTINGS_PER_BLOCK.read(df.sparkSession))
    return max(min_blocks, min(target_blocks, n_rows // _MIN_BLOCK_ROWS))


def _search_block(queries: pa.Table, candidates: pa.Table, *, k: int) -> pa.Table:
    query_ids, query_offsets, query_terms, query_weights = _to_csr_arrays(queries)
    ids, offsets, terms, weights = _to_csr_arrays(candidates)
    if (
        _max_abs_row_sum(query_weights, query_offsets)
        * _max_abs_row_sum(weights, offsets)
        >= 2.0**62
    ):
        weights = weights.astype(object)

    order = np.argsort(terms, kind="stable")
    row_indices = np.repeat(np.arange(len(ids)), np.diff(offsets))[order]
    terms, weights = terms[order], weights[order]
    postings = {
        int(terms[start]): (row_indices[start:end], weights[start:end])
        for start, end in pairwise(arrays.run_offsets(terms))
    }

    results = [np.zeros((3, 0), np.int64)]
    for query_id, (start, end) in zip(query_ids, pairwise(query_offsets), strict=True):
        scores = np.zeros(len(ids), weights.dtype)
        entries = query_terms[start:end].tolist(), query_weights[start:end].tolist()
        for term, weight in zip(*entries, strict=True):
            if term in postings:
                np.add.at(scores, postings[term][0], weight * postings[term][1])
        not_self = ids != query_id
        scores = (
            scores[not_self].clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        )
        top_indices = _select(scores, k)
        results.append(
            np.stack(
                [
                    np.full(len(top_indices), query_id),
                    ids[not_self][top_indices],
                    scores[top_indices],
                ]
            )
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_csr_arrays(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the sorted ids and their vectors in CSR form: row offsets, terms and weights."""
    table = table.sort_by("vec_id")
    terms = table["term"].combine_chunks()
    weights = table["weight"].combine_chunks()
    offsets = arrays.lengths_to_offsets(arrays.numbers(terms.value_lengths()))
    fields = map(arrays.numbers, (terms.flatten(), weights.flatten()))
    return arrays.numbers(table["vec_id"]), offsets, *fields


def _max_abs_row_sum(weights: np.ndarray, offsets: np.ndarray) -> float:
    """Return an upper bound on the sum of absolute weights in any row."""
    return np.abs(weights.astype(float)).max(initial=0) * np.diff(offsets).max(
        initial=0
    )


def _select(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the unsorted indices of the ``k`` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    return np.append(
        np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)
    )[:k]
