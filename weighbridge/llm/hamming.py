"""Hamming-distance similarity join of 64-bit fingerprints, using a binary trie self-join.

The join traverses pairs of nodes, counts the mismatched bits in their prefixes, and prunes a pair
once that count exceeds the maximum distance. The trie is partitioned into subtrees of bounded size,
split deeper where fingerprints are dense. One task handles each pair of subtrees whose prefixes are
within the maximum distance.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.llm import arrays
from weighbridge.llm.components import find_roots
from weighbridge.session import BLOCK_ROWS, MIN_RANGE_ROWS

# These bound the sample used to partition the trie. It affects load balancing only, not results.
_MAX_SUBTREES = 65_536
_SAMPLES_PER_SUBTREE = 16
_PAIR_BATCH_SIZE = 1 << 15


def find_near_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all pairs within ``max_distance``.

    Each task reduces its pairs to a spanning forest, so a dense cluster of similar fingerprints
    produces few edges. The ``fingerprint`` column must be unique. The input is read several times.
    """
    starts, masks = _partition_into_subtrees(fingerprints)

    @F.arrow_udf("long")
    def get_subtree_id(values: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(starts, _to_uint64(values), "right") - 1)

    def replicate_subtree(table: pa.Table) -> pa.Table:
        subtree_id = table["subtree"][0].as_py()
        mismatches = np.bitwise_count(
            (starts ^ starts[subtree_id]) & masks & masks[subtree_id]
        )
        candidate_ids = np.flatnonzero(mismatches <= max_distance)
        packed = np.sort(_to_uint64(table["fingerprint"])).tobytes()
        return pa.table(
            {
                "low": np.minimum(candidate_ids, subtree_id),
                "high": np.maximum(candidate_ids, subtree_id),
                "is_high": candidate_ids < subtree_id,
                "leaves": [packed] * len(candidate_ids),
            }
        )

    return (
        fingerprints.select(
            "fingerprint", get_subtree_id("fingerprint").alias("subtree")
        )
        .groupBy("subtree")
        .applyInArrow(
            replicate_subtree, "low long, high long, is_high boolean, leaves binary"
        )
        .groupBy("low", "high")
        .applyInArrow(
            lambda subtrees: _find_subtree_edges(subtrees, max_distance),
            "a long, b long",
        )
    )


def find_near_pairs(
    leaves: np.ndarray, left: range, right: range, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the leaf pairs within ``max_distance`` under two trie nodes, as ``(2, n)`` arrays.

    The trie is implicit in the sorted ``leaves``: a node is the index range that shares a prefix.
    ``left`` must equal or precede ``right``.
    """
    stack = [(63, np.array([[left.start, left.stop, right.start, right.stop, 0]]).T)]
    while stack:
        bit, pairs = stack.pop()
        # Two single-leaf nodes can't branch any further, so compute their full distance directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        leaf_pairs = leaves[pairs[[0, 2]][:, is_leaf_pair]]
        distances = np.bitwise_count(leaf_pairs[0] ^ leaf_pairs[1])
        yield leaf_pairs[:, (distances > 0) & (distances <= max_distance)]

        a_start, a_end, b_start, b_end, mismatches = pairs[:, ~is_leaf_pair]
        prefixes = leaves[[a_start, b_start]] >> bit
        a_split, b_split = np.searchsorted(leaves, (prefixes | 1) << bit)
        children = np.hstack(
            [
                [a_start, a_split, b_start, b_split, mismatches],
                [a_split, a_end, b_split, b_end, mismatches],
                [a_start, a_split, b_split, b_end, mismatches + 1],
                [a_split, a_end, b_start, b_split, mismatches + 1],
            ]
        )
        a_start, a_end, b_start, b_end, mismatches = children
        is_valid = (a_start < a_end) & (b_start < b_end) & (a_start <= b_start)
        children = children[:, is_valid & (mismatches <= max_distance)]
        for offset in range(0, children.shape[1], _PAIR_BATCH_SIZE):
            stack.append(
                (max(bit - 1, 0), children[:, offset : offset + _PAIR_BATCH_SIZE])
            )


def _find_subtree_edges(subtrees: pa.Table, max_distance: int) -> pa.Table:
    parts = [
        np.frombuffer(p, np.uint64)
        for p in subtrees.sort_by("is_high")["leaves"].to_pylist()
    ]
    leaves = np.concatenate(parts)
    left = range(len(parts[0]))
    right = range(len(leaves) - len(parts[-1]), len(leaves))
    edges = np.zeros((2, 0), np.uint64)
    for pairs in find_near_pairs(leaves, left, right, max_distance):
        edges = np.hstack([edges, pairs]) if pairs.size else edges
        if edges.shape[1] > 2 * len(leaves):
            edges = np.array(find_roots(*edges))
    nodes, roots = find_roots(*edges.view(np.int64))
    return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _partition_into_subtrees(fingerprints: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each subtree's lower bound and prefix mask, in ascending order of lower bound."""
    spark = fingerprints.sparkSession
    count = fingerprints.count()
    rows_per_core = max(
        MIN_RANGE_ROWS.read(spark), count / spark.sparkContext.defaultParallelism
    )
    size = math.ceil(
        max(min(BLOCK_ROWS.read(spark), rows_per_core), count / _MAX_SUBTREES)
    )
    sample_df = fingerprints.select("fingerprint").sample(
        min(1.0, _SAMPLES_PER_SUBTREE / size), 1
    )
    sample = np.sort(_to_uint64(sample_df.toArrow()["fingerprint"]))

    def split_range(
        start: int, width: int, values: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        if len(values) <= _SAMPLES_PER_SUBTREE:
            yield start, 2**64 - width
        else:
            split_idx = np.searchsorted(values, np.uint64(start + width // 2))
            yield from split_range(start, width // 2, values[:split_idx])
            yield from split_range(start + width // 2, width // 2, values[split_idx:])

    starts, masks = np.array(list(split_range(0, 2**64, sample)), np.uint64).T.copy()
    return starts, masks


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return arrays.numbers(column).view(np.uint64)
