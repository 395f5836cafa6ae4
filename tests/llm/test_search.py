"""Tests comparing top-k search with brute-force scoring of all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows
from weighbridge.llm import jobs, jobs_sql
from weighbridge.llm.search import quantise_to_sparse, top_k
from weighbridge.sources.tables import create_small_dataframe


def create_vectors_df(spark, rows):
    dense_df = create_small_dataframe(spark, rows, "vec_id long, dense array<double>")
    sparse_df = dense_df.withColumn("vector", quantise_to_sparse(F.col("dense")))
    return with_conflicting_columns(sparse_df, ["block", "score", "term", "v"])


def brute_force(rows, k):
    valid_vectors = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for query_id, query in valid_vectors.items():
        scores = {
            vec_id: max(
                -(2**63), min(2**63 - 1, sum(map(math.prod, zip(query, vector))))
            )
            for vec_id, vector in valid_vectors.items()
            if vec_id != query_id
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda i: (-scores[i], i))[:k], 1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


def test_matches_brute_force_with_ties_and_edge_case_vectors(spark, small_blocks):
    rng = random.Random(0)
    dense = [rng.choices([0, 0, 0.5, -0.25, 0.001, -0.001], k=9) for _ in range(99)]
    edge_cases = [
        None,
        [],
        [0.0] * 9,
        [1.0],
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e9] * 9,
        [2e9, 1.0],
    ]
    rows = [
        *enumerate([*dense, *edge_cases, *[dense[0]] * 50], -20),
        (None, dense[1]),
        (-20, dense[0]),
    ]
    vectors_df = create_vectors_df(spark, rows)
    assert_same_rows(
        top_k(vectors_df, vectors_df, 3).collect(), list(brute_force(rows, 3))
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0])], [(1, [1.0]), (2, [-1.0]), (3, [0.0, 1.0])]]
)
def test_handles_fewer_than_k_candidates(spark, rows):
    vectors_df = create_vectors_df(spark, rows)
    assert_same_rows(
        top_k(vectors_df, vectors_df).collect(), list(brute_force(rows, 5))
    )


def test_job_on_sample_tables(spark, sample):
    sample.assert_states(
        jobs.nearest_vectors(spark, sample.path), jobs_sql.NEAREST_VECTORS_SQL
    )
