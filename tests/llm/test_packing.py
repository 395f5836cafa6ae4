"""Test length bucketing against exhaustive search, and check that batching is lossless."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows
from weighbridge.llm import jobs, packing
from weighbridge.sources.tables import create_small_dataframe


def padded_size(histogram, boundaries):
    return sum(
        n * min(x for x in boundaries if x >= length) for length, n in histogram.items()
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_buckets_minimize_padding(histogram, n_buckets):
    boundaries = packing.optimal_buckets(histogram, n_buckets)
    candidates = combinations(sorted(histogram), min(n_buckets, len(histogram)) - 1)
    assert len(boundaries) <= n_buckets
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, [*candidate, max(histogram)]) for candidate in candidates
    )


def assert_valid_batches(rows, n_buckets, token_budget):
    histogram = Counter(max(row.n_tokens or 0, 1) for row in rows)
    min_padded_size = padded_size(
        histogram, packing.optimal_buckets(histogram, n_buckets)
    )
    assert sum(row.padded_length for row in rows) == min_padded_size
    batches = defaultdict(list)
    partial_batch_counts = Counter()
    for row in rows:
        assert (row.n_tokens or 0) <= row.padded_length
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for batch in batches.values():
        (length,) = {row.padded_length for row in batch}
        assert sorted(row.batch_slot for row in batch) == list(range(len(batch)))
        assert len(batch) * length <= token_budget
        partial_batch_counts[length] += (len(batch) + 1) * length <= token_budget
    assert max(partial_batch_counts.values()) <= 1


def assert_reconstructs_texts(rows, source_rows):
    words_by_doc = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.piece):
        assert row.n_tokens == len(split_words(row.text))
        words_by_doc[row.doc_id] += split_words(row.text)
    assert words_by_doc == {doc_id: split_words(text) for doc_id, text in source_rows}


def test_batches_contain_every_word_exactly_once(spark, as_if_large):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(0, 9)] * 80,
        *(generate_text(n, n) for n in range(130)),
    ]
    rows = [*enumerate(texts), (None, generate_text(1, 70))]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), ["all", "piece", "pos", "col"]
    )
    batched_rows = packing.batch_by_length(
        packing.chunk_texts(docs, 64), 4, 200
    ).collect()
    assert_valid_batches(batched_rows, 4, 200)
    assert_reconstructs_texts(batched_rows, rows)
    rebatched_df = packing.batch_by_length(
        packing.chunk_texts(docs.repartition(3), 64), 4, 200
    )
    assert_same_rows(rebatched_df.collect(), batched_rows)


def test_handles_duplicates_nulls_and_conflicting_columns(spark, as_if_large):
    rows = [*[(1, 0, 5)] * 50, (None, None, None), (2, 0, -3), (3, 0, 20)]
    sequences_df = create_small_dataframe(
        spark, rows, "doc_id long, piece int, n_tokens int"
    )
    conflicting_columns = [
        "batch_id",
        "padded_length",
        "rank",
        "row",
        "count",
        "_range",
    ]
    batched_rows = packing.batch_by_length(
        with_conflicting_columns(sequences_df, conflicting_columns), 2, 20
    ).collect()
    assert_valid_batches(batched_rows, 2, 20)
    passthrough_values = [
        (*row[:3], *[row[name] for name in conflicting_columns[2:]])
        for row in batched_rows
    ]
    assert_same_rows(
        passthrough_values, [(*row, *conflicting_columns[2:]) for row in rows]
    )
    assert packing.batch_by_length(sequences_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="at most 19 tokens"):
        packing.batch_by_length(sequences_df, 2, 19)


def test_chunk_token_ids_preserves_all_tokens(spark):
    rows = [(1, [1, 2, 3, 4, 5]), (2, None), (3, [6, 7])]
    docs = create_small_dataframe(spark, rows, "doc_id long, token_ids array<int>")
    expected = [(1, 0, [1, 2]), (1, 1, [3, 4]), (1, 2, [5]), (2, 0, []), (3, 0, [6, 7])]
    chunks = packing.chunk_token_ids(docs, 2).collect()
    assert_same_rows(
        chunks,
        [(doc_id, chunk_index, len(ids), ids) for doc_id, chunk_index, ids in expected],
    )


def test_job_on_sample_tables(spark, sample):
    batched_rows = jobs.length_batches(spark, sample.path).collect()
    assert_valid_batches(batched_rows, 16, 32_768)
    assert_reconstructs_texts(
        batched_rows, sample.db.sql("SELECT doc_id, text FROM documents").fetchall()
    )
