"""Tests comparing substring deduplication with a brute-force index of all word windows."""

import hashlib
import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows
from weighbridge.llm import jobs
from weighbridge.llm.parcels import MAX_FAN_IN
from weighbridge.llm.substrings import count_min, remove_duplicate_substrings


def brute_force(rows, window):
    """Yield each row's ID, word count, removed word count and remaining words."""
    tokenised = [
        (i, float("inf") if i is None else i, split_words(text)) for i, text in rows
    ]
    first_seen = {}
    for _, sort_key, words in sorted(tokenised, key=lambda row: row[1]):
        for start in range(len(words) - window + 1):
            first_seen.setdefault(tuple(words[start : start + window]), sort_key)
    for doc_id, sort_key, words in tokenised:
        removed_indices = set()
        for start in range(len(words) - window + 1):
            if first_seen[tuple(words[start : start + window])] < sort_key:
                removed_indices.update(range(start, start + window))
        yield doc_id, len(words), len(removed_indices), [
            w for i, w in enumerate(words) if i not in removed_indices
        ]


def make_corpus():
    rng = random.Random(1)
    passage = generate_text(0, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000),
        *[generate_text(2, 40)] * 40,
    ]
    for seed in range(3, 70):
        shared_words = passage.split()[rng.randrange(30) :][
            : rng.choice([12, 13, 14, 30])
        ]
        texts.append(
            f"{generate_text(seed, seed)}\n{'  '.join(shared_words)}\t{generate_text(-seed - 99, seed % 5)}"
        )
    rng.shuffle(texts)
    duplicate_rows = [(-5, generate_text(200, 30))] * 2
    return [
        *enumerate(texts),
        *duplicate_rows,
        (None, passage),
        (None, generate_text(201, 20)),
        (7, passage),
    ]


@pytest.mark.parametrize(("window", "fan_in"), [(2, 100), (13, 100), (13, 3)])
def test_matches_brute_force(spark, small_blocks, window, fan_in):
    spark.conf.set(MAX_FAN_IN.key, fan_in)
    rows = make_corpus()
    deduplicated_rows = remove_duplicate_substrings(
        create_documents_df(spark, rows), window
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, split_words(r.text))
        for r in deduplicated_rows
    ]
    assert_same_rows(actual, list(brute_force(rows, window)))


def test_preserves_remaining_bytes_and_other_columns(spark):
    rows = [
        (1, " a b\tc "),
        (2, "x\n\na  b c\ny  z"),
        (3, None),
        (4, "q q q q q"),
        (5, "a b c"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), ["block", "rest", "a.b", "N_WORDS"]
    )
    deduplicated_df = remove_duplicate_substrings(docs_df, 3)
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "block",
        "rest",
        "a.b",
        "n_words",
        "n_removed",
    ]
    result = sorted(deduplicated_df.collect())
    assert [r.text for r in result] == [" a b\tc ", "x\n\ny  z", None, "q q q q q", ""]
    assert {r[2:5] for r in result} == {("block", "rest", "a.b")}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_words(spark, rows):
    assert_same_rows(
        remove_duplicate_substrings(create_documents_df(spark, rows)).collect(),
        [(*r, 0, 0) for r in rows],
    )


def test_count_min_never_underestimates_and_rarely_overestimates():
    hashes = np.random.default_rng(0).integers(0, 2**32, 2_000_000)
    hashes[:1000] = hashes[-1000:]
    estimates = count_min(hashes, np.ones_like(hashes))
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    assert (estimates >= counts[inverse]).all()
    assert 0 < (estimates > counts[inverse]).mean() < 0.02


def test_job_on_sample_tables(spark, sample):
    rows = sample.db.sql("SELECT doc_id, text FROM documents").fetchall()
    expected = [
        (*id_and_counts, hashlib.sha256(" ".join(remaining_words).encode()).hexdigest())
        for *id_and_counts, remaining_words in brute_force(rows, 13)
    ]
    assert_same_rows(jobs.substring_dedup(spark, sample.path).collect(), expected)
