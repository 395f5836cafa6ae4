"""Test I-Match signatures against a set-based reference implementation."""

import math
from collections import Counter

import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan
from weighbridge import cli
from weighbridge.llm import imatch, jobs
from weighbridge.sources.tables import create_small_dataframe

CORPUS = [(doc_id, generate_text(doc_id, 150)) for doc_id in range(200)]


def chained_hash(*parts: bytes) -> int:
    state = 42
    for part in parts:
        state = xxhash.xxh64_intdigest(part, state)
    return state - (state >> 63 << 64)


def as_long(number: int) -> bytes:
    return number.to_bytes(8, "little", signed=True)


def brute_force(rows):
    term_sets = [
        {
            chained_hash(t.encode())
            for t in regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
        }
        for _, text in rows
    ]
    doc_frequencies = Counter(term for terms in term_sets for term in terms)
    lexicon = {
        term
        for term, count in doc_frequencies.items()
        if 3 <= math.log(len(rows) / count) <= 5
    }
    for (doc_id, _), terms in dict(zip(rows, term_sets, strict=True)).items():
        signature_terms = [
            *map(
                as_long, sorted(terms & lexicon if len(terms & lexicon) >= 5 else terms)
            )
        ]
        subsets = [
            [
                t
                for t in signature_terms
                if chained_hash(t, as_long(index)[:4]) + 2**63 < fraction * 2**64
            ]
            for index, fraction in enumerate(imatch.SUBSET_FRACTIONS)
        ]
        yield doc_id, [
            chained_hash(*signature_terms),
            *(chained_hash(*s) if s else None for s in subsets),
        ]


@pytest.mark.parametrize("n_listed", [100, 100_000])
def test_matches_reference_with_and_without_lexicon_broadcast(
    spark, request, monkeypatch, n_listed
):
    monkeypatch.setattr(imatch, "MAX_LISTED_TERMS", n_listed)
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 500),
        (None, "a b"),
        (None, "c"),
        (7, generate_text(-1, 20_000)),
    ]
    rows = [*CORPUS, *edge_case_rows, *[CORPUS[0]] * 100]
    conflicting_columns = ["term", "doc", "key_0"]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), [*conflicting_columns, "signatures"]
    )
    lexicon = imatch.build_lexicon(docs, max_idf=5)
    expected = [
        (doc_id, *conflicting_columns, signatures)
        for doc_id, signatures in brute_force(rows)
    ]
    signatures_df = imatch.signatures(docs, lexicon)
    assert not regex.search("Python|Arrow|Pandas", get_physical_plan(signatures_df))
    assert_same_rows(signatures_df.collect(), expected)
    request.getfixturevalue("as_if_large")
    assert_same_rows(imatch.signatures(docs, lexicon).collect(), expected)


def test_most_frequent_terms_bypass_lookup_join(spark, monkeypatch):
    joined_terms, original_lookup = [], imatch.lookup

    def lookup_spy(*args):
        joined_df = original_lookup(*args)
        joined_terms.append(
            {term for (term,) in joined_df.select("kept").dropna().collect()}
        )
        return joined_df

    monkeypatch.setattr(imatch, "lookup", lookup_spy)
    docs = create_documents_df(spark, CORPUS)
    lexicon = imatch.build_lexicon(docs)
    expected = imatch.signatures(docs, lexicon).collect()
    assert not joined_terms[-1]

    monkeypatch.setattr(imatch, "MAX_LISTED_TERMS", 100)
    assert_same_rows(imatch.signatures(docs, lexicon).collect(), expected)
    terms_by_frequency = sorted((-count, term) for term, count in lexicon.collect())
    assert joined_terms[-1] == {term for _, term in terms_by_frequency[100:]}
    assert_same_rows(
        imatch.signatures(docs, lexicon.select("term")).collect(), expected
    )


def test_similarity_decreases_as_texts_diverge(spark):
    words = generate_text(1000, 1_000).split()
    other_words = generate_text(1001, 1_000).split()
    variants = [
        words,
        [word.upper() + "," for word in reversed(words)] + ["unheardof", "ba"],
        words[:980] + other_words[:20],
        words[:500] + other_words[:500],
        other_words,
    ]
    docs = create_documents_df(spark, enumerate(map(" ".join, variants)))
    lexicon = imatch.build_lexicon(create_documents_df(spark, CORPUS))
    signature_rows = sorted(imatch.signatures(docs, lexicon).collect())
    pairs = [
        (signature_rows[0].signatures, row.signatures) for row in signature_rows[1:]
    ]
    pairs_df = create_small_dataframe(spark, pairs, "a array<long>, b array<long>")
    same, close, half, unrelated = pairs_df.select(
        imatch.signature_similarity(F.col("a"), F.col("b"))
    ).collect()
    assert 1 == same[0] > close[0] > 0.3 > half[0] > unrelated[0] >= 0


def test_format_signatures_preserves_null_positions(spark):
    df = create_small_dataframe(spark, [([-1, None, 171],)], "signatures array<long>")
    assert (
        df.select(imatch.format_signatures(F.col("signatures"))).first()[0]
        == f"{'f' * 16}--ab"
    )


def test_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert imatch.signatures(docs, imatch.build_lexicon(docs)).collect() == []


def test_job_runs_from_cli_and_detects_duplicates(spark, sample, tmp_path):
    argv = [
        "imatch_signatures",
        sample.path,
        "--max-idf",
        "6",
        "--save",
        f"{tmp_path}/out",
    ]
    cli.run_job(spark, cli.build_parser([jobs]).parse_args(argv))
    result_pdf = sample.frame(
        f"SELECT text, signatures[1] AS own FROM '{tmp_path}/out/*.parquet' NATURAL JOIN documents"
    )
    assert len(result_pdf) == len(sample.frame("FROM documents"))
    assert (
        0.9 * result_pdf.text.nunique()
        < result_pdf.own.nunique()
        <= len(result_pdf.drop_duplicates())
    )
    assert len(result_pdf.drop_duplicates()) == result_pdf.text.nunique()
