"""Test the sharded, compressed n-gram language model against an in-memory reference model."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lower_ascii,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows
from weighbridge.llm import arrays, elias_fano, jobs, language_model, ngram_trie
from weighbridge.llm.language_model import LanguageModel
from weighbridge.llm.ngram_trie import PROBABILITY_CODEBOOK, quantise
from weighbridge.llm.parcels import MAX_FAN_IN

DISCOUNT = 0.9


class ReferenceLanguageModel:
    def __init__(
        self,
        texts,
        order,
        quantiser=lambda p: PROBABILITY_CODEBOOK[quantise(np.array(p))],
    ):
        self.order = order
        self.stored = quantiser
        self.after = defaultdict(Counter)
        for text in texts:
            for context, token in self.steps(text):
                for start in range(len(context) + 1):
                    self.after[context[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }

    def steps(self, text):
        tokens = (None, *split_words(lower_ascii(text)), None)
        return [
            (tokens[max(0, i - self.order + 1) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context, token):
        counts = self.after[context]
        total = self.totals.get(context, 0)
        if not context:
            return (counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))
        lower_order_prob = self.probability(context[1:], token)
        if not counts:
            return lower_order_prob
        discounted_prob = (
            self.stored((counts[token] - DISCOUNT) / total) if counts[token] else 0
        )
        return min(
            discounted_prob
            + self.stored(DISCOUNT * len(counts) / total) * lower_order_prob,
            1,
        )

    def score(self, text):
        ngrams = self.steps(text)
        return (
            len(ngrams),
            sum(token in self.after[()] for _, token in ngrams),
            math.fsum(math.log10(self.probability((), token)) for _, token in ngrams),
            math.fsum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


@settings(deadline=None, max_examples=300)
@given(st.data(), st.sampled_from([3, 300, 2**30, 2**62]))
def test_elias_fano_access_and_search(data, max_value):
    int_arrays = st.lists(st.integers(0, max_value), max_size=200).map(
        lambda x: np.array(x, np.int64)
    )
    values = np.sort(data.draw(int_arrays))
    targets = np.concatenate([data.draw(int_arrays), values, values + 1])
    encoded = elias_fano.EliasFano.read(
        *[part.view(np.uint8) for part in elias_fano.encode(values)]
    )
    start, end = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    positions, is_equal = encoded.successors(targets, start, end)
    assert encoded.at(np.arange(len(values))).tolist() == values.tolist()
    assert (
        positions.tolist()
        == (start + np.searchsorted(values[start:end], targets)).tolist()
    )
    assert is_equal.tolist() == np.isin(targets, values[start:end]).tolist()


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 2**26, 2**16))
    assert (
        8 * sum(part.nbytes for part in elias_fano.encode(values)) / len(values)
        < 10 + 4
    )


@settings(deadline=None)
@given(st.data(), st.sampled_from([0, 3, 2**21 - 1, 2**36]))
def test_count_distinct_rows_with_and_without_key_packing(data, max_value):
    rows = data.draw(st.lists(st.tuples(*[st.integers(0, max_value)] * 3))) * 2
    columns, counts = arrays.count_distinct_rows(
        *np.array(rows, np.int64).reshape(-1, 3).T
    )
    expected = [(*row, count) for row, count in sorted(Counter(rows).items())]
    assert list(zip(*columns, counts, strict=True)) == expected


def test_bulk_lookup_gives_same_results_without_elias_fano_search(
    tmp_path, monkeypatch
):
    rng = np.random.default_rng(0)
    path = f"file:{tmp_path}/0.trie"
    ngrams, counts = np.unique(
        rng.integers(1, 200, (3, 9_000)), axis=1, return_counts=True
    )
    ngram_trie.write(path, ngrams, counts, np.full(len(counts), 99), DISCOUNT)
    queries = np.hstack([ngrams, rng.integers(0, 220, (3, 9_000))])
    with monkeypatch.context() as patch:
        patch.setattr(ngram_trie, "_VALUES_PER_SEARCH", 0)
        expected = ngram_trie.Trie(path, 3).codes(queries)
    monkeypatch.setattr(
        elias_fano, "_select", lambda *_: pytest.fail("Searched in the code.")
    )
    np.testing.assert_array_equal(ngram_trie.Trie(path, 3).codes(queries), expected)


def test_probabilities_sum_to_one():
    texts = [generate_text(seed, 80) for seed in range(50)]
    for model, tolerance in (
        (ReferenceLanguageModel(texts, 3, float), 1e-12),
        (ReferenceLanguageModel(texts, 3), 0.04),
    ):
        for context, _ in model.steps(generate_text(1, 4) + " unknown ba"):
            tokens = [*model.after[()], "unknown"]
            total = sum(model.probability(context, token) for token in tokens)
            assert total == pytest.approx(1, abs=tolerance)


@pytest.mark.parametrize(("order", "fan_in"), [(2, 100), (3, 3), (5, 100)])
def test_scores_match_reference(spark, small_blocks, tmp_path, order, fan_in):
    spark.conf.set(MAX_FAN_IN.key, fan_in)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(0, 30)] * 30,
        *(generate_text(n, n) for n in range(70)),
        "END end",
    ]
    test_rows = [
        (None, generate_text(99, 3_000)),
        (None, "ba ke new ba new new"),
        (3, "one"),
        (3, "one"),
    ]
    rows = [*enumerate(train_texts), *test_rows]
    language_model.train(
        create_documents_df(spark, enumerate(train_texts)),
        order,
        folder=str(tmp_path / "a b%"),
    )
    model = LanguageModel.load(spark, str(tmp_path / "a b%"))
    assert model.n_tries > 1
    scored_df = language_model.score(
        with_conflicting_columns(create_documents_df(spark, rows), ["key", "score"]),
        model,
    )
    reference = ReferenceLanguageModel(train_texts, order)
    assert_same_rows(
        scored_df.collect(), [(doc_id, *reference.score(text)) for doc_id, text in rows]
    )


def test_empty_input(spark):
    model = language_model.train(create_documents_df(spark, []))
    scored_df = language_model.score(create_documents_df(spark, [(1, "a b")]), model)
    assert scored_df.collect() == [(1, 3, 0, 0, 0)]
    assert language_model.score(create_documents_df(spark, []), model).collect() == []


def test_job_outperforms_unigram_baseline_on_held_out_texts(spark, sample):
    scored_pdf = jobs.language_model_scores(spark, sample.path).toPandas()
    scored_pdf = scored_pdf.merge(
        sample.frame("SELECT doc_id, text FROM documents"), how="outer"
    )
    reference = ReferenceLanguageModel(scored_pdf.text[~scored_pdf.held_out], 1)
    actual = scored_pdf[["n_tokens", "n_known", "base_score"]].to_numpy()
    assert actual == pytest.approx(
        np.array([reference.score(text)[:3] for text in scored_pdf.text])
    )
    assert set(scored_pdf.train_tokens) == {reference.totals[()]}
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert held_out_pdf.base_score.sum() < held_out_pdf.score.sum() < 0
