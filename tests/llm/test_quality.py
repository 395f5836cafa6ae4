"""Tests for the compression-based quality classifier, including held-out accuracy."""

import zlib

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import Tables, assert_same_rows, pairwise_auc
from weighbridge.llm import jobs, quality
from weighbridge.sources.tables import create_small_dataframe

LABELS_SCHEMA = "doc_id long, quality int"


def generate_synthetic_text(seed: int) -> str:
    """Generate prose, corrupting it in one of three ways when the seed is a multiple of four."""
    words = generate_text(seed, 60 + seed % 300).split()
    if seed % 4:
        return " ".join(words)
    corrupted = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(sorted(words[:4] * 40)),
    ]
    return corrupted[seed % 3]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(doc_id, generate_synthetic_text(doc_id)) for doc_id in range(400)]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
    return (
        create_documents_df(
            spark, [*rows, *[rows[1]] * 200, (None, "no id"), (400, None), (401, "a")]
        ),
        create_small_dataframe(
            spark,
            [*labels, labels[0], (None, 0), (400, 1), (401, None), (2, 7)],
            LABELS_SCHEMA,
        ),
    )


@pytest.fixture(scope="module")
def model(labelled):
    return quality.train(
        with_conflicting_columns(labelled[0], ["label", "key", "size"]), labelled[1]
    )


def test_filters_out_unseen_low_quality_texts(spark, model):
    rows = [(doc_id, generate_synthetic_text(doc_id)) for doc_id in range(1000, 1200)]
    filtered_df = quality.filter_by_score(
        with_conflicting_columns(create_documents_df(spark, rows), ["score"]), model
    )
    assert_same_rows(
        filtered_df.collect(), [(*row, "score") for row in rows if row[0] % 4]
    )


def test_score_uses_full_text(model):
    good = generate_text(1, 20_000).encode()
    bad = generate_synthetic_text(1200).encode()
    mostly_good_score, mostly_bad_score = model.scores(
        [bad + good, good[:2000] + bad * 200]
    )
    assert mostly_good_score > quality.DEFAULT_THRESHOLD > mostly_bad_score


def test_scores_edge_case_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (None, "one")]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows), ["score"])
    scores = [row.score for row in quality.with_score(docs_df, model).collect()]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] > quality.DEFAULT_THRESHOLD
    assert scores[-2:] == pytest.approx([scores[3]] * 2)
    assert quality.with_score(docs_df.limit(0), model).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(labelled):
    docs_df, labels_df = labelled
    small_model = quality.train(docs_df, labels_df, max_bytes=5_000)
    assert all(0 < len(dictionary) <= 5_000 for dictionary in small_model.dictionaries)
    assert quality.train(
        docs_df.repartition(3), labels_df, max_bytes=5_000
    ).dictionaries == (small_model.dictionaries)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 2), ([(1, 1)], 2 / 3), ([(1, 0)], 1 / 3)]
)
def test_scores_equal_prior_when_a_class_is_missing(spark, labels, score):
    model = quality.train(
        create_documents_df(spark, [(1, "a b")]),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
    )
    assert model.scores([b"", b"a b", b"x" * 5000]) == pytest.approx(
        [score] * 3, abs=1e-4
    )


def test_job_is_accurate_on_held_out_labels(spark, data_root):
    sample = Tables(data_root / "sf0.1")
    scored = jobs.quality_scores(spark, sample.path).toPandas()
    assert sorted(scored.doc_id) == sorted(sample.frame("FROM documents").doc_id)
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % 4 == 2 for i in scored.doc_id
    ]
    assert (scored.predicted == (scored.score >= 0.7)).all()
    held_out = scored[scored.held_out].merge(sample.frame("FROM labels"))
    assert (held_out.predicted == held_out.quality).mean() > 0.95
    assert pairwise_auc(held_out.score, held_out.quality) > 0.98
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.04
