"""Tests for each corpus pipeline stage. The low-quality text and the secret token are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from weighbridge.llm.credentials import REDACTION_MASK
from weighbridge.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_input_tables(spark, folder, texts, labels):
    rows = [(i, text, None, "web", text and len(text)) for i, text in texts.items()]
    create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_small_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    clean = {
        doc_id: f"{generate_text(doc_id, 99)}\n\n{generate_text(doc_id + 900, 40)}"
        for doc_id in range(90)
    }
    clean[90] = generate_text(90, 5_000)
    low_quality = {
        doc_id: generate_text(doc_id, 100).upper().replace(" ", "!! ")
        for doc_id in range(100, 140)
    }
    duplicates = {200: clean[1], 201: f"{clean[90]} ba"}
    overlapping = {
        300: f"{generate_text(300, 150)} novel {generate_text(2, 60)}",
        301: generate_text(3, 60),
    }
    with_secret = {400: f'{generate_text(400, 300)} token = "{"5e" * 20}"'}
    labels = [
        *((doc_id, 1) for doc_id in range(80)),
        *((doc_id, 0) for doc_id in range(100, 130)),
    ]
    write_input_tables(
        spark,
        tmp_path,
        clean | low_quality | duplicates | overlapping | with_secret,
        labels,
    )
    batches = corpus_pipeline.run_pipeline(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()

    deduplicated = {300: f"{generate_text(300, 150)} novel "}
    redacted = {400: f'{generate_text(400, 300)} token = "{REDACTION_MASK}"'}
    expected = [
        duplicates | overlapping | with_secret,
        overlapping | with_secret,
        deduplicated | with_secret,
        deduplicated | redacted,
    ]
    for (name, _), extra_docs in zip(
        corpus_pipeline.PIPELINE_STAGES, expected, strict=False
    ):
        stage_rows = sorted(spark.read.parquet(str(tmp_path / "out" / name)).collect())
        assert stage_rows == [
            (i, text, None, "web", len(text))
            for i, text in (clean | extra_docs).items()
        ]
    packed_words = [word for row in sorted(batches) for word in split_words(row.text)]
    assert packed_words == [
        word for row in stage_rows for word in split_words(row.text)
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stages_handle_edge_cases_and_conflicting_columns(spark, tmp_path, name, stage):
    write_input_tables(
        spark,
        tmp_path,
        {},
        [(doc_id, 1) for doc_id in range(len(EDGE_CASE_TEXTS))] + [(None, None)],
    )
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id"), (None, None)]
    conflicting_columns = [
        "score",
        "fingerprint",
        "n_words",
        "n_removed",
        "row",
        "key",
        "secrets",
        "piece",
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), conflicting_columns
    )
    result = stage(spark, docs_df, str(tmp_path)).collect()
    assert len(result) == len(rows) + {"simhash_near_dedup": -4, "packing": 1}.get(
        name, 0
    )
    if name != "packing":
        assert {tuple(row) for row in result} <= {
            (*row, *conflicting_columns) for row in rows
        }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_input_tables(spark, tmp_path, {}, [])
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
