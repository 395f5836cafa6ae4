"""Test BPE for parity with the tokenizers library and for lossless round trips."""

import hashlib
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from weighbridge.llm import bpe, jobs
from weighbridge.sources.tables import create_small_dataframe

BYTE_BPE_FILE = "byte_bpe_50k.json"
FRAGMENTS = [
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'s",
        "'LL",
        "a",
        "aa",
        "the",
        "12",
    ],
    *[" ", "  ", "\n", " ", " ", "　", "\x85", "\x1f", "é", "́", "Σ", "İ"],
]


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=[bpe.DEFAULT_TOKENIZER_FILE, BYTE_BPE_FILE])
def both(request):
    path = get_tokenizer_path(request.param)
    return bpe.Tokenizer.from_file(path), tokenizers.Tokenizer.from_file(path)


def assert_tokenizers_match(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    ids = tokenizer.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == [
        reference.decode(e, False) for e in expected
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
)
def test_matches_reference_on_arbitrary_texts(both, texts):
    assert_tokenizers_match(both, texts)


def test_matches_reference_on_edge_case_and_long_texts(both):
    assert_tokenizers_match(
        both,
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 20_000),
            generate_text(2, 5_000).replace(" ", ""),
        ],
    )


def test_round_trip_restores_every_text(spark):
    tokenizer = bpe.Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "".join(FRAGMENTS)]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), ["token_ids", "decoded", "ids"]
    )
    decoded_df = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    expected = [(doc_id, text or "", "ids") for doc_id, text in rows]
    assert_same_rows(decoded_df.select("doc_id", "decoded", "ids").collect(), expected)
    assert bpe.round_trip(docs.limit(0), tokenizer).collect() == []


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = create_small_dataframe(
        spark, [(None,), ([],), ([64, None, -1, 10**6, 65],)], "ids array<int>"
    )
    decoded_df = bpe.decode(
        ids_df, bpe.Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE)), "ids"
    )
    assert [row.decoded for row in decoded_df.collect()] == ["", "", "ab"]


@pytest.mark.parametrize("fault", ["dropout", "merge before"])
def test_rejects_unsupported_tokenizer_file(tmp_path, fault):
    spec = json.loads(Path(get_tokenizer_path(BYTE_BPE_FILE)).read_text())
    reversed_merges = {"merges": spec["model"]["merges"][::-1]}
    spec["model"] |= {"dropout": 0.1} if fault == "dropout" else reversed_merges
    (tmp_path / "tokenizer.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match=fault):
        bpe.Tokenizer.from_file(str(tmp_path / "tokenizer.json"))


def test_job_on_sample_tables(spark, sample):
    reference = tokenizers.Tokenizer.from_file(
        get_tokenizer_path(bpe.DEFAULT_TOKENIZER_FILE)
    )
    expected = []
    for doc_id, text in sample.db.sql("SELECT doc_id, text FROM documents").fetchall():
        ids = reference.encode(text or "", add_special_tokens=False).ids
        payloads = np.array(ids, "<u4").tobytes(), reference.decode(ids, False).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *[hashlib.sha256(payload).hexdigest() for payload in payloads],
            )
        )
    assert_same_rows(jobs.bpe_round_trip(spark, sample.path).collect(), expected)
