"""Test secret scanning against reference regexes, and guess costs against exhaustive search.

All keys, tokens and passwords in this file are fake.
"""

import hashlib
import math
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from weighbridge.llm import credentials, jobs
from weighbridge.llm.guess_cost import (
    PatternMatch,
    brute_force_cost,
    find_min_cost_segmentation,
    guess_cost,
    find_patterns,
)

WORD_RANKS = {"password": 1, "summer": 40, "sum": 5, "dragon": 90}
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
PATTERN_MATCH_TEXTS = [
    f'😀é TOKEN" : "{"ab12" * 10}" and AKIA{"0" * 24}, AKIASHORT {"f" * 23}',
    "token=token=abcdefgh secret=token: abcdefgh apikey:abcde",
    "paſſword=aaaaaaaa toKen=aaaaaaaa token\t=aaaaaaaa",
    f"{'filler ' * 30_000}Api_Key={'Zq8/x' * 2_000}",
]
REDACTION_CASES = {
    "My password is x9$Lq!v2Rm.": "My password is #.",
    "mysql --password Tr0ub4dor&3xK db": "mysql --password # db",
    "db://app:p7!Qz_81xw@host/x": "db://app:#@host/x",
    'passphrase: "vex quolm 83 brizz"': 'passphrase: "#"',
    "password=abcdefg!x7Qp%2 end": "password=# end",
    f'token = "{"0a" * 20}" é': 'token = "#" é',
}
NON_SECRET_TEXTS = [
    "The password is incorrect.",
    "The token is unobtainable, sadly. Unobtainable unobtainable unobtainable",
    "pwd: ${DATABASE_PW} pwd: <put-yours-here> pwd: xxxxxxxxxxxxxxxx pwd: qwertyuiop pwd: Test2020",
]


def find_pattern_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("P@ssw0rd", ["word"]),
        ("nogard", ["word"]),
        ("Summer1987!", ["word", "date", "brute_force"]),
        ("24.12.1999", ["date"]),
        ("dragondragondragon", ["repeat"]),
        ("zxcvbnmqazxsw", ["walk", "walk"]),
        ("x9Lq", ["brute_force"]),
        ("", []),
    ],
)
def test_detects_password_patterns(value, kinds):
    assert [
        segment.kind for segment in find_min_cost_segmentation(value, WORD_RANKS)
    ] == kinds


@settings(deadline=None)
@given(st.lists(st.sampled_from("sum mer 19 87 01 qwe r aa İ".split()), max_size=7))
def test_segmentation_has_minimum_cost(parts):
    value = "".join(parts)
    single_char_matches = [
        PatternMatch("brute_force", i, i + 1, brute_force_cost(c))
        for i, c in enumerate(value)
    ]
    candidates = [*single_char_matches, *find_patterns(value, WORD_RANKS)]

    @cache
    def enumerate_costs(start):
        if start == len(value):
            return {0.0}
        return {
            p.cost + suffix_cost
            for p in candidates
            if p.start == start
            for suffix_cost in enumerate_costs(p.end)
        }

    assert (
        "".join(
            value[p.start : p.end]
            for p in find_min_cost_segmentation(value, WORD_RANKS)
        )
        == value
    )
    assert math.isclose(guess_cost(value, WORD_RANKS), min(enumerate_costs(0)))


def test_pattern_spans_match_reference_regexes(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *PATTERN_MATCH_TEXTS, *REDACTION_CASES]),
        (None, PATTERN_MATCH_TEXTS[0]),
        (None, PATTERN_MATCH_TEXTS[0]),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), ["secrets", "word", "count"]
    )
    scanned_rows = credentials.with_secrets(
        docs, credentials.get_frequent_words(docs)
    ).collect()
    actual = [
        (r.doc_id, [s[:3] for s in r.secrets if s.kind != "password"])
        for r in scanned_rows
    ]
    assert_same_rows(
        actual, [(doc_id, find_pattern_spans(text)) for doc_id, text in rows]
    )
    assert credentials.get_frequent_words(docs.limit(0)) == []
    assert credentials.with_secrets(docs.limit(0)).collect() == []


def test_frequent_words_are_sorted_by_count_then_alphabetically(spark):
    docs = create_documents_df(
        spark, enumerate(["two One one 111 111 is is zed", "ONE two zed rare", None])
    )
    assert credentials.get_frequent_words(docs, size=2, min_count=2) == ["one", "two"]


def test_redacts_strong_passwords_but_not_guessable_words(spark):
    unchanged_texts = [*NON_SECRET_TEXTS, *NON_SECRET_TEXTS, *EDGE_CASE_TEXTS]
    docs = create_documents_df(spark, enumerate([*REDACTION_CASES, *unchanged_texts]))
    frequent_words = credentials.get_frequent_words(docs)
    expected = [
        *(
            text.replace("#", credentials.REDACTION_MASK)
            for text in REDACTION_CASES.values()
        ),
        *unchanged_texts,
    ]
    redacted_df = credentials.redact(docs, frequent_words)
    assert [row.text for row in redacted_df.collect()] == expected
    assert (
        credentials.with_secrets(redacted_df, frequent_words)
        .filter("size(secrets) > 0")
        .isEmpty()
    )


def test_job_reports_full_match_spans_sorted_by_offset(spark, tmp_path):
    cases = [
        (f'😀 Token = "{"0a" * 12}"', "assign:2:35,hex:11:35", ""),
        (f"{'f' * 24}api_key=AKIA{'Z' * 16}", "hex:0:25,assign:24:52,access:32:52", ""),
        ("password=abcdefg!x7Qp%2 end", "assign:0:16", ",password:9:23"),
        (None, "", ""),
    ]
    docs = create_documents_df(spark, enumerate(text for text, _, _ in cases))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(jobs.secret_scan(spark, str(tmp_path)).collect())
    expected = [
        (hashlib.sha256(base.encode()).hexdigest(), base + extra)
        for _, base, extra in cases
    ]
    assert [(row.base_sha256, row.spans) for row in actual] == expected


def test_job_on_sample_tables(spark, sample):
    expected = []
    for doc_id, text in sample.db.sql("SELECT doc_id, text FROM documents").fetchall():
        spans = find_pattern_spans(text, whole_matches=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(jobs.secret_scan(spark, sample.path).collect(), expected)
