"""Exact round-trip tests for message packing and flattened word arrays."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import split_words
from weighbridge.llm import parcels
from weighbridge.llm.texts import Words, iter_text_slices

LONGS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)
TEXTS = st.lists(st.none() | st.text(" \t\n\v\f\r\x1f\x00aé") | st.text())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(st.integers(0, 2), LONGS, LONGS)), st.sampled_from([1, 300]))
def test_pack_unpack_round_trip(records, copies):
    receivers, *columns = np.array(sorted(records * copies), np.int64).reshape(-1, 3).T
    words = pa.array([b"%d" % number for number in columns[1]], pa.large_binary())
    received = parcels.unpack_messages(
        parcels.pack_messages(7, receivers, columns, words), 2
    )
    assert received.columns.tolist() == [column.tolist() for column in columns]
    assert received.words.strings.equals(words) and (received.senders == 7).all()


@settings(deadline=None)
@given(st.lists(st.sampled_from([1, 2, 63, 64, 65, 400]), min_size=1, max_size=8))
def test_unpacks_mixed_size_messages_in_reverse_order(sizes):
    receivers = np.repeat(np.arange(len(sizes)), sizes)
    columns = np.random.default_rng(0).integers(
        -(2**63), 2**63 - 1, (2, len(receivers))
    )
    words = pa.array([b"%d" % number for number in columns[1]], pa.large_binary())
    reversed_messages = parcels.pack_messages(7, receivers, columns, words).sort_by(
        [("receiver", "descending")]
    )
    received = parcels.unpack_messages(reversed_messages, 2)
    order = np.argsort(-receivers, kind="stable")
    assert (received.columns == columns[:, order]).all()
    assert received.words.strings.equals(words.take(order))


def test_single_record_messages_are_compact():
    numbers = np.arange(1_000)
    words = pa.array([b"word"] * 1_000, pa.large_binary())
    packed = parcels.pack_messages(7, numbers, [numbers], words)
    assert max(map(len, packed["numbers"].to_pylist())) == 2
    assert max(map(len, packed["words"].to_pylist())) == 5


@settings(deadline=None)
@given(TEXTS, st.integers(1, 40))
def test_text_slices_preserve_all_words(texts, slice_size):
    actual = []
    for words in map(
        Words, iter_text_slices([pa.array(texts, pa.string())], slice_size)
    ):
        actual += words.phrases(words.bounds[:-1], words.counts).to_pylist()
    assert actual == [" ".join(split_words(text)).encode() for text in texts]
