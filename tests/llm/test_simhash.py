"""Tests comparing SimHash groups with reference fingerprints and brute-force pair matching."""

import random

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lower_ascii,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows
from weighbridge.llm import jobs, simhash
from weighbridge.llm.components import connected_components
from weighbridge.llm.hamming import find_near_edges, find_near_pairs
from weighbridge.sources.tables import create_small_dataframe


def reference_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_near_pairs(fingerprints, max_distance):
    return {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= max_distance
    }


def reference_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def brute_force(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(
        fingerprints, brute_force_near_pairs(fingerprints, 2)
    )
    for doc_id, fingerprint in doc_fingerprints:
        ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(ids, default=None)


def make_clustered_fingerprints():
    rng = random.Random(0)
    fingerprints = [0, 1, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(300):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(
        {*fingerprints, *(fingerprints[9] ^ mask << 20 for mask in range(200))}
    )


def make_corpus():
    base_words = generate_text(0, 2_000).split()
    near_duplicates = [
        " ".join([*base_words[:i], "EDIT", *base_words[i:]])
        for i in range(0, 2_000, 100)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *[generate_text(1, 50)] * 40,
        *(generate_text(n, n) for n in range(1, 40)),
    ]
    return [
        *enumerate(texts),
        (3, "one"),
        (None, "ONE"),
        (None, generate_text(99, 30)),
        (5, generate_text(98, 30)),
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 4])
def test_trie_join_finds_each_near_pair_once(distance):
    fingerprints = make_clustered_fingerprints()
    all_indices = range(len(fingerprints))
    pairs = np.hstack(
        [
            *find_near_pairs(
                np.array(fingerprints, np.uint64), all_indices, all_indices, distance
            )
        ]
    )
    assert sorted(map(tuple, pairs.T.tolist())) == sorted(
        brute_force_near_pairs(fingerprints, distance)
    )


def test_subtree_partitioning_preserves_connectivity(spark, as_if_large):
    fingerprints = make_clustered_fingerprints()
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = find_near_edges(
        create_small_dataframe(spark, zip(signed), "fingerprint long"), 2
    ).collect()
    unsigned_edges = [(a % 2**64, b % 2**64) for a, b in edges]
    assert reference_components(fingerprints, unsigned_edges) == reference_components(
        fingerprints, brute_force_near_pairs(fingerprints, 2)
    )


def test_connected_components_of_chain_and_star_graphs(spark, as_if_large):
    chain = [(i, i + 1) for i in range(70)]
    star = [(-1, -i) for i in range(2, 40)]
    edges = [*chain, *star, (90, 91), (91, 90)]
    labels = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a long, b long")
        ).collect()
    )
    assert reference_components(labels, labels.items()) == reference_components(
        {n for edge in edges for n in edge}, edges
    )
    assert len(set(labels.values())) == 3


def test_groups_match_brute_force(spark, as_if_large):
    rows = make_corpus()
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), ["fingerprint", "component_id", "first"]
    )
    actual = [
        (i, fingerprint % 2**64, min_id)
        for i, fingerprint, min_id in simhash.find_near_duplicates(docs_df).collect()
    ]
    expected = list(brute_force(rows))
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, min_id in expected
                if min_id == len(EDGE_CASE_TEXTS)
            }
        )
        > 1
    )
    assert_same_rows(actual, expected)


def test_dedup_keeps_exactly_one_row_per_group(spark):
    rows = make_corpus()
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), ["fingerprint", "key", "copy"]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    canonical_rows = {
        row
        for row, (i, _, min_id) in zip(rows, brute_force(rows), strict=True)
        if i == min_id
    }
    assert_same_rows(
        deduplicated_df.collect(),
        [(*row, "fingerprint", "key", "copy") for row in canonical_rows],
    )


def test_empty_table_returns_no_rows(spark):
    assert simhash.find_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_job_on_sample_tables(spark, sample):
    rows = sample.db.sql("SELECT doc_id, text FROM documents").fetchall()
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in brute_force(rows)
    ]
    assert_same_rows(jobs.simhash_groups(spark, sample.path).collect(), expected)
