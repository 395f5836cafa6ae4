"""Tests for row distribution and rebalancing in hierarchical hash sharding."""

import zlib
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from weighbridge.llm import jobs
from weighbridge.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_topology,
    place,
    write_shards,
)

N_KEYS = 60_000


def compute_placements(spark, *topologies):
    shard_columns = [
        place(F.col("id"), topology)["shard"].alias(f"t{i}")
        for i, topology in enumerate(topologies)
    ]
    return spark.range(N_KEYS).select(*shard_columns).toArrow().to_pandas().to_numpy().T


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    topology = [
        replace(shard, weight=shard.shard % 4) for shard in build_uniform_topology(14)
    ]
    (placements,) = compute_placements(spark, topology)
    for shard in topology:
        expected = N_KEYS * shard.weight / sum(other.weight for other in topology)
        assert abs((placements == shard.shard).sum() - expected) <= 4 * expected**0.5


def test_adding_region_moves_rows_only_to_new_region(spark):
    before, after = compute_placements(
        spark, build_uniform_topology(16), build_uniform_topology(17)
    )
    assert set(after[before != after]) == {16}
    assert (after == 16).mean() == pytest.approx(1 / 17, rel=0.1)


def test_reweighting_moves_rows_only_within_subtree(spark):
    def shift_weight(source_shard, target_shard):
        weights = {source_shard: 0.5, target_shard: 1.5}
        return [
            replace(shard, weight=weights.get(shard.shard, 1))
            for shard in build_uniform_topology(16)
        ]

    before, in_rack, in_region = compute_placements(
        spark, build_uniform_topology(16), shift_weight(0, 1), shift_weight(0, 5)
    )
    for after, subtree_size in ((in_rack, 4), (in_region, 8)):
        assert {*before[before != after], *after[before != after]} == set(
            range(subtree_size)
        )


def test_writes_all_edge_case_rows(spark, as_if_large, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 20),
        *[(3, "copy")] * 80,
        (None, "a"),
        (None, None),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), ["shard", "slot", "key", "group"]
    )
    written_rows = write_shards(
        docs_df, build_uniform_topology(5), str(tmp_path / "shards")
    ).collect()
    actual = [(row.doc_id, row.text, row.key, row.group) for row in written_rows]
    assert_same_rows(actual, [(*row, "key", "group") for row in rows])
    assert_contiguous_slots(written_rows)
    assert len({row.shard for row in written_rows if row.doc_id == 3}) == 1
    assert (tmp_path / "shards/region=0/rack=1/shard=4").is_dir()
    assert assign_shards(docs_df.limit(0), build_uniform_topology(5)).collect() == []


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, 0, 0, -1)], [Shard(0, 0, 1), Shard(1, 1, 1)]]
)
def test_rejects_invalid_topology(spark, tree):
    with pytest.raises(ValueError):
        place(F.lit(1), tree)


def test_job_on_sample_tables(spark, sample):
    rows = jobs.shard_placement(spark, sample.path).collect()
    texts = sample.db.sql(
        "SELECT doc_id, encode(coalesce(text, '')) FROM documents"
    ).fetchall()
    assert_same_rows(
        [r[:3] for r in rows], [(i, len(t) + 1, zlib.crc32(t)) for i, t in texts]
    )
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
