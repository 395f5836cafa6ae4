"""Assign documents to shards by weighted rendezvous hashing over regions, racks and shards.

At each level of the tree, a hash of the document id and the child's name gives each child an
exponential draw with its weight as the rate, and the smallest draw is selected. Children are thus
selected in proportion to their weights, and each draw is independent of its siblings: when weights
change, a document only moves into or out of a subtree whose weight changed. Placement is a column
expression and needs no shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from json import dumps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.llm.ordering import with_hashed_row_number

LEVELS = ("region", "rack", "shard")


@dataclass(frozen=True, order=True)
class Shard:
    """A shard's location in the topology and its weight. A shard with weight 0 is drained."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def build_uniform_topology(
    n_shards: int, racks_per_region: int = 2, shards_per_rack: int = 4
) -> list[Shard]:
    """Build equally weighted shards numbered from 0, filling racks and regions in order.

    Adding a shard in a new region moves documents only to that shard. Adding one to an existing
    region increases the region's weight, so its other shards also receive some documents.
    """
    racks = [shard_id // shards_per_rack for shard_id in range(n_shards)]
    return [
        Shard(rack // racks_per_region, rack, shard_id)
        for shard_id, rack in enumerate(racks)
    ]


def place(key: Column, shards: Sequence[Shard]) -> Column:
    """Map an integer key to a struct of ``region``, ``rack`` and ``shard``. Null is a valid key."""
    if len({shard.shard for shard in shards}) < len(shards):
        raise ValueError("Every shard needs a number of its own.")
    if not all(0 <= shard.weight < math.inf for shard in shards):
        raise ValueError("Weights must be finite and not negative.")
    active_shards = sorted(shard for shard in shards if shard.weight)
    if not active_shards:
        raise ValueError("At least one shard needs a weight above 0.")

    tree_schema = "struct<region: int, rack: int, shard: int>"
    for _ in LEVELS:
        tree_schema = (
            f"array<struct<name: string, weight: double, below: {tree_schema}>>"
        )
    node = F.from_json(
        F.lit(dumps(_build_subtree(active_shards, LEVELS, ""))), tree_schema
    )

    def score_child(child: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(key.cast("long"), child["name"]), 11
        )
        exponential_draw = -F.ln((hash_bits + 1) / 2.0**53) / child["weight"]
        return F.struct(exponential_draw.alias("time"), child["below"].alias("below"))

    for _ in LEVELS:
        node = F.array_min(F.transform(node, score_child))["below"]
    return node


def assign_shards(docs: DataFrame, shards: Sequence[Shard]) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot``, the row's position within its shard.

    The shard depends only on ``doc_id`` and the topology, not the text, so rows with equal or null
    ids are co-located. Slots are consecutive from 0, in a deterministic pseudorandom order.
    ``docs`` is evaluated several times, so pass a plain scan or a checkpointed DataFrame.
    """
    assigned_df = docs.withColumn("shard", place(F.col("doc_id"), shards))
    assigned_df = assigned_df.withColumns(
        {level: F.col("shard")[level] for level in LEVELS}
    )
    return with_hashed_row_number(assigned_df, "shard", ["doc_id"], "slot")


def write_shards(docs: DataFrame, shards: Sequence[Shard], path: str) -> DataFrame:
    """Write the ``assign_shards`` result to a new ``path``, partitioned by region, rack and shard."""
    sorted_df = assign_shards(docs, shards).sortWithinPartitions(*LEVELS, "slot")
    sorted_df.write.partitionBy(*LEVELS).parquet(path)
    return docs.sparkSession.read.schema(sorted_df.schema).parquet(path)


def _build_subtree(
    shards: Sequence[Shard], levels: Sequence[str], path: str
) -> list | dict:
    if not levels:
        return {level: getattr(shards[0], level) for level in LEVELS}
    children = []
    for child_id, group in groupby(shards, lambda shard: getattr(shard, levels[0])):
        child_shards, name = list(group), f"{path}/{child_id}"
        weight = math.fsum(shard.weight for shard in child_shards)
        subtree = _build_subtree(child_shards, levels[1:], name)
        children.append({"name": name, "weight": weight, "below": subtree})
    return children
