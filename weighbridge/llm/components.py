"""Connected components of an arbitrarily large graph, using randomised contraction.

Each iteration relabels every node with the id of its minimum-hash neighbour, including itself. This
merges a constant fraction of the nodes, so even a long chain converges in few iterations. Once the
remaining edges fit in one block, a single task finishes the computation in memory.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.llm import arrays
from weighbridge.operators.lookup import lookup
from weighbridge.session import BLOCK_ROWS
from weighbridge.sources.workspace import checkpoint_dataframe


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` in the edges ``(a, b)`` with its component's ``label``.

    The label is the id of an arbitrary node in the component.
    """
    links = checkpoint_dataframe(links.select("a", "b"))
    mappings = []
    while links.count() > BLOCK_ROWS.read(links.sparkSession):
        a, b = (
            f"struct(xxhash64({len(mappings)}, {col}) AS hash, {col} AS id)"
            for col in "ab"
        )
        candidates = links.selectExpr(
            "explode(array(a, b)) AS node", f"least({a}, {b}) AS name"
        )
        mapping = checkpoint_dataframe(
            candidates.groupBy("node").agg(F.min("name")["id"].alias("label"))
        )
        links = links.withColumn("link", F.xxhash64("a", "b"))
        links = _relabel_nodes(
            _relabel_nodes(links, "a", mapping, "link"), "b", mapping, "link"
        ).filter("a <> b")
        links = checkpoint_dataframe(
            links.selectExpr("least(a, b) a", "greatest(a, b) b").distinct()
        )
        mappings.append(mapping)

    labels = checkpoint_dataframe(
        links.groupBy().applyInArrow(_label_local_components, "node long, label long")
    )
    for mapping in reversed(mappings):
        labels = checkpoint_dataframe(_relabel_nodes(mapping, "label", labels, "node"))
    return labels.select("node", "label")


def find_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the minimum node in each one's component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, len(src))
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        edges = parents[edges]
    return nodes, nodes[parents]


def _label_local_components(links: pa.Table) -> pa.Table:
    nodes, labels = find_roots(arrays.numbers(links["a"]), arrays.numbers(links["b"]))
    return pa.table({"node": nodes, "label": labels})


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, salt_col: str
) -> DataFrame:
    lookup_df = mapping.select(
        F.col("node").alias(column), F.col("label").alias("new_name")
    )
    joined = lookup(df, lookup_df, [column], salt_col, "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).drop("new_name")
