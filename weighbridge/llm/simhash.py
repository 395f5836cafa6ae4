"""Cluster and deduplicate near-duplicate documents using SimHash fingerprints.

Identical fingerprints are deduplicated before comparison, so clusters can be arbitrarily large.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weighbridge.functions.columns import named
from weighbridge.llm import arrays
from weighbridge.llm.components import connected_components
from weighbridge.llm.hamming import find_near_edges
from weighbridge.llm.texts import Words, map_texts, text_or_empty
from weighbridge.operators.lookup import lookup
from weighbridge.sources.workspace import checkpoint_dataframe


def with_fingerprint(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Add a SimHash ``fingerprint``: the bits set in more than half of the text's shingle hashes.

    A shingle is ``shingle`` consecutive words, ASCII-lowercased and hashed with XXH64. A shorter
    text is treated as a single shingle. Null texts and texts with no words have fingerprint 0.
    """
    if shingle < 1:
        raise ValueError("A shingle needs at least one word.")
    fingerprint_fn = partial(_compute_fingerprints, shingle=shingle)
    return docs.withColumn(
        "fingerprint", map_texts(lambda: fingerprint_fn, "long", text_or_empty())
    )


def find_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. All texts with no words share
    one component. Duplicate rows are preserved. Rows with a null id are clustered like any other,
    and ``component_id`` is null only if every id in the component is null.
    """
    fingerprints = checkpoint_dataframe(
        with_fingerprint(docs, shingle).select("doc_id", "fingerprint")
    )
    representatives = _min_per_component(fingerprints, "doc_id", max_distance)
    joined = lookup(
        fingerprints,
        representatives.filter("has_company"),
        ["fingerprint"],
        "doc_id",
        "left",
    )
    return joined.selectExpr(
        "doc_id", "fingerprint", "coalesce(first, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, preferring the smallest id."""
    doc_id = F.col("doc_id")
    key = F.struct(doc_id.isNull(), doc_id, F.xxhash64(text_or_empty())).alias("key")
    fingerprints = checkpoint_dataframe(
        with_fingerprint(docs, shingle).select(key, "fingerprint")
    )
    representatives = _min_per_component(fingerprints, "key", max_distance)
    retained_keys = representatives.select(F.col("first").alias("key")).distinct()
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    keyed_docs = docs.select(key, F.struct(*map(named, docs.columns)).alias("row"))
    return (
        keyed_docs.withColumn("copy", row_number)
        .filter("copy = 1")
        .join(retained_keys, "key", "semi")
        .select("row.*")
    )


def _min_per_component(df: DataFrame, order_col: str, max_distance: int) -> DataFrame:
    """Per ``fingerprint``, return its component's minimum ``order_col`` and whether it has multiple rows."""
    nodes = df.groupBy("fingerprint").agg(
        F.min(order_col).alias("own"), F.count("*").alias("n")
    )
    nodes = checkpoint_dataframe(nodes)
    labels = connected_components(find_near_edges(nodes, max_distance)).toDF(
        "fingerprint", "label"
    )
    component_mins = (
        nodes.join(labels, "fingerprint")
        .groupBy("label")
        .agg(F.min("own").alias("least"))
    )
    labels_with_min = lookup(
        labels, checkpoint_dataframe(component_mins), ["label"], "fingerprint"
    )
    return checkpoint_dataframe(
        nodes.join(labels_with_min, "fingerprint", "left").selectExpr(
            "fingerprint",
            "coalesce(least, own) first",
            "n > 1 OR label IS NOT NULL has_company",
        )
    )


def _compute_fingerprints(texts: pa.Array, shingle: int) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    n_shingles = np.maximum(words.counts - shingle + 1, words.counts > 0)
    lengths = np.repeat(np.minimum(words.counts, shingle), n_shingles)
    shingles = words.phrases(arrays.spans(words.bounds[:-1], n_shingles), lengths)
    hashes = arrays.hash_strings(shingles).astype("<i8")
    non_empty = np.flatnonzero(n_shingles)
    shingle_offsets = arrays.lengths_to_offsets(n_shingles)[non_empty]
    result = np.zeros((len(texts), 8), np.uint8)
    for byte_index, byte_plane in enumerate(
        hashes.view(np.uint8).reshape(-1, 8).T.copy()
    ):
        for bit in range(8):
            bit_counts = np.add.reduceat(
                byte_plane >> bit & 1, shingle_offsets, dtype=np.int32
            )
            result[non_empty[2 * bit_counts > n_shingles[non_empty]], byte_index] |= (
                1 << bit
            )
    return pa.array(result.view("<i8").ravel())
