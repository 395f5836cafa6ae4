"""Compute the exact top-k alternatives per decision maker without a full cross join.

An alternative dominated by ``k`` others under all weight vectors of a group cannot be in the top k
of any member. Alternatives are pruned by this rule globally, then per cell of similar weight
vectors. Each task recursively bisects its part of a cell, so more decision makers lead to tighter
final groups and shorter candidate lists to score.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weighbridge.functions.columns import named
from weighbridge.functions.dominance import (
    WeightBounds,
    DominanceFilter,
    generate_shortlists,
)
from weighbridge.operators.ahp.scoring import normalize
from weighbridge.operators.ranges import RANGE, split_ranges
from weighbridge.session import BLOCK_ROWS
from weighbridge.sources.workspace import checkpoint_dataframe

# A cell id is a bitmask of which of the first 8 weights are above average, so at most 256 exist.
_CELL_CRITERIA = 8
_BITS_PER_WEIGHT = 7
_GLOBAL_CELL = -1


def get_top_k_alternatives(
    alternatives: DataFrame,
    id_column: str,
    criteria: Sequence[str],
    vectors: DataFrame,
    k: int,
) -> DataFrame:
    """Return the top ``k`` alternatives per weight vector, with ``rank`` and ``score``.

    ``vectors`` comes from ``build_weight_vectors``. Ids must be integers, and ties are broken by
    ascending id.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    keys = [name for name in vectors.columns if name != "weights"]
    n_criteria = len(criteria)
    bits = [
        f"IF(weights[{i}] > 1 / {n_criteria}, {1 << i}, 0)"
        for i in range(n_criteria)[:_CELL_CRITERIA]
    ]
    vectors = checkpoint_dataframe(vectors.withColumn("cell", F.expr(" + ".join(bits))))
    boxes = _compute_bounding_boxes(vectors, n_criteria)

    shares = F.array(*[F.coalesce(named(name), F.lit(0.0)) for name in criteria])
    candidates = normalize(alternatives, criteria).select(
        F.lit(_GLOBAL_CELL).alias("cell"),
        F.col(id_column).cast("long").alias("id"),
        shares.alias("shares"),
    )
    # Each shuffle co-locates the remaining candidates of many tasks, which allows further pruning.
    candidates = _prune_candidates(candidates, boxes, k).hint("rebalance", "id")
    candidates = _prune_candidates(candidates, boxes, k, into_cells=True).hint(
        "rebalance", "cell"
    )
    block_top_k = _search_top_k(
        vectors,
        checkpoint_dataframe(_prune_candidates(candidates, boxes, k)),
        keys,
        n_criteria,
        k,
    )

    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    ranked_df = block_top_k.select(
        *keys, rank.alias("rank"), F.col("id").alias(id_column), "score"
    )
    return ranked_df.filter(F.col("rank") <= k)


def _compute_bounding_boxes(
    vectors: DataFrame, n_criteria: int
) -> dict[int, WeightBounds]:
    """Return the minimum and maximum weights per cell and across all cells."""
    bounds = [
        F.expr(
            f"array({', '.join(f'{agg_func}(weights[{i}])' for i in range(n_criteria))})"
        )
        for agg_func in ("min", "max")
    ]
    cell_bounds = vectors.groupBy("cell").agg(*bounds).collect()
    boxes = {
        cell: WeightBounds(np.array(low), np.array(high))
        for cell, low, high in cell_bounds
    }
    corners = np.array(list(boxes.values()) or [np.ones((2, n_criteria))])
    return boxes | {
        _GLOBAL_CELL: WeightBounds(corners.min(axis=(0, 1)), corners.max(axis=(0, 1)))
    }


def _prune_candidates(
    candidates: DataFrame,
    boxes: dict[int, WeightBounds],
    k: int,
    into_cells: bool = False,
) -> DataFrame:
    """Drop dominated candidates per partition and cell.

    With ``into_cells``, also replicate the remaining ones to every non-global cell and prune there.
    """

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = {cell: DominanceFilter(box, k) for cell, box in boxes.items()}
        for batch in batches:
            cells, ids = batch["cell"].to_numpy(), batch["id"].to_numpy()
            shares = _to_matrix(batch["shares"])
            for cell in np.unique(cells).tolist():
                rows = np.flatnonzero(cells == cell)
                rows = rows[filters[cell].survivors(ids[rows], shares[rows])]
                rows_by_cell = {cell: rows}
                if into_cells:
                    target_cells = filters.keys() - {_GLOBAL_CELL}
                    rows_by_cell = {
                        target: rows[filters[target].survivors(ids[rows], shares[rows])]
                        for target in target_cells
                    }
                for target, rows in rows_by_cell.items():
                    yield batch.take(rows).set_column(
                        0, "cell", np.full(len(rows), target, np.int32)
                    )

    return candidates.mapInArrow(
        prune_partition, "cell int, id long, shares array<double>"
    )


def _search_top_k(
    vectors: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    n_criteria: int,
    k: int,
) -> DataFrame:
    """Cogroup each cell's vector ranges with its candidate blocks, keeping the top k per block."""

    def compute_block_top_k(vector_table: pa.Table, block: pa.Table) -> pa.Table:
        columns = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        if len(vector_table) and len(block):
            block = block.sort_by("id")
            ids = block["id"].to_numpy()
            shares = _to_matrix(block["shares"].combine_chunks())
            weights = _to_matrix(vector_table["weights"].combine_chunks())
            for group, shortlist in generate_shortlists(weights, ids, shares, k):
                scores = sum(map(np.outer, weights[group].T, shares[shortlist].T))
                top_indices = np.argsort(-scores, kind="stable")[:, :k]
                columns[0].append(group.repeat(top_indices.shape[1]))
                columns[1].append(ids[shortlist[top_indices]].ravel())
                columns[2].append(np.take_along_axis(scores, top_indices, 1).ravel())
        rows, ids, scores = (pa.array(np.concatenate(chunks)) for chunks in columns)
        return pa.table(
            [*vector_table.select(keys).take(rows).columns, ids, scores], schema.names
        )

    (max_cell_size,) = candidates.groupBy("cell").count().agg(F.max("count")).first()
    n_blocks = math.ceil((max_cell_size or 1) / BLOCK_ROWS.read(vectors.sparkSession))
    ranges = split_ranges(vectors, ["cell"], [_z_order(n_criteria), F.xxhash64(*keys)])
    block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    replicated_vectors = ranges.number(vectors).withColumn("block", block_ids)
    blocks = ranges.repeat_per_range(
        candidates.withColumn("block", F.pmod(F.hash("id"), n_blocks))
    )
    group_keys = ["cell", RANGE, "block"]
    schema = vectors.select(*keys).schema.add("id", "long").add("score", "double")
    return (
        replicated_vectors.groupBy(*group_keys)
        .cogroup(blocks.groupBy(*group_keys))
        .applyInArrow(compute_block_top_k, schema)
    )


def _z_order(n_criteria: int) -> Column:
    """Interleave the weights' leading bits into a Z-order key that clusters similar vectors."""
    n = min(n_criteria, _CELL_CRITERIA)
    bits = [
        f"shiftleft(floor(weights[{i}] * {2 ** (_BITS_PER_WEIGHT - level)}) & 1, {level * n + i})"
        for level in range(_BITS_PER_WEIGHT)
        for i in range(n)
    ]
    return F.expr(" + ".join(bits))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
