"""Deterministic pseudorandom ordering of rows within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.columns import named
from weighbridge.operators.running import with_rank


def with_hashed_row_number(
    df: DataFrame, group_col: str, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a contiguous, zero-based row number within each group, ordered by a hash of ``keys``.

    Large groups are split across tasks. Rows with equal keys get consecutive numbers in arbitrary
    order. ``df`` is evaluated several times, so pass a table scan or a checkpointed DataFrame.
    """
    key = F.struct(*map(named, keys))
    hashed = df.select(
        named(group_col).alias("group"),
        F.xxhash64(F.lit(output_col), key).alias("draw"),
        key.alias("key"),
        F.struct(*map(named, df.drop(output_col).columns)).alias("row"),
    )
    ranked = with_rank(hashed, ["group"], ["draw", "key"])
    return ranked.select("row.*", (F.col("rank") - 1).alias(output_col))
