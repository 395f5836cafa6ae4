"""Join a lookup table onto a large DataFrame, handling skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from weighbridge.operators.ranges import RANGE, split_ranges
from weighbridge.session import BROADCAST_BYTES, BROADCAST_ROWS


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``table`` onto ``rows`` using a broadcast join or a salted join.

    If the table is within the row and byte thresholds, it is broadcast and ``rows`` is not
    shuffled. Otherwise both sides are shuffled, and each skewed key is salted in proportion to its
    share of the rows. The salt is derived from ``spread_by``, a column that varies within a key.
    ``how`` is an inner, left, semi or anti join. Either side may be scanned more than once.
    """
    spark = rows.sparkSession
    n_rows, n_bytes = table.agg(
        F.count("*"), F.sum(_estimate_size_bytes(F.struct("*"), table.schema))
    ).first()
    if n_rows <= BROADCAST_ROWS.read(spark) and (n_bytes or 0) <= BROADCAST_BYTES.read(
        spark
    ):
        return rows.join(F.broadcast(table), list(keys), how)

    ranges = split_ranges(rows, keys, [F.xxhash64(spread_by)])
    return (
        ranges.number(rows)
        .join(ranges.repeat_per_range(table), [*keys, RANGE], how)
        .drop(RANGE)
    )


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value, in bytes."""
    base_size = F.lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            base_size,
        )
    if isinstance(data_type, ArrayType):
        total_size = F.aggregate(
            value,
            base_size,
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
        return F.coalesce(total_size, base_size)
    if isinstance(data_type, StringType | BinaryType):
        return F.coalesce(base_size + F.octet_length(value), base_size)
    return base_size
