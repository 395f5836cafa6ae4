"""Range-partition skewed groups so that no single task receives an entire large group.

A window or a join sends all rows of a key to one task. This module uses a bounded sample to choose
range boundaries (cuts) within oversized groups, and assigns each row to a range by binary search.
Small groups are not split. Sampling only affects load balancing, never the results. The boundaries
are computed once, so a retried task assigns every row to the same range.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.columns import (
    decode_literal,
    named,
    quote_identifier,
    encode_literal,
    with_count_below,
)
from weighbridge.session import MIN_RANGE_ROWS
from weighbridge.sources.workspace import checkpoint_dataframe

RANGE = "_range"
END = "_end"

# Limits the size of the sample, the boundary table and every table with one row per range.
MAX_RANGES = 65_536

_MIN_RANGES = 256
_RANGES_PER_PARTITION = 4
_TARGET_RANGE_ROWS = 1_000_000
_SAMPLES_PER_RANGE = 16

# Maximum number of boundaries inlined in the query plan, since literals are copied into every task.
# With more boundaries than this, the binary search continues in a broadcast table.
_SIGNPOSTS = 256


@dataclass(frozen=True)
class Ranges:
    """Range boundaries within the groups ``keys``, sorted by ``order`` ascending with nulls first.

    The methods accept any DataFrame that has the key and order columns. ``is_split`` indicates
    whether a row's group has boundaries. ``signposts`` is a sparse index over ``cuts``: an array
    literal containing every ``spacing``-th boundary.
    """

    keys: tuple[str, ...]
    order: tuple[Column, ...]
    n_rows: int
    n_cuts: int
    is_split: Column
    place: Column
    cuts: DataFrame
    signposts: Column
    spacing: int

    def number(self, df: DataFrame) -> DataFrame:
        """Add each row's ``RANGE`` ID. IDs increase with the sort order, and ties share an ID."""
        keyed = df.withColumn("_place", F.when(self.is_split, self.place))
        return self._count_cuts(keyed, RANGE, "< _place").drop("_place")

    def repeat_per_range(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every ``RANGE`` in its group. Requires only the key columns."""
        df = df.withColumn("_group", F.when(self.is_split, _group_key(self.keys)))
        df = self._count_cuts(df, "_first", ".group < _group")
        df = self._count_cuts(df, "_last", ".group <= _group")
        range_ids = F.explode(F.sequence("_first", "_last"))
        return df.withColumn(RANGE, range_ids).drop("_group", "_first", "_last")

    def with_end(self, df: DataFrame) -> DataFrame:
        """Add ``END``, the inclusive upper bound on the sort key of each row's ``RANGE``.

        ``END`` is null for the last range of a group.
        """
        upper_bound = F.when(
            F.col("_cut.group") == _group_key(self.keys), F.col("_cut.position")
        )
        return (
            self._with_cut(df, F.col(RANGE)).withColumn(END, upper_bound).drop("_cut")
        )

    def _count_cuts(self, df: DataFrame, output_col: str, comparison: str) -> DataFrame:
        df = with_count_below(
            df, output_col, self.signposts, self.n_cuts // self.spacing, comparison
        )
        df = df.withColumn(output_col, F.col(output_col) * self.spacing)
        stride = self.spacing
        while stride := stride // 2:
            next_count = F.expr(f"{output_col} + IF(_cut {comparison}, {stride}, 0)")
            probed = self._with_cut(df, F.col(output_col) + (stride - 1))
            df = probed.withColumn(output_col, next_count).drop("_cut")
        return df

    def _with_cut(self, df: DataFrame, index: Column) -> DataFrame:
        if self.spacing == 1:
            return df.withColumn("_cut", F.get(self.signposts, index))
        return df.join(F.broadcast(self.cuts), index == F.col("_index"), "left").drop(
            "_index"
        )


def split_ranges(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> Ranges:
    """Count and sample ``df`` to compute range boundaries for its large groups.

    If ``keys`` is empty, all rows form one group. ``df`` is read twice, so pass a table scan or a
    checkpoint. To sort in descending order, negate the column.
    """
    order = tuple(
        named(column) if isinstance(column, str) else column for column in order
    )
    composite_key = F.struct(
        _group_key(keys).alias("group"), build_sort_key(*order).alias("position")
    )
    n_rows = df.count()
    rows_per_range = _choose_rows_per_range(df.sparkSession, n_rows)
    spacing = 2 ** math.ceil(math.log2(max(1, n_rows / rows_per_range / _SIGNPOSTS)))

    # A table that fits in one range needs no boundaries, so skip the second scan.
    boundaries = _choose_cut_points(
        df if n_rows > rows_per_range else df.limit(0), composite_key, rows_per_range
    )
    if spacing > 1:
        boundaries = checkpoint_dataframe(boundaries)
    key_fields = ", ".join(f"cut.group.{quote_identifier(key)}" for key in keys) or "0"
    sparse_index, key_hashes = boundaries.select(
        encode_literal(F.expr(f"filter(cuts, (cut, i) -> (i + 1) % {spacing} = 0)")),
        F.expr(f"transform(cuts, cut -> xxhash64({key_fields}))"),
    ).first()

    cuts_type = boundaries.schema["cuts"].dataType.toNullable()
    return Ranges(
        keys=tuple(keys),
        order=order,
        n_rows=n_rows,
        n_cuts=len(key_hashes),
        is_split=_has_fingerprint(df, keys, set(key_hashes)),
        place=composite_key.cast(cuts_type.elementType),
        cuts=boundaries.selectExpr("posexplode(cuts) AS (_index, _cut)"),
        signposts=decode_literal(sparse_index, cuts_type),
        spacing=spacing if key_hashes else 1,
    )


def build_sort_key(*order: Column) -> Column:
    """Pack sort columns into a struct that preserves their order and is comparable with ``END``."""
    return F.struct(
        *[column.alias(f"by_{index}") for index, column in enumerate(order)]
    )


def _choose_rows_per_range(spark: SparkSession, n_rows: int) -> int:
    """Target several ranges per shuffle partition, avoiding very small or very large ranges."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_ranges = max(
        _MIN_RANGES, _RANGES_PER_PARTITION * n_partitions, n_rows / _TARGET_RANGE_ROWS
    )
    return max(
        MIN_RANGE_ROWS.read(spark), math.ceil(n_rows / min(target_ranges, MAX_RANGES))
    )


def _choose_cut_points(
    df: DataFrame, composite_key: Column, rows_per_range: int
) -> DataFrame:
    """Sample ``df`` and return one row with the sorted range boundaries in the array ``cuts``."""
    stride = min(_SAMPLES_PER_RANGE, rows_per_range)
    sample = df.sample(fraction=stride / rows_per_range, seed=1).agg(
        F.sort_array(F.collect_list(composite_key)).alias("places")
    )
    # Every stride-th sampled key is a candidate. Keep it only if the previous candidate is in the
    # same group, which means the group is large enough to fill a range.
    is_boundary = (
        f"(p, i) -> i % {stride} = 0 AND p.group = get(places, i - {stride}).group"
    )
    return sample.selectExpr(f"filter(places, {is_boundary}) AS cuts")


def _group_key(keys: Sequence[str]) -> Column:
    return F.struct(*map(named, keys)) if keys else F.lit(0)


def _has_fingerprint(
    df: DataFrame, keys: Sequence[str], key_hashes: set[int]
) -> Column:
    """Return a predicate that matches rows in split groups by their key hash.

    A hash collision is harmless: it only causes a small group to be treated as split.
    """
    if not keys or not key_hashes:
        return F.lit(not keys)
    dtypes = dict(df.dtypes)
    typed_keys = ", ".join(
        f"CAST({quote_identifier(key)} AS {dtypes[key]})" for key in keys
    )
    return F.expr(
        f"xxhash64({typed_keys}) IN ({', '.join(map(str, sorted(key_hashes)))})"
    )
