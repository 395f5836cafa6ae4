"""Pairwise Granger tests within a group: whether one series' ``x`` leads another series' ``y``.

The output has one row per pair of series, but paired points are never shuffled. Series are joined
block by block, and each joined block is reduced to moments within the same task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weighbridge.functions.columns import all_non_missing
from weighbridge.operators.latest import get_latest_records
from weighbridge.operators.ranges import RANGE, split_ranges
from weighbridge.operators.timeseries import autoregression
from weighbridge.operators.timeseries.panel import MIN_POINTS, VARIABLES, Blocks
from weighbridge.session import BLOCK_ROWS
from weighbridge.sources.workspace import checkpoint_dataframe

_PAIR_KEYS = ("leader_id", "follower_id")
_PERIOD_KEYS = (RANGE, "block")

# Number of lookback points needed for one difference and one lag.
_DEPTH = 2


def run_pairwise_granger_tests(
    readings: DataFrame,
    group: str = "market_id",
    series: str = "series_id",
    version: str = "reading_id",
) -> DataFrame:
    """Test each ordered pair of series in a group, using first differences at common timestamps.

    Pairs with too few common timestamps are dropped. Intended for groups with tens of series.
    """
    keys = (group, *_PAIR_KEYS)
    series_df = checkpoint_dataframe(
        _build_series_blocks(readings, group, series, version)
    )
    # When a group spans several periods, a block's first points have no lagged values. They are used
    # only as context here, and are counted in the small boundary blocks between periods instead.
    n_context = F.expr(f"IF(is_one_of_several, least(size(points), {_DEPTH}), 0)")
    interior_df = _join_series_pairs(series_df, group).select(
        *keys, "points", n_context.alias("n_context")
    )
    boundary_df = _build_boundary_blocks(
        _join_series_pairs(series_df.filter("is_one_of_several"), group), keys
    )
    blocks_df = interior_df.unionByName(boundary_df).selectExpr(
        *keys,
        "n_context",
        "size(points) - n_context AS n_own",
        "points.ts",
        "points.y",
        "points.x",
    )
    summary_df = autoregression.summarise_moments(
        Blocks(blocks_df, keys, _DEPTH), orders=[1]
    )
    tests_df = summary_df.filter(F.col("n") >= MIN_POINTS).select(
        *keys, "n", autoregression.f_statistic()
    )
    return autoregression.with_p_values(tests_df)


def _build_series_blocks(
    readings: DataFrame, group: str, series: str, version: str
) -> DataFrame:
    """Partition each group into time periods of bounded size and collect each series' points per period.

    ``ticks`` holds integer timestamp ranks, so equal timestamps within a period share a tick.
    """
    readings = readings.select(series, "ts", version, group, *VARIABLES)
    ranges = split_ranges(readings, [group], ["ts"])
    points_df = get_latest_records(readings, [series, "ts"], version).filter(
        all_non_missing(VARIABLES)
    )

    block_size = BLOCK_ROWS.read(readings.sparkSession)
    time_window = Window.partitionBy(group, RANGE).orderBy("ts")
    full_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_multi_period = ranges.is_split | (F.count("*").over(full_window) > block_size)
    return (
        ranges.number(points_df)
        .withColumns(
            {"tick": F.rank().over(time_window), "is_one_of_several": is_multi_period}
        )
        .withColumn("block", F.ceil(F.col("tick") / block_size))
        .groupBy(
            group, *_PERIOD_KEYS, "is_one_of_several", F.col(series).alias("series")
        )
        .agg(
            F.expr(
                "sort_array(collect_list(struct(tick, double(y) y, double(x) x))) AS p"
            )
        )
        .selectExpr("* EXCEPT (p)", "p.tick AS ticks", "p.y", "p.x")
    )


def _join_series_pairs(blocks_df: DataFrame, group: str) -> DataFrame:
    """Self-join the blocks and return the ``points`` at common timestamps for each pair and period."""
    leaders_df = blocks_df.selectExpr(
        group, *_PERIOD_KEYS, "series AS leader_id", "ticks AS x_ticks", "x"
    )
    followers_df = blocks_df.drop("x").withColumnRenamed("series", "follower_id")
    intersect_udf = F.arrow_udf(
        _intersect_points, "array<struct<ts: int, y: double, x: double>>"
    )
    return (
        followers_df.join(leaders_df.hint("shuffle_merge"), [group, *_PERIOD_KEYS])
        .filter("leader_id <> follower_id")
        # Marked nondeterministic only to stop Spark from re-evaluating the UDF for the filter.
        .withColumn(
            "points", intersect_udf.asNondeterministic()("ticks", "y", "x_ticks", "x")
        )
        .filter("size(points) > 0")
    )


def _build_boundary_blocks(pairs_df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Return each block's first points, prefixed with the pair's last points from earlier periods."""

    def build_tail_sql(array_col: str) -> str:
        return f"slice({array_col}, greatest(size({array_col}) - {_DEPTH}, 0) + 1, {_DEPTH})"

    lookback_window = (
        Window.partitionBy(*keys).orderBy(*_PERIOD_KEYS).rowsBetween(-_DEPTH, -1)
    )
    boundary_exprs = [
        f"slice(points, 1, {_DEPTH}) AS head",
        f"{build_tail_sql('points')} AS tail",
    ]
    return (
        pairs_df.selectExpr(*keys, *_PERIOD_KEYS, *boundary_exprs)
        .withColumn("tails", F.flatten(F.collect_list("tail").over(lookback_window)))
        .withColumn("context", F.expr(build_tail_sql("tails")))
        .selectExpr(
            *keys, "concat(context, head) AS points", "size(context) AS n_context"
        )
    )


def _intersect_points(
    y_ticks: pa.Array, y: pa.Array, x_ticks: pa.Array, x: pa.Array
) -> pa.Array:
    """Intersect each row's sorted tick arrays, using one vectorised binary search for the batch."""
    y_keys, x_keys = (
        ticks.value_parent_indices().to_numpy() << 32 | ticks.flatten().to_numpy()
        for ticks in (y_ticks, x_ticks)
    )
    x_idx = np.searchsorted(x_keys, y_keys).clip(max=len(x_keys) - 1)
    y_idx = np.flatnonzero(x_keys[x_idx] == y_keys)
    columns = [
        y_ticks.flatten().take(y_idx),
        y.flatten().take(y_idx),
        x.flatten().take(x_idx[y_idx]),
    ]
    offsets = np.searchsorted(y_keys[y_idx] >> 32, np.arange(len(y) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, ["ts", "y", "x"])
    )
