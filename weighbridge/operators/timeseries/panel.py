"""Panel data of paired time series, partitioned into overlapping blocks of bounded size."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weighbridge.functions.columns import all_non_missing, null_if_nan
from weighbridge.operators.latest import get_latest_records
from weighbridge.operators.ranges import RANGE, Ranges, split_ranges
from weighbridge.operators.running import Measure, Span, highest, with_running_measures
from weighbridge.session import BLOCK_ROWS
from weighbridge.sources.workspace import checkpoint_dataframe

VARIABLES = ("y", "x")
_POINT_COLUMNS = ("ts", *VARIABLES)

# Series with fewer points are not tested.
MIN_POINTS = 20

# Above this squared correlation, y and x are treated as the same series in different units.
COLLINEARITY_THRESHOLD = 0.9999985

# Differences below this fraction of a variable's largest value are treated as floating-point error.
RELATIVE_NOISE = 1e-14


@dataclass(frozen=True)
class Panel:
    """Points ``(keys..., ts, y, x)``, one per series and time, with ranges that split long series.

    Keys and timestamps must not be null. Values may be null or NaN.
    """

    points: DataFrame
    keys: tuple[str, ...]
    ranges: Ranges

    @classmethod
    def of(
        cls,
        points: DataFrame,
        keys: Sequence[str],
        ts: str = "ts",
        y: str = "y",
        x: str = "x",
    ) -> "Panel":
        """Create a panel from a scan or checkpoint that has one row per series and timestamp."""
        points = _select_standard_columns(points, keys, ts, y, x)
        return cls(points, tuple(keys), split_ranges(points, keys, ["ts"]))

    @classmethod
    def from_readings(
        cls,
        readings: DataFrame,
        keys: Sequence[str] = ("series_id",),
        version: str = "reading_id",
    ) -> "Panel":
        """Create a panel from the latest reading for each series and timestamp."""
        raw_df = _select_standard_columns(readings, [*keys, version], "ts", "y", "x")
        points = get_latest_records(raw_df, [*keys, "ts"], version).drop(version)
        return cls(points, tuple(keys), split_ranges(raw_df, keys, ["ts"]))

    def differences(self) -> DataFrame:
        """Return ``dy`` and ``dx`` per point: each variable's change since its last valid value."""
        cleaned_cols = {name: null_if_nan(name) for name in VARIABLES}

        def last_non_null(name: str) -> Measure:
            value = F.col(name)
            return highest(
                F.when(value.isNotNull(), F.struct("ts", value)), Span.BEFORE
            )

        measures = {f"last_{name}": last_non_null(name) for name in VARIABLES}
        diff_cols = [
            (F.col(v) - F.col(f"last_{v}")[v]).alias(f"d{v}") for v in VARIABLES
        ]
        return with_running_measures(
            self.points.withColumns(cleaned_cols), self.ranges, measures
        ).select(*self.keys, "ts", *diff_cols)

    def blocks(self, depth: int) -> "Blocks":
        """Group the points that have both values into blocks with ``depth`` points of lookback."""
        partition_cols = [*self.keys, RANGE]
        ranged_df = self.ranges.number(self.points).withColumns(
            # Null the timestamp of an incomplete point but keep the row, so its series isn't dropped.
            {
                "ts": F.when(all_non_missing(VARIABLES), F.col("ts")),
                "is_context": F.lit(False),
            }
        )
        if self.ranges.n_cuts:
            ranged_df = ranged_df.unionByName(self._context(ranged_df, depth))

        block_size = max(BLOCK_ROWS.read(self.points.sparkSession), depth)
        time_window = (
            Window.partitionBy(*partition_cols)
            .orderBy("ts")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        first_block, last_block = (
            f"IF(ts IS NULL, 0, (index + {offset}) DIV {block_size})"
            for offset in (0, depth)
        )
        point = F.expr("IF(ts IS NULL, NULL, struct(ts, y, x))")
        blocks_df = (
            ranged_df.withColumn("index", F.count("ts").over(time_window) - 1)
            .withColumn(
                "block", F.expr(f"explode(sequence({first_block}, {last_block}))")
            )
            .groupBy(*partition_cols, "block")
            .agg(
                F.expr(
                    f"int(count_if(is_context OR block > {first_block})) AS n_context"
                ),
                F.sort_array(F.collect_list(point)).alias("points"),
            )
            .filter("size(points) > n_context OR n_context = 0")
            .select(
                *self.keys,
                F.xxhash64(RANGE, "block").alias("block_id"),
                "n_context",
                F.expr("size(points) - n_context AS n_own"),
                *[f"points.{name}" for name in _POINT_COLUMNS],
            )
        )
        return Blocks(blocks_df, self.keys, depth)

    def _context(self, ranged_df: DataFrame, depth: int) -> DataFrame:
        """Copy the last points of each range into the ranges that start within ``depth`` points."""
        latest_first = Window.partitionBy(*self.keys, RANGE).orderBy(F.desc("ts"))
        tails_df = (
            ranged_df.filter(self.ranges.is_split & F.col("ts").isNotNull())
            .withColumn("age", F.row_number().over(latest_first))
            .filter(F.col("age") <= depth)
        )
        # This window covers only the tail rows. Ranges shorter than `depth` are included in full.
        time_window = Window.partitionBy(*self.keys).orderBy("ts")
        full_window = time_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        last_range = F.coalesce(
            F.lead(RANGE, depth).over(time_window), F.max(RANGE).over(full_window)
        )
        return (
            tails_df.withColumns({"reach": last_range, "is_context": F.lit(True)})
            .filter(F.col("reach") > F.col(RANGE))
            .withColumn(RANGE, F.explode(F.sequence(F.col(RANGE) + 1, "reach")))
            .select(*ranged_df.columns)
        )


@dataclass(frozen=True)
class Blocks:
    """Rows of time-ordered arrays ``ts``, ``y`` and ``x``. Most series fit in a single block.

    The first ``n_context`` points of a block duplicate up to ``depth`` points that precede its
    ``n_own`` points, so lags need no further shuffle. A series without points has an empty block.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    depth: int

    def stored(self) -> "Blocks":
        """Checkpoint the blocks so that several statistics can reuse them."""
        return replace(self, frame=checkpoint_dataframe(self.frame))

    def lagged(self, depth: int, carry: Sequence[str] = ()) -> DataFrame:
        """Explode to one row per point with ``ts0``, ``y0``, ``x0`` and lags ``ts1``, ``y1``, etc.

        Lags before the start of a series are null. An empty block yields one row of null values.
        """
        if depth > self.depth:
            raise ValueError(
                f"These blocks look back {self.depth} points, not {depth}."
            )
        padded_cols = {
            n: F.expr(f"concat(array_repeat(NULL, {depth}), {n})")
            for n in _POINT_COLUMNS
        }
        lag_slices = {
            f"{name}{lag}": f"slice({name}, n_context + {depth - lag + 1}, n_own)"
            for name in _POINT_COLUMNS
            for lag in range(depth + 1)
        }
        points = F.expr(
            f"inline_outer(arrays_zip({', '.join(lag_slices.values())}))"
        ).alias(*lag_slices)
        return self.frame.withColumns(padded_cols).select(*self.keys, *carry, points)


def difference_sql(variable: str, order: int = 1, lag: int = 0) -> str:
    """Build SQL over ``lagged`` rows for a variable differenced ``order`` times at lag ``lag``."""
    if order == 0:
        return f"{variable}{lag}"
    return f"({difference_sql(variable, order - 1, lag)} - {difference_sql(variable, order - 1, lag + 1)})"


def _select_standard_columns(
    df: DataFrame, keep: Sequence[str], ts: str, y: str, x: str
) -> DataFrame:
    value_cols = [
        F.col(y).cast("double").alias("y"),
        F.col(x).cast("double").alias("x"),
    ]
    return df.select(*keep, F.col(ts).alias("ts"), *value_cols)
