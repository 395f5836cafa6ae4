"""Running totals, ranks and running min/max over groups of any size.

The results match a plain window function, but large groups are range-partitioned across tasks.
Each task evaluates the window within one range and merges in offsets from the group's other
ranges, which come from a small table aggregated map-side. The input rows are shuffled once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weighbridge.functions.columns import all_of
from weighbridge.operators.ranges import (
    END,
    MAX_RANGES,
    RANGE,
    Ranges,
    build_sort_key,
    split_ranges,
)

_AT_END = "_at_end"
_SALT = "_lane"


class Span(Enum):
    """The window frame of a measure, relative to the current row within its group."""

    SO_FAR = auto()
    BEFORE = auto()
    ONWARD = auto()
    WHOLE_GROUP = auto()


@dataclass(frozen=True)
class Measure:
    """A window aggregate whose partial results can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    span: Span


def total(value: Column, span: Span = Span.SO_FAR) -> Measure:
    """Return a measure that sums ``value`` over the window frame."""
    return Measure(value, F.sum, lambda a, b: F.coalesce(a + b, a, b), span)


def row_count(span: Span = Span.SO_FAR) -> Measure:
    """Return a measure that counts the rows in the window frame."""
    return total(F.lit(1), span)


def highest(value: Column, span: Span = Span.SO_FAR) -> Measure:
    """Return a measure for the maximum non-null ``value`` in the window frame."""
    return Measure(value, F.max, F.greatest, span)


def lowest(value: Column, span: Span = Span.SO_FAR) -> Measure:
    """Return a measure for the minimum non-null ``value`` in the window frame."""
    return Measure(value, F.min, F.least, span)


def with_running_measures(
    df: DataFrame,
    ranges: Ranges,
    measures: Mapping[str, Measure],
    spread_ties_by: str | None = None,
) -> DataFrame:
    """Add one column per measure, using the group keys and sort order of ``ranges``.

    If the sort order can have ties, pass an ID column as ``spread_ties_by``. Tied rows are then
    aggregated together, as in a RANGE frame. A heavily skewed sort value always falls on a range
    boundary, where the result depends only on the range totals, so its rows are salted by that ID.
    """
    has_ties = spread_ties_by is not None
    if has_ties and any(measure.span is Span.BEFORE for measure in measures.values()):
        raise ValueError("Span.BEFORE needs an order without ties.")

    ranged_df = ranges.number(df).withColumn(_AT_END, F.lit(False))
    if has_ties:
        is_at_end = F.col(END).eqNullSafe(build_sort_key(*ranges.order))
        ranged_df = ranges.with_end(ranged_df).withColumn(_AT_END, is_at_end)
    offsets_df = _compute_partition_offsets(
        ranged_df.filter(ranges.is_split), ranges.keys, measures
    )
    partition_cols = [*ranges.keys, RANGE]
    if has_ties:
        salt = F.when(
            F.col(_AT_END), F.pmod(F.xxhash64(spread_ties_by), F.lit(MAX_RANGES))
        )
        ranged_df, partition_cols = ranged_df.withColumn(_SALT, salt), [
            *partition_cols,
            _SALT,
        ]

    ranged_df = ranged_df.withColumns(
        {
            f"_inside_{name}": measure.aggregate(
                F.when(~F.col(_AT_END), measure.value)
            ).over(
                _build_window_spec(
                    Window.partitionBy(*partition_cols),
                    ranges.order,
                    measure.span,
                    has_ties,
                )
            )
            for name, measure in measures.items()
        }
    )
    results = {name: F.col(f"_inside_{name}") for name in measures}
    if ranges.n_cuts:
        join_condition = all_of(
            F.col(name).eqNullSafe(F.col(f"_of_{name}"))
            for name in [*ranges.keys, RANGE, _AT_END]
        )
        # Safe to broadcast: at most three rows per range boundary, regardless of input size.
        ranged_df = ranged_df.join(F.broadcast(offsets_df), join_condition, "left")
        results = {
            name: measure.merge(results[name], F.col(f"_carried_{name}"))
            for name, measure in measures.items()
        }
    return ranged_df.select(
        *df.columns, *[value.alias(name) for name, value in results.items()]
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str = "rank",
) -> DataFrame:
    """Add a 1-based row number within each group. ``order`` must be ascending and have no ties.

    ``df`` is evaluated several times, so pass a plain scan or a checkpointed DataFrame.
    """
    return with_running_measures(df, split_ranges(df, keys, order), {name: row_count()})


def get_top_n_rows(
    df: DataFrame, order: Sequence[Column | str], size: int, name: str
) -> DataFrame:
    """Return the top ``size`` rows, with a 1-based row number as the first column.

    ``order`` must have no ties. Each task keeps only its local top rows, avoiding a global sort.
    """
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(size).select(row_number.alias(name), "*")


def _build_window_spec(
    window: WindowSpec, order: Sequence[Column], span: Span, has_ties: bool
) -> WindowSpec:
    if span is Span.ONWARD:
        # Reverse the sort: a growing frame updates incrementally, a shrinking one is recomputed per row.
        order = [column.desc() for column in order]
    ordered_window = window.orderBy(*order)
    frame_end = {Span.BEFORE: -1, Span.WHOLE_GROUP: Window.unboundedFollowing}.get(
        span, 0
    )
    frame_between = (
        ordered_window.rangeBetween if has_ties else ordered_window.rowsBetween
    )
    return frame_between(Window.unboundedPreceding, frame_end)


def _compute_partition_offsets(
    split_df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """For each partition of a split group, aggregate the rows that its local window excludes."""
    partition_cols = [*keys, RANGE, _AT_END]
    group_window = Window.partitionBy(*keys)
    preceding = group_window.orderBy(RANGE, _AT_END).rowsBetween(
        Window.unboundedPreceding, -1
    )
    following = group_window.orderBy(F.desc(RANGE), F.desc(_AT_END)).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def compute_offset(partition_total: Column, measure: Measure) -> Column:
        windows_by_span = {
            Span.ONWARD: [following],
            Span.WHOLE_GROUP: [preceding, following],
        }
        offset = F.when(F.col(_AT_END), partition_total)
        for window in windows_by_span.get(measure.span, [preceding]):
            offset = measure.merge(
                offset, measure.aggregate(partition_total).over(window)
            )
        return offset

    totals_df = split_df.groupBy(*partition_cols).agg(
        *[
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        ]
    )
    return totals_df.select(
        *[F.col(name).alias(f"_of_{name}") for name in partition_cols],
        *[
            compute_offset(F.col(name), m).alias(f"_carried_{name}")
            for name, m in measures.items()
        ],
    )
