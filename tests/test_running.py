"""Test range partitioning, running aggregates and salted joins against built-in Spark operators."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan
from weighbridge.operators.lookup import lookup
from weighbridge.operators.ranges import RANGE, split_ranges
from weighbridge.operators.running import (
    Span,
    highest,
    lowest,
    row_count,
    total,
    with_running_measures,
)
from weighbridge.sources.tables import create_small_dataframe

WINDOW_FRAMES = {
    Span.SO_FAR: (Window.unboundedPreceding, Window.currentRow),
    Span.BEFORE: (Window.unboundedPreceding, -1),
    Span.ONWARD: (Window.currentRow, Window.unboundedFollowing),
    Span.WHOLE_GROUP: (Window.unboundedPreceding, Window.unboundedFollowing),
}


@pytest.fixture(params=[256, 20], ids=["literal cuts", "broadcast cuts"])
def rows(spark, as_if_large, request, monkeypatch):
    monkeypatch.setattr("weighbridge.operators.ranges._SIGNPOSTS", request.param)
    rng = random.Random(5)
    data = [
        (
            row_id,
            rng.choice(["hot", None, f"small {rng.randrange(60)}"]),
            rng.choice(
                [0.0, -0.0, None, float("nan"), rng.random(), rng.randrange(9) / 4]
            ),
            rng.choice([None, rng.randrange(-50, 50), rng.randrange(9)]),
        )
        for row_id in range(900)
    ]
    schema = "id long, key string, place double, value long"
    return create_small_dataframe(spark, data, schema).repartition(5)


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("has_ties", [False, True])
def test_running_measures_match_builtin_window_functions(rows, keys, has_ties):
    order_cols = ["place"] if has_ties else ["place", "id"]
    measures = {
        f"{measure_fn.__name__}_{span.name}": measure_fn(F.col("value"), span)
        for measure_fn in (total, highest, lowest)
        for span in Span
        if not (has_ties and span is Span.BEFORE)
    }
    ranges = split_ranges(rows, keys, order_cols)
    assert ranges.n_cuts > 20
    result = with_running_measures(rows, ranges, measures, "id" if has_ties else None)

    window = Window.partitionBy(*keys).orderBy(*order_cols)
    frame_between = window.rangeBetween if has_ties else window.rowsBetween
    expected_cols = {
        name: measure.aggregate(measure.value).over(
            frame_between(*WINDOW_FRAMES[measure.span])
        )
        for name, measure in measures.items()
    }
    assert_same_rows(result.collect(), rows.withColumns(expected_cols).collect())


def test_only_large_groups_are_split_into_ranges(spark):
    df = spark.range(600_000).withColumn("key", F.expr("IF(id % 3 = 0, -1, id % 5000)"))
    with_range_ids = split_ranges(df, ["key"], ["id"]).number(df)
    sizes = with_range_ids.groupBy("key", RANGE).count().toPandas()
    assert sizes["count"].max() < 10_000
    assert not sizes[sizes.key >= 0].key.duplicated().any()


def test_skewed_sort_key_is_spread_across_partitions(spark):
    df = spark.range(300_000).withColumn("place", F.expr("IF(id % 10 > 0, 7, id)"))
    counted = with_running_measures(
        df, split_ranges(df, [], ["place"]), {"n": row_count()}, "id"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        partition_sizes = (
            counted.groupBy(F.spark_partition_id()).agg(F.count("n")).collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(size for _, size in partition_sizes) < 300_000 / 5


def test_preceding_rows_frame_is_rejected_with_ties(rows):
    with pytest.raises(ValueError, match="without ties"):
        with_running_measures(
            rows, split_ranges(rows, [], ["place"]), {"n": row_count(Span.BEFORE)}, "id"
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_builtin_join(spark, rows, how):
    entries = [("hot", 1), ("hot", 2), (None, 3), ("small 4", 4), ("absent", 5)]
    lookup_df = create_small_dataframe(spark, entries, "key string, extra int")
    result = lookup(rows, lookup_df, ["key"], "id", how)
    assert RANGE in get_physical_plan(result)
    assert_same_rows(result.collect(), rows.join(lookup_df, "key", how).collect())


def test_small_lookup_table_is_broadcast(spark):
    joined = lookup(spark.range(100), spark.range(5), ["id"], "id")
    assert "BroadcastHashJoin" in get_physical_plan(
        joined
    ) and RANGE not in get_physical_plan(joined)


def test_lookup_table_with_few_very_wide_rows_is_not_broadcast(spark):
    wide_df = spark.range(5).select(
        "id", F.array(F.repeat(F.col("id").cast("string"), 20 << 20))
    )
    assert RANGE in get_physical_plan(lookup(spark.range(100), wide_df, ["id"], "id"))
