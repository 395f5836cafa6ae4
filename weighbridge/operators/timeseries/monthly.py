"""Granger tests computed from partial aggregates per series and calendar month.

Any range of months can be tested from its summaries alone. A rolling window therefore reads each
point once, and a stream recomputes only the months that changed.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weighbridge.functions import moments
from weighbridge.functions.columns import month_start
from weighbridge.operators.timeseries import autoregression, levels
from weighbridge.operators.timeseries.autoregression import STEP
from weighbridge.operators.timeseries.panel import VARIABLES, Panel

MONTH = "month_start"


def run_rolling_granger_tests(panel: Panel, months: int = 3) -> DataFrame:
    """Run a Granger test on the trailing ``months`` calendar months for each month with data."""
    if months < 1:
        raise ValueError("A window must span at least one month.")
    window_keys = [*panel.keys, "last_month"]
    window_end = F.explode(
        F.expr(f"transform(sequence(0, {months - 1}), i -> add_months({MONTH}, i))")
    )
    end_month_has_data = F.max(MONTH).over(Window.partitionBy(*window_keys)) == F.col(
        "last_month"
    )
    windowed_df = (
        summarise_months(panel)
        .filter("n > 0")
        .withColumn("last_month", window_end)
        .withColumn("has_own_points", end_month_has_data)
        .filter("has_own_points")
    )
    return run_granger_from_summaries(windowed_df, window_keys).withColumnRenamed(
        "last_month", MONTH
    )


def summarise_months(panel: Panel) -> DataFrame:
    """Compute moments of levels and differences, and first and last values, per series and month."""
    keys = (*panel.keys, MONTH)
    monthly_panel = replace(
        panel, points=panel.points.withColumn(MONTH, month_start("ts")), keys=keys
    )
    endpoint_aggs = [
        F.expr(f"{agg_func}({name}0, ts0) AS {prefix}_{name}")
        for prefix, agg_func in (("first", "min_by"), ("last", "max_by"))
        for name in VARIABLES
    ]
    lagged_df = monthly_panel.blocks(1).lagged(1)
    return lagged_df.groupBy(*keys).agg(
        *levels.level_aggregates(), *autoregression.step_aggregates(), *endpoint_aggs
    )


def run_granger_from_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``run_granger_test`` result from each key's monthly summaries, as one series."""
    prior_months = (
        Window.partitionBy(*keys)
        .orderBy(MONTH)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lag_cols = {
        f"{v}1": F.last(f"last_{v}", ignorenulls=True).over(prior_months)
        for v in VARIABLES
    }

    # The difference across a month boundary is in neither summary, so add a separate row for it.
    boundary_terms = {f"d{v}": f"first_{v} - {v}1" for v in VARIABLES} | {
        name: name for name in lag_cols
    }
    boundary_row = {
        "n": "0",
        "n_steps": "1",
        **moments.single_row_covariances(STEP, boundary_terms),
    }
    has_boundary = "n > 0 AND y1 IS NOT NULL"
    partials_df = (
        summaries.withColumns({**lag_cols, "n_steps": F.expr("greatest(n - 1, 0)")})
        .withColumn(
            "is_seam",
            F.expr(f"explode(IF({has_boundary}, array(false, true), array(false)))"),
        )
        .withColumns(
            {
                name: F.expr(f"IF(is_seam, {sql}, {name})")
                for name, sql in boundary_row.items()
            }
        )
    )
    pooled_df = moments.pool_covariances(
        partials_df,
        keys,
        {levels.PREFIX: (VARIABLES, "n"), STEP: (list(boundary_terms), "n_steps")},
        F.sum("n").alias("n"),
        *[F.max(f"noise_{name}").alias(f"noise_{name}") for name in VARIABLES],
    )
    return autoregression.with_p_values(
        pooled_df.select(*keys, "n", autoregression.f_statistic())
    )
