"""Augmented Dickey-Fuller (ADF) unit root tests, and differencing to make series stationary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions import moments
from weighbridge.operators.lookup import lookup
from weighbridge.operators.timeseries import levels
from weighbridge.operators.timeseries.lag_search import (
    prepare_unit_root_blocks,
    run_unit_root_tests,
)
from weighbridge.operators.timeseries.panel import (
    VARIABLES,
    Blocks,
    Panel,
    difference_sql,
)
from weighbridge.sources.workspace import checkpoint_dataframe


def run_fixed_lag_adf_test(panel: Panel) -> DataFrame:
    """Compute each variable's ADF statistic ``tau`` with 0 and 1 lags, using only aggregates."""
    prefix_by_lags = {lags: f"lag{lags}" for lags in (0, 1)}
    summary_df = (
        panel.blocks(2)
        .lagged(2)
        .groupBy(*panel.keys)
        .agg(
            *levels.level_aggregates(),
            *moments.covariance_aggregates(
                prefix_by_lags[0], levels.step_terms(lags=0)
            ),
            *moments.covariance_aggregates(
                prefix_by_lags[1], levels.step_terms(lags=1)
            ),
        )
    )

    def build_result_struct(name: str, lags: int) -> Column:
        sample_moments = moments.stored(prefix_by_lags[lags])
        target = f"d{name}"
        regressors = [f"d{name}1"] * lags + [f"{name}1"]
        is_valid = levels.can_test(name) & sample_moments.independent(
            [*regressors, target], levels.noise
        )
        degrees_of_freedom = (F.col("n") - 1 - lags) - (2 + lags)
        tau = F.when(
            is_valid, sample_moments.t_ratio(target, regressors, degrees_of_freedom)
        )
        label_cols = [F.lit(name).alias("variable"), F.lit(lags).alias("lags")]
        return F.struct(*label_cols, "n", tau.alias("tau"))

    result_structs = [
        build_result_struct(name, lags) for name in VARIABLES for lags in prefix_by_lags
    ]
    return summary_df.select(*panel.keys, F.inline(F.array(*result_structs)))


def run_adf_test(panel: Panel, alpha: float = 0.05) -> DataFrame:
    """Run an ADF test on each variable, with a constant and the lag order that minimises AIC."""
    results_df = run_unit_root_tests(
        prepare_unit_root_blocks(panel, max_order=0), orders=[0]
    )
    return results_df.drop("diff_order").withColumn(
        "stationary", F.col("p_value") < alpha
    )


def make_stationary(panel: Panel, alpha: float = 0.05, max_order: int = 3) -> DataFrame:
    """Return the points with both variables differenced, at least once, until both are stationary.

    Series that are still non-stationary after ``max_order`` differences are dropped.
    """
    if max_order < 1:
        raise ValueError("max_order must be at least 1.")
    orders = range(1, max_order + 1)
    blocks = prepare_unit_root_blocks(panel, max_order)
    lowest_orders_df = checkpoint_dataframe(
        find_lowest_stationary_order(blocks, orders, alpha)
    )
    matched_blocks_df = lookup(
        blocks.frame, lowest_orders_df, panel.keys, spread_by="block_id"
    )

    def difference_column(name: str) -> Column:
        cases = " ".join(
            f"WHEN {order} THEN {difference_sql(name, order)}" for order in orders
        )
        return F.expr(f"CASE diff_order {cases} END AS {name}")

    return (
        Blocks(matched_blocks_df, blocks.keys, blocks.depth)
        .lagged(max_order, carry=["diff_order"])
        .select(
            *panel.keys,
            F.col("ts0").alias("ts"),
            "diff_order",
            *map(difference_column, VARIABLES),
        )
        .filter(F.col("y").isNotNull())
    )


def find_lowest_stationary_order(
    blocks: Blocks, orders: Sequence[int], alpha: float
) -> DataFrame:
    """Return each series' lowest ``diff_order`` at which both variables are stationary, if any."""

    def collect_orders(name: str) -> Column:
        return F.collect_list(F.when(F.col("variable") == name, F.col("diff_order")))

    return (
        run_unit_root_tests(blocks, orders)
        .filter(F.col("p_value") < alpha)
        .groupBy(*blocks.keys)
        .agg(
            F.array_min(F.array_intersect(*map(collect_orders, VARIABLES))).alias(
                "diff_order"
            )
        )
        .filter(F.col("diff_order").isNotNull())
    )
