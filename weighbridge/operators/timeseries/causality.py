"""Model selection for each series pair, used for Granger causality testing and forecasting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.operators.ranges import split_ranges
from weighbridge.operators.running import Span, lowest, row_count, with_running_measures
from weighbridge.operators.timeseries import autoregression, cointegration, stationarity
from weighbridge.operators.timeseries.lag_search import prepare_unit_root_blocks
from weighbridge.operators.timeseries.panel import Blocks, Panel
from weighbridge.sources.workspace import checkpoint_dataframe

MODEL_VAR_LEVELS = "VAR"
MODEL_VEC = "VEC"
MODEL_VAR_DIFF_TEMPLATE = "VAR_DIFF_%d"


def run_causality_test(
    panel: Panel, alpha: float = 0.05, max_order: int = 3
) -> DataFrame:
    """Select a ``model_type`` per series and return the ``p_value`` of its Granger causality test.

    The null hypothesis is that ``x`` does not Granger-cause ``y``. Stationary pairs use a VAR in
    levels (``VAR``) and cointegrated pairs use an error-correction model (``VEC``). All others are
    differenced until stationary (``VAR_DIFF_1`` and up). Both columns are null if no model can be
    fitted.
    """
    blocks = prepare_model_blocks(panel, alpha, max_order)
    models_df = select_models(blocks, alpha, max_order)
    return models_df.select(*panel.keys, "n", "model_type", "p_value")


def control_false_discoveries(
    tests_df: DataFrame, id_column: str, rate: float = 0.05
) -> DataFrame:
    """Control the false discovery rate with the Benjamini-Hochberg (1995) procedure.

    Drops rows with a null ``p_value`` and adds the ``q_value`` and ``discovered`` columns.
    """
    tests_df = checkpoint_dataframe(tests_df.filter(F.col("p_value").isNotNull()))
    ranges = split_ranges(tests_df, [], ["p_value"])
    ranked_df = with_running_measures(
        tests_df, ranges, {"n_as_small": row_count()}, spread_ties_by=id_column
    )
    q_value = lowest(
        F.col("p_value") * (ranges.n_rows / F.col("n_as_small")), Span.ONWARD
    )
    return (
        with_running_measures(
            checkpoint_dataframe(ranked_df),
            ranges,
            {"q_value": q_value},
            spread_ties_by=id_column,
        )
        .withColumn("discovered", F.col("q_value") <= rate)
        .drop("n_as_small")
    )


def prepare_model_blocks(panel: Panel, alpha: float, max_order: int) -> Blocks:
    """Validate the model selection parameters and materialise the required blocks."""
    if not 0 < alpha < 1:
        raise ValueError("The test level must lie between 0 and 1.")
    if max_order < 0:
        raise ValueError("max_order can't be negative.")
    return prepare_unit_root_blocks(panel, max_order)


def select_models(blocks: Blocks, alpha: float, max_order: int) -> DataFrame:
    """Return each series' ``model_type``, ``p_value`` and moments at the selected ``diff_order``."""
    keys = list(blocks.keys)
    orders = range(max_order + 1)
    stationarity_df = stationarity.find_lowest_stationary_order(blocks, orders, alpha)
    cointegration_df = cointegration.run_engle_granger_test(blocks, alpha).select(
        *keys, "cointegrated"
    )

    order = F.col("diff_order")
    selected_model = (
        F.when(order == 0, MODEL_VAR_LEVELS)
        .when(F.col("cointegrated"), MODEL_VEC)
        .when(order > 0, F.format_string(MODEL_VAR_DIFF_TEMPLATE, order))
    )
    tested_order = F.when(F.col("cointegrated") | order.isNull(), 0).otherwise(order)
    models_df = cointegration_df.join(stationarity_df, keys, "left").select(
        *keys, selected_model.alias("model_type"), tested_order.alias("diff_order")
    )
    summary_df = autoregression.summarise_moments(blocks, orders).select(
        "*", autoregression.f_statistic()
    )
    tests_df = autoregression.with_p_values(
        models_df.join(summary_df, [*keys, "diff_order"])
    )

    model_type = F.col("model_type")
    wald_p_value = F.when(model_type.isNotNull(), F.col("p_var"))
    p_value = F.when(model_type == MODEL_VEC, F.col("p_ssr")).otherwise(wald_p_value)
    fitted_model = F.when(p_value.isNotNull(), model_type)
    n_points = F.col("n") + order
    return tests_df.withColumns(
        {"n": n_points, "model_type": fitted_model, "p_value": p_value}
    )
