"""Forecasts, backtests and impulse responses from each series' selected model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weighbridge.functions import moments
from weighbridge.functions.columns import all_of, all_non_missing
from weighbridge.operators.lookup import lookup
from weighbridge.operators.timeseries import autoregression, cointegration
from weighbridge.operators.timeseries.causality import (
    MODEL_VEC,
    select_models,
    prepare_model_blocks,
)
from weighbridge.operators.timeseries.panel import (
    VARIABLES,
    Blocks,
    Panel,
    difference_sql,
)
from weighbridge.sources.workspace import checkpoint_dataframe


def forecast(
    panel: Panel | Blocks, steps: int = 7, alpha: float = 0.05, max_order: int = 3
) -> DataFrame:
    """Forecast each pair for which ``run_causality_test`` selects a model, in the original units.

    ``panel`` may also be the output of ``prepare_model_blocks`` called with the same parameters.
    """
    blocks = (
        panel
        if isinstance(panel, Blocks)
        else prepare_model_blocks(panel, alpha, max_order)
    )
    keys = list(blocks.keys)
    initial_state = [
        F.slice(f"last_{name}", 1, F.col("order") + 1).alias(name) for name in VARIABLES
    ]
    models_df = (
        _fit_recurrences(blocks, alpha, max_order)
        .join(_last_differences(blocks, max(max_order, 1)), keys)
        .select(
            *keys,
            "model_type",
            "rule_y",
            "rule_x",
            F.struct(*initial_state).alias("start"),
        )
        .withColumn("step", _explode_steps(steps))
    )
    return models_df.withColumn(
        "state", _state_after_steps(F.col("start"), F.col("step"))
    ).select(
        *keys,
        "step",
        "model_type",
        *[F.col("state")[name][0].alias(name) for name in VARIABLES],
    )


def backtest(
    panel: Panel,
    held_out: Sequence[int] = (7, 14, 21),
    steps: int = 7,
    alpha: float = 0.05,
    max_order: int = 3,
) -> DataFrame:
    """Compute the error of ``forecast`` per series, ``held_out`` size and ``variable``.

    The last ``held_out`` points are excluded, and the model is selected and fitted on the remaining
    ``n_history`` points. ``mae`` is its mean absolute error over the next ``steps`` points, and
    ``naive_mae`` is that of a baseline that repeats the last value. Both are null if no model can
    be fitted to the training data.
    """
    if min(held_out, default=0) < steps:
        raise ValueError("Hold out at least as many points as are forecast.")
    keys = list(panel.keys)
    fold_keys = [*panel.keys, "held_out"]
    points_df = checkpoint_dataframe(panel.points)
    blocks = _with_later_counts(
        prepare_model_blocks(Panel.of(points_df, keys), alpha, max_order)
    )
    holdout_size = F.explode(F.lit(sorted(set(held_out))))

    # Points with a null timestamp are excluded from blocks and models, but count towards ``n_history``.
    null_ts_df = points_df.filter(F.col("ts").isNull() & all_non_missing(VARIABLES))
    folds_df = (
        blocks.frame.select(
            *keys, "n_own", _tail_points(max(held_out) + 1).alias("tail")
        )
        .unionByName(
            null_ts_df.select(*keys, F.lit(1).alias("n_own")), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(
            F.sum("n_own").alias("n"),
            F.sort_array(F.flatten(F.collect_list("tail")), asc=False).alias("tail"),
        )
        .withColumn("held_out", holdout_size)
        # Sorted newest first: the points to forecast, followed by the last training point.
        .withColumn("tail", F.slice("tail", F.col("held_out") - steps + 1, steps + 1))
    )

    forecasts_df = forecast(
        _drop_held_out_points(blocks, holdout_size), steps, alpha, max_order
    )
    last_observed = F.get("tail", steps)
    actual = F.when(F.col("step").isNotNull(), F.get("tail", steps - F.col("step")))

    def build_error_metrics(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("variable"),
            F.greatest(F.max("n") - F.col("held_out"), F.lit(0)).alias("n_history"),
            F.max("model_type").alias("model_type"),
            F.avg(F.abs(F.col(name) - actual[name])).alias("mae"),
            F.avg(F.abs(last_observed[name] - actual[name])).alias("naive_mae"),
        )

    grouped_folds = folds_df.join(forecasts_df, fold_keys, "left").groupBy(*fold_keys)
    metrics_df = grouped_folds.agg(
        F.array(*map(build_error_metrics, VARIABLES)).alias("lines")
    )
    return metrics_df.select(*fold_keys, F.inline("lines"))


def impulse_response(
    panel: Panel, steps: int = 7, alpha: float = 0.05, max_order: int = 3
) -> DataFrame:
    """Compute the response of the levels to a unit shock in ``x``, per modelled series and ``step``.

    ``x_share`` is the share of the forecast error variance of ``y`` explained by the shocks to
    ``x`` that are orthogonal to those to ``y``. All three metrics are null if the fit is invalid.
    """
    keys = list(panel.keys)

    def compute_response_path(shocked_var: str) -> Column:
        state_size = F.col("order") + 1
        initial_state = [
            F.array_repeat(F.lit(float(v == shocked_var)), state_size).alias(v)
            for v in VARIABLES
        ]
        return F.transform(
            F.lit(list(range(steps + 1))),
            lambda k: _state_after_steps(F.struct(*initial_state), k),
        )

    def sum_response_products(left_col: str, right_col: str) -> Column:
        products = F.zip_with(left_col, right_col, lambda a, b: a["y"][0] * b["y"][0])
        return F.aggregate(
            F.slice(products, 1, F.col("step") + 1), F.lit(0.0), lambda acc, x: acc + x
        )

    recurrence_cols = [f"rule_{name}" for name in VARIABLES]
    responses_df = (
        _fit_recurrences(
            prepare_model_blocks(panel, alpha, max_order), alpha, max_order
        )
        .withColumns(
            {
                name: F.col(name).withField("constant", F.lit(0.0))
                for name in recurrence_cols
            }
        )
        .withColumns(
            {f"after_{name}": compute_response_path(name) for name in VARIABLES}
        )
        .withColumn("step", _explode_steps(steps))
    )
    shock_moments = moments.stored("shock")
    x_sum_squares = sum_response_products("after_x", "after_x")
    error_variance = (
        sum_response_products("after_y", "after_y") * shock_moments("y")
        + 2 * sum_response_products("after_y", "after_x") * shock_moments("y", "x")
        + x_sum_squares * shock_moments("x")
    )
    x_share = F.try_divide(
        x_sum_squares * shock_moments.given("y")("x"), error_variance
    )
    metrics = {
        **{f"{name}_response": F.get("after_x", "step")[name][0] for name in VARIABLES},
        "x_share": F.when(x_share < 0, 0.0).when(x_share > 1, 1.0).otherwise(x_share),
    }
    has_fit = all_of(F.col(f"{name}.on_y").isNotNull() for name in recurrence_cols)
    metric_cols = [
        F.when(has_fit, value).alias(name) for name, value in metrics.items()
    ]
    return responses_df.select(*keys, "step", "model_type", *metric_cols)


def _with_later_counts(blocks: Blocks) -> Blocks:
    """Add ``n_later``, the number of points after each block in its series, and materialise.

    Only multi-block series have non-zero counts, so only their blocks appear in the lookup table.
    """
    block_keys = [*blocks.keys, "block_id"]
    sizes_df = blocks.frame.filter("n_own > 0").select(
        *block_keys, "n_own", F.array_max("ts").alias("end")
    )
    newest_first = Window.partitionBy(*blocks.keys).orderBy(F.desc("end"))
    n_later = F.sum("n_own").over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    counts_df = checkpoint_dataframe(
        sizes_df.select(*block_keys, n_later.alias("n_later")).filter("n_later > 0")
    )
    joined_df = lookup(
        blocks.frame, counts_df, block_keys, spread_by="block_id", how="left"
    )
    return Blocks(joined_df.fillna(0, "n_later"), blocks.keys, blocks.depth).stored()


def _count_tail_points(count: Column) -> Column:
    """Count the block's own points among the last ``count`` of its series. Requires ``n_later``."""
    return F.least(F.greatest(count - F.col("n_later"), F.lit(0)), F.col("n_own")).cast(
        "int"
    )


def _tail_points(count: int) -> Column:
    """Return the block's own points among the last ``count`` of its series. Requires ``n_later``."""
    size = _count_tail_points(F.lit(count))
    return F.when(size > 0, F.slice(F.arrays_zip("ts", *VARIABLES), -size, size))


def _drop_held_out_points(blocks: Blocks, held_out: Column) -> Blocks:
    """Drop the last ``held_out`` points of each series by truncating its blocks, without a shuffle."""
    size = F.col("n_context") + F.col("n_own")
    train_df = (
        blocks.frame.withColumn("held_out", held_out)
        .withColumn("n_own", F.col("n_own") - _count_tail_points(F.col("held_out")))
        .filter("n_own > 0")
        .withColumns({name: F.slice(name, 1, size) for name in ("ts", *VARIABLES)})
    )
    return Blocks(train_df.drop("n_later"), (*blocks.keys, "held_out"), blocks.depth)


def _fit_recurrences(blocks: Blocks, alpha: float, max_order: int) -> DataFrame:
    """Return both recurrences, their differencing ``order`` and shock moments per modelled series."""
    is_vec = F.col("model_type") == MODEL_VEC

    def shock_covariance(a: str, b: str) -> Column:
        vec_moments = cointegration.RESIDUAL_MOMENTS
        var_moments = autoregression.residual_moments()
        return F.when(is_vec, vec_moments(f"d{a}", f"d{b}")).otherwise(
            var_moments(f"d{a}", f"d{b}")
        )

    shock_cols = moments.Moments(shock_covariance).columns("shock", VARIABLES)
    return (
        select_models(blocks, alpha, max_order)
        .filter(F.col("model_type").isNotNull())
        .join(cointegration.fit_vecm_with_residuals(blocks), list(blocks.keys))
        .select(
            *blocks.keys,
            "model_type",
            F.when(is_vec, 1).otherwise(F.col("diff_order")).alias("order"),
            *[
                _build_recurrence(name, is_vec).alias(f"rule_{name}")
                for name in VARIABLES
            ],
            *[value.alias(name) for name, value in shock_cols.items()],
        )
    )


def _explode_steps(steps: int) -> Column:
    if steps < 1:
        raise ValueError("Look at least one step ahead.")
    return F.explode(F.sequence(F.lit(1), F.lit(steps)))


def _state_after_steps(initial_state: Column, steps: Column) -> Column:
    return F.aggregate(
        F.array_repeat(F.lit(0), steps),
        initial_state,
        lambda state, _: _advance_state(state),
    )


def _last_differences(blocks: Blocks, max_order: int) -> DataFrame:
    """Return per-series arrays of each variable's latest level and differences up to ``max_order``."""

    def build_latest_array(name: str) -> Column:
        values = [
            f"max_by({difference_sql(name, order)}, ts0)"
            for order in range(max_order + 1)
        ]
        return F.expr(f"array({', '.join(values)}) AS last_{name}")

    return (
        blocks.lagged(max_order)
        .groupBy(*blocks.keys)
        .agg(*map(build_latest_array, VARIABLES))
    )


def _build_recurrence(name: str, is_vec: Column) -> Column:
    """Express a VAR or VECM equation as a linear recurrence for the next differenced value."""
    var_equation = autoregression.equation_columns(name)
    adjustment_coef = F.col(f"alpha_{name}")
    terms = {
        "constant": (F.lit(0.0), var_equation["intercept"]),
        "on_y": (F.col(f"gamma_{name}y"), var_equation["coef_y"]),
        "on_x": (F.col(f"gamma_{name}x"), var_equation["coef_x"]),
        "on_level_y": (adjustment_coef, F.lit(0.0)),
        "on_level_x": (adjustment_coef * F.col("beta_x"), F.lit(0.0)),
    }
    return F.struct(
        *[
            F.when(is_vec, vec).otherwise(var).alias(term)
            for term, (vec, var) in terms.items()
        ]
    )


def _advance_state(state: Column) -> Column:
    """Advance the state by one step. It holds each variable's level and differences, by order."""

    def advance_variable(name: str) -> Column:
        recurrence = F.col(f"rule_{name}")
        current = state[name]
        next_diff = recurrence["constant"]
        for regressor in VARIABLES:
            next_diff += recurrence[f"on_{regressor}"] * F.element_at(
                state[regressor], -1
            )
            next_diff += recurrence[f"on_level_{regressor}"] * state[regressor][0]

        def undo_differencing(_: Column, order: Column) -> Column:
            lower_order_terms = F.slice(current, order + 1, F.size(current) - 1 - order)
            return F.aggregate(lower_order_terms, next_diff, lambda acc, x: acc + x)

        return F.transform(current, undo_differencing).alias(name)

    return F.struct(*map(advance_variable, VARIABLES))
