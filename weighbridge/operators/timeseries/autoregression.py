"""First-order vector autoregression (VAR) models and Granger causality tests based on them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions import moments
from weighbridge.functions.distributions import f_survival
from weighbridge.operators.timeseries import levels
from weighbridge.operators.timeseries.panel import (
    VARIABLES,
    Blocks,
    Panel,
    difference_sql,
)

STEP = "step"
_MOMENTS = moments.stored(STEP)


def fit_var_model(panel: Panel, order: int = 0) -> DataFrame:
    """Fit a VAR(1) model with an intercept, returning one row per series and ``equation``.

    Both variables are first differenced ``order`` times.
    """

    def build_equation_struct(variable: str) -> Column:
        fields = [
            value.alias(name) for name, value in equation_columns(variable).items()
        ]
        return F.struct(F.lit(variable).alias("equation"), "n", *fields)

    summary_df = summarise_moments(panel.blocks(order + 1), [order])
    return summary_df.select(
        *panel.keys, F.inline(F.array(*map(build_equation_struct, VARIABLES)))
    )


def run_granger_test(panel: Panel, order: int = 0) -> DataFrame:
    """Test whether ``x`` Granger-causes ``y`` at lag 1, after differencing both ``order`` times.

    ``p_ssr`` is the p-value of ``f_stat`` using the degrees of freedom of the single equation.
    ``p_var`` comes from the VAR Wald test, which uses the degrees of freedom of both equations.
    """
    summary_df = summarise_moments(panel.blocks(order + 1), [order])
    return with_p_values(summary_df.select(*panel.keys, "n", f_statistic()))


def summarise_moments(blocks: Blocks, orders: Sequence[int]) -> DataFrame:
    """Aggregate moments per series and ``diff_order`` for ``equation_columns`` and ``f_statistic``."""

    def build_difference_struct(order: int) -> Column:
        terms = [
            f"{difference_sql(v, order, lag)} AS {v}{lag}"
            for v in VARIABLES
            for lag in (0, 1)
        ]
        return F.expr(f"struct({order} AS diff_order, {', '.join(terms)})")

    differenced_df = blocks.lagged(max(orders) + 1).select(
        *blocks.keys,
        F.col("y0").alias("y"),
        F.col("x0").alias("x"),
        F.inline(F.array(*map(build_difference_struct, orders))),
    )
    return differenced_df.groupBy(*blocks.keys, "diff_order").agg(
        *levels.level_aggregates(originals=("y", "x")), *step_aggregates()
    )


def equation_columns(variable: str) -> dict[str, Column]:
    """Return the fitted equation for ``variable`` from a summary row, all null if the fit is invalid."""
    # Regressing the difference instead of the level gives the same residuals with less cancellation error.
    target = f"d{variable}"
    slope_y = _MOMENTS.given("x1").slope(target, "y1")
    slope_x = _MOMENTS.given("y1").slope(target, "x1")
    means = {name: moments.mean(STEP, name) for name in (target, "y1", "x1")}
    ssr = residual_moments()(target) * (F.col("n") - 1)
    estimates = {
        "intercept": means[target] - slope_y * means["y1"] - slope_x * means["x1"],
        "coef_y": slope_y + int(variable == "y"),
        "coef_x": slope_x + int(variable == "x"),
        "residual_variance": F.try_divide(ssr, _degrees_of_freedom()),
    }
    is_valid = _is_valid_fit(target)
    return {name: F.when(is_valid, value) for name, value in estimates.items()}


def residual_moments() -> moments.Moments:
    """Return the residual moments of the ``dy`` and ``dx`` equations from a summary row."""
    return _MOMENTS.given("y1", "x1")


def f_statistic() -> Column:
    """Return ``f_stat`` for lagged ``x`` in the ``y`` equation from a summary row."""
    t_ratio = _MOMENTS.t_ratio("dy", ["y1", "x1"], _degrees_of_freedom())
    return F.when(_is_valid_fit("dy"), F.pow(t_ratio, 2)).alias("f_stat")


def with_p_values(tests_df: DataFrame) -> DataFrame:
    """Add ``p_ssr`` and ``p_var`` to a DataFrame with ``n`` and ``f_stat`` columns."""
    statistic = F.col("f_stat")
    return tests_df.withColumns(
        {
            "p_ssr": f_survival(statistic, _degrees_of_freedom()),
            "p_var": f_survival(statistic, 2 * _degrees_of_freedom()),
        }
    )


def step_aggregates() -> list[Column]:
    """Return aggregates over lagged rows for the moments of the differences and lagged levels."""
    return moments.covariance_aggregates(STEP, levels.step_terms(lags=0))


def _degrees_of_freedom() -> Column:
    """Return the residual degrees of freedom: ``n - 1`` observations minus three coefficients."""
    return F.col("n") - 4


def _is_valid_fit(target: str) -> Column:
    return levels.can_model_pair() & _MOMENTS.independent(
        ["y1", "x1", target], levels.noise
    )
