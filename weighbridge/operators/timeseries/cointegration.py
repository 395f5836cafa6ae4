"""Cointegration tests and vector error-correction models (VECM) for ``y`` and ``x``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions import moments
from weighbridge.functions.columns import all_of
from weighbridge.functions.distributions import ENGLE_GRANGER
from weighbridge.functions.moments import Moments
from weighbridge.operators.timeseries import levels
from weighbridge.operators.timeseries.panel import VARIABLES, Blocks

# Number of lookback points the input blocks must provide.
DEPTH = 2

VECM_COEFFICIENTS = (
    "beta_x",
    "alpha_y",
    "alpha_x",
    "gamma_yy",
    "gamma_yx",
    "gamma_xy",
    "gamma_xx",
)

# Residual moments of ``dy`` and ``dx``, read from the output of ``fit_vecm_with_residuals``.
RESIDUAL_MOMENTS = moments.stored("residual")

# A squared canonical correlation above this threshold is treated as a perfect fit.
_PERFECT_FIT_THRESHOLD = 1 - 1e-10


def run_engle_granger_test(blocks: Blocks, alpha: float = 0.05) -> DataFrame:
    """Run the Engle-Granger (1987) test: a unit-root test on the residuals of ``y`` on ``x``.

    The residual is linear in ``y`` and ``x``, so its moments are derived from theirs and both
    regressions need only one pass over the data. Collinear pairs are reported as cointegrated
    without testing.
    """
    summary_df = (
        blocks.lagged(DEPTH)
        .groupBy(*blocks.keys)
        .agg(
            *levels.level_aggregates(),
            *moments.covariance_aggregates("later", levels.step_terms(lags=1)),
            *moments.raw_product_aggregates("raw", levels.step_terms(lags=1)),
            *[
                F.expr(f"max(IF(y2 IS NULL, {value}, NULL)) AS first_{name}")
                for name, value in levels.step_terms(lags=0).items()
            ],
        )
    )
    slope = F.when(levels.can_test("y", "x"), levels.MOMENTS.slope("y", "x"))
    intercept = moments.mean(levels.PREFIX, "y") - slope * moments.mean(
        levels.PREFIX, "x"
    )
    residuals_df = summary_df.withColumns(
        {"intercept": intercept, "slope": slope}
    ).withColumns(_residual_moments())

    n = F.col("n")
    common_sample = moments.stored("shared")
    full_sample = moments.stored("every")
    noise = F.col("noise_y") + F.abs("slope") * F.col("noise_x")

    def compute_tau(sample: Moments, regressors: list[str], dof: Column) -> Column:
        is_valid = sample.independent([*regressors, "de"], lambda _: noise)
        return F.when(is_valid, sample.t_ratio("de", regressors, dof))

    # Compare AIC on the common sample of n - 2 rows, where an extra coefficient adds a penalty of 2.
    aic_penalty = F.exp(F.try_divide(F.lit(2), n - 2))
    use_lag = common_sample.given("e1", "de1")(
        "de"
    ) * aic_penalty < common_sample.given("e1")("de")
    tau_lag1 = compute_tau(common_sample, ["de1", "e1"], n - 4)
    tau_lag0 = compute_tau(full_sample, ["e1"], n - 2)
    selected_tau = F.when(use_lag, tau_lag1).otherwise(tau_lag0)
    tests_df = residuals_df.select(
        *blocks.keys,
        "intercept",
        "slope",
        F.when(use_lag, 1).otherwise(0).alias("lags"),
        F.when(levels.can_model_pair(), selected_tau).alias("tau"),
        (levels.can_test("y", "x") & levels.is_collinear()).alias("is_collinear"),
    )
    p_value = F.when(F.col("is_collinear"), 0.0).otherwise(
        ENGLE_GRANGER.p_value(F.col("tau"))
    )
    lags = F.when(F.col("tau").isNotNull(), F.col("lags"))
    return (
        tests_df.withColumns({"lags": lags, "p_value": p_value})
        .withColumn("cointegrated", F.col("p_value") < alpha)
        .drop("is_collinear")
    )


def fit_vecm(blocks: Blocks) -> DataFrame:
    """Fit a rank-one Johansen (1991) VECM with one lag and no constant.

    The error-correction term ``e`` is the lagged value of ``y + beta_x * x``. The first difference
    of ``y`` is modelled as ``alpha_y * e`` plus ``gamma_yy`` and ``gamma_yx`` times the lagged
    differences of ``y`` and ``x``. The equation for ``x`` is analogous.
    """
    return fit_vecm_with_residuals(blocks).select(*blocks.keys, *VECM_COEFFICIENTS)


def fit_vecm_with_residuals(blocks: Blocks) -> DataFrame:
    """Return the output of ``fit_vecm`` plus the columns read by ``RESIDUAL_MOMENTS``."""
    summary_df = (
        blocks.lagged(DEPTH)
        .groupBy(*blocks.keys)
        .agg(
            *levels.level_aggregates(),
            *moments.raw_product_aggregates("raw", levels.step_terms(lags=1)),
        )
    )
    raw = moments.stored("raw")
    partial = moments.stored("net")
    partial_moment_cols = raw.given("dy1", "dx1").columns(
        "net", ["dy", "dx", "y1", "x1"]
    )
    beta_df = _with_cointegrating_vector(summary_df.withColumns(partial_moment_cols))

    error_moments = partial.with_sum("e", "y1", F.col("beta_x"), "x1")
    alphas = {
        f"alpha_{name}": error_moments.slope(f"d{name}", "e") for name in VARIABLES
    }

    def estimate_gamma(name: str, regressor: str, control: str) -> Column:
        conditional = raw.given(control).with_sum("e", "y1", F.col("beta_x"), "x1")
        return conditional.with_sum(
            "u", f"d{name}", -F.col(f"alpha_{name}"), "e"
        ).slope("u", regressor)

    gammas = {
        f"gamma_{name}y": estimate_gamma(name, "dy1", "dx1") for name in VARIABLES
    }
    gammas |= {
        f"gamma_{name}x": estimate_gamma(name, "dx1", "dy1") for name in VARIABLES
    }
    residual_cols = error_moments.given("e").columns("residual", ["dy", "dx"])
    fitted_df = beta_df.withColumns(alphas).withColumns(gammas | residual_cols)
    return fitted_df.select(*blocks.keys, *VECM_COEFFICIENTS, *residual_cols)


def _residual_moments() -> dict[str, Column]:
    """Return uncentred moments of the residual's difference ``de``, lagged level and lagged difference.

    The ``shared`` columns cover rows with a lagged difference; ``every`` adds the series' first step.
    """
    slope, n = F.col("slope"), F.col("n")
    # The regression line passes through the means, so centred levels need no intercept.
    level_means = {f"{name}1": moments.mean(levels.PREFIX, name) for name in VARIABLES}

    def centre(prefix: str, term: str) -> Column:
        return F.col(f"{prefix}_{term}") - level_means.get(term, 0)

    def mean_product(a: str, b: str) -> Column:
        if a not in level_means and b not in level_means:
            return moments.stored("raw")(a, b)
        product_of_means = centre("later_mean", a) * centre("later_mean", b)
        return moments.stored("later")(a, b) + product_of_means

    source_terms = {"de": ("dy", "dx"), "e1": ("y1", "x1"), "de1": ("dy1", "dx1")}
    common_sample = Moments(mean_product)
    for name, (y, x) in source_terms.items():
        common_sample = common_sample.with_sum(name, y, -slope, x)

    def first_value(name: str) -> Column:
        y, x = source_terms[name]
        return centre("first", y) - slope * centre("first", x)

    full_sample = Moments(
        lambda a, b: F.try_divide(
            common_sample(a, b) * (n - 2) + first_value(a) * first_value(b), n - 1
        )
    )
    return common_sample.columns("shared", source_terms) | full_sample.columns(
        "every", ["de", "e1"]
    )


def _with_cointegrating_vector(summary_df: DataFrame) -> DataFrame:
    """Add ``beta_x``, which defines the combination of levels most correlated with the differences.

    After orthogonalising each pair, this canonical vector is the leading eigenvector of a symmetric
    2x2 matrix, whose angle has a closed form. ``beta_x`` is null if the fit is invalid.
    """
    raw = moments.stored("raw")
    partial = moments.stored("net")
    orthogonal = moments.stored("apart")
    orthogonalised = partial.with_sum(
        "v", "x1", -partial.slope("x1", "y1"), "y1"
    ).with_sum("w", "dx", -partial.slope("dx", "dy"), "dy")
    projected = Moments(
        lambda a, b: orthogonal.correlation(a, "dy") * orthogonal.correlation(b, "dy")
        + orthogonal.correlation(a, "w") * orthogonal.correlation(b, "w")
    )
    explained = moments.stored("explained")
    diag_diff = explained("y1") - explained("v")
    twice_off_diag = 2 * explained("y1", "v")
    angle = F.atan2(twice_off_diag, diag_diff) / 2
    weight_x = F.try_divide(F.sin(angle), F.sqrt(orthogonal("v")))
    weight_y = F.try_divide(
        F.cos(angle), F.sqrt(orthogonal("y1"))
    ) - weight_x * partial.slope("x1", "y1")

    max_eigenvalue = (
        explained("y1") + explained("v") + F.hypot(diag_diff, twice_off_diag)
    ) / 2
    source_terms = {"y1": "y1", "v": "x1", "dy": "dy", "w": "dx"}
    is_valid = (
        levels.can_model_pair()
        & raw.independent(["dy1", "dx1"], levels.noise)
        & all_of(
            moments.has_residual_variance(orthogonal(a), raw(b), levels.noise(b))
            for a, b in source_terms.items()
        )
        & (max_eigenvalue < _PERFECT_FIT_THRESHOLD)
    )
    return (
        summary_df.withColumns(orthogonalised.columns("apart", source_terms))
        .withColumns(projected.columns("explained", ["y1", "v"]))
        .withColumn("beta_x", F.when(is_valid, F.try_divide(weight_x, weight_y)))
    )
