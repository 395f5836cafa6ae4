"""Summary statistics of a series' levels, used to check whether the series is testable."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from weighbridge.functions import moments
from weighbridge.operators.timeseries.panel import (
    COLLINEARITY_THRESHOLD,
    MIN_POINTS,
    RELATIVE_NOISE,
    VARIABLES,
    difference_sql,
)

PREFIX = "level"
MOMENTS = moments.stored(PREFIX)


def level_aggregates(originals: tuple[str, str] = ("y0", "x0")) -> list[Column]:
    """Return aggregates over lagged rows: count ``n``, and moments and noise of ``y`` and ``x``.

    If the rows are differenced, ``originals`` names the undifferenced columns.
    """
    return [
        F.count("y0").alias("n"),
        *moments.covariance_aggregates(
            PREFIX, {name: f"{name}0" for name in VARIABLES}
        ),
        *[
            F.expr(f"max(abs({original})) * {RELATIVE_NOISE} AS noise_{name}")
            for name, original in zip(VARIABLES, originals, strict=True)
        ],
    ]


def noise(term: str) -> Column:
    """Return the floating-point error tolerance for a term such as ``y1`` or ``dx``."""
    return F.col("noise_y" if "y" in term else "noise_x")


def can_test(*variables: str) -> Column:
    """Check that the series has enough points and none of the given variables is constant."""
    condition = F.col("n") >= MIN_POINTS
    for name in variables:
        condition &= MOMENTS.independent([name], noise)
    return condition


def is_collinear() -> Column:
    return F.pow(MOMENTS.correlation("y", "x"), 2) > COLLINEARITY_THRESHOLD


def can_model_pair() -> Column:
    """Check that ``y`` and ``x`` are both testable and are not collinear."""
    return can_test("y", "x") & ~is_collinear()


def step_terms(lags: int) -> dict[str, str]:
    """Build SQL over lagged rows: difference ``dy``, lagged level ``y1`` and, with a lag, ``dy1``.

    The same terms are built for ``x``. If any term is null in a row, all of them are.
    """
    terms = {}
    for name in VARIABLES:
        terms |= {f"d{name}": difference_sql(name), f"{name}1": f"{name}1"}
        terms |= {
            f"d{name}{lag}": difference_sql(name, lag=lag) for lag in range(1, lags + 1)
        }
    return {
        name: f"IF(y{lags + 1} IS NULL, NULL, {sql})" for name, sql in terms.items()
    }
