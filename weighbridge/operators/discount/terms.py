"""Define budget terms and convert offers to the fixed-point units used by downstream steps."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions import money
from weighbridge.operators.ranges import build_sort_key

PORTFOLIO = "portfolio_id"
BOOSTED_RULE = 1
REBALANCED_RULE = 2

# SQL predicates for boost eligibility, evaluated on rows with running totals and terms.
WITHIN_VALUE_TARGET = "running_cents <= target_cents"
WITHIN_COUNT_TARGET = "running_count <= count_target"
WITHIN_TARGETS = f"({WITHIN_VALUE_TARGET} OR {WITHIN_COUNT_TARGET})"


@dataclass(frozen=True)
class Policy:
    """The terms of a single budget shared by all offers.

    Offers are boosted while their running net value is at most ``value_target`` or their running
    count is at most ``count_target``. ``boost`` multiplies their rates. ``cap`` is the total
    discount budget, as a fraction of the gross value.
    """

    value_target: float = 5_000_000
    count_target: int = 3_000
    cap: float = 0.7
    boost: float = 2

    def __post_init__(self) -> None:
        if self.value_target < 0 or self.count_target < 0:
            raise ValueError("Targets can't be negative.")
        if not 0 <= self.cap <= 1:
            raise ValueError("The cap is a share from 0 to 1.")
        if self.boost < 1:
            raise ValueError("The boost must be at least 1.")
        for value in (self.value_target, self.cap, self.boost):
            _to_hundredths(value)

    def columns(self) -> dict[str, Column]:
        """Return the terms as literal columns matching those of ``get_portfolio_terms``."""
        return {
            "target_cents": F.lit(str(_to_hundredths(self.value_target))).cast(
                money.TOTAL_CENTS_TYPE
            ),
            "count_target": F.lit(self.count_target).cast("long"),
            "cap_points": F.lit(_to_hundredths(self.cap)),
            "boost": money.percent_to_factor(
                F.lit(_to_hundredths(self.boost)).cast("long")
            ),
        }


def get_portfolio_terms(portfolios: DataFrame) -> DataFrame:
    """Return one row of terms per portfolio, read from columns named after ``Policy`` fields."""
    # Offer totals stay far below 1e24, so clamping the target does not change the result.
    clamped_target = F.least(F.col("value_target"), F.lit(1e24)).cast("decimal(28,2)")
    return portfolios.select(
        PORTFOLIO,
        (clamped_target * 100).cast(money.TOTAL_CENTS_TYPE).alias("target_cents"),
        "count_target",
        money.to_hundredths("cap", at_most=1).cast("int").alias("cap_points"),
        money.percent_to_factor(money.to_hundredths("boost", at_most=10**15)).alias(
            "boost"
        ),
    )


def with_cents_columns(offers: DataFrame) -> DataFrame:
    """Add the amount as ``cents``, the rate as ``points`` and the net amount as ``base_cents``."""
    fixed_point_columns = {
        "cents": money.to_hundredths("amount", at_most=money.MAX_AMOUNT),
        "points": money.to_points("rate"),
    }
    return offers.withColumns(fixed_point_columns).withColumn(
        "base_cents", money.net_cents("cents", "points")
    )


def get_priced_offers(offers: DataFrame) -> DataFrame:
    """Filter to offers with a non-null amount and rate, then apply ``with_cents_columns``."""
    return with_cents_columns(offers.filter("amount IS NOT NULL AND rate IS NOT NULL"))


def prioritise_offers(
    offers: DataFrame, by: Sequence[Column | str] = ("tier", "subtier")
) -> DataFrame:
    """Return the priced offers with a ``priority`` sort key.

    The order is ``by`` ascending with nulls first, then amount descending. Offers that are equal
    on all of these are tied and always get the same rule.
    """
    sort_columns = [
        F.col(column) if isinstance(column, str) else column for column in by
    ]
    return get_priced_offers(offers).withColumn(
        "priority", build_sort_key(*sort_columns, -F.col("cents"))
    )


def priority_order(offers: DataFrame) -> list[Column]:
    """Return the fields of ``priority`` as sort columns for ``split_ranges``."""
    return [
        F.col(f"priority.{name}") for name in offers.schema["priority"].dataType.names
    ]


def rule(is_boosted: Column) -> Column:
    """Return the number of the pricing rule that applies to an offer."""
    return F.when(is_boosted, BOOSTED_RULE).otherwise(REBALANCED_RULE)


def net_cents_at_factor(factor_col: str) -> Column:
    """Return an offer's net cents after multiplying its rate by ``factor_col``.

    Requires the columns added by ``with_cents_columns``.
    """
    return money.scaled_net_cents("cents", "points", factor_col)


def _to_hundredths(value: float) -> int:
    scaled = Decimal(str(value)) * 100
    if scaled != int(scaled):
        raise ValueError(f"{value} has more than two decimals.")
    return int(scaled)
