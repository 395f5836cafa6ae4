"""Price offers: what-if quotes, the first pass and the rebalanced result."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weighbridge.functions import money
from weighbridge.functions.columns import collect_as_literals
from weighbridge.operators.discount import terms
from weighbridge.operators.discount.budget import (
    compute_portfolio_budgets,
    compute_shared_budget,
)
from weighbridge.operators.discount.terms import BOOSTED_RULE, PORTFOLIO, Policy
from weighbridge.operators.lookup import lookup
from weighbridge.operators.ranges import split_ranges
from weighbridge.operators.running import (
    Measure,
    row_count,
    total,
    with_running_measures,
)
from weighbridge.sources.workspace import checkpoint_dataframe

# The budget columns required to price offers.
DECISION_COLUMNS = ("cutoff", "boost", "rebalance")


def quote_offers(offers: DataFrame, boost: Column) -> DataFrame:
    """Price every offer at its base rate and at that rate times ``boost``. Supports streaming."""
    return terms.with_cents_columns(offers.withColumn("boost", boost)).select(
        "offer_id",
        money.cents_to_amount("base_cents").alias("base_net"),
        money.scaled_rate("points", "boost").alias("boosted_rate"),
        money.cents_to_amount(terms.net_cents_at_factor("boost")).alias("boosted_net"),
    )


def first_pass(offers: DataFrame, policy: Policy) -> DataFrame:
    """Add running totals, ``rule`` and ``net_cents`` to the output of ``prioritise_offers``."""
    ranges = split_ranges(offers, [], terms.priority_order(offers))
    running_totals = with_running_measures(
        offers, ranges, running_measures(), spread_ties_by="offer_id"
    )
    return boost_within_targets(running_totals.withColumns(policy.columns()))


def running_measures() -> dict[str, Measure]:
    """Return the running value and count measures that are compared with the targets."""
    base_cents = F.col("base_cents").cast(money.TOTAL_CENTS_TYPE)
    return {"running_cents": total(base_cents), "running_count": row_count()}


def boost_within_targets(offers: DataFrame) -> DataFrame:
    """Add ``rule`` and ``net_cents`` to offers that have running totals and policy columns."""
    is_boosted = F.expr(terms.WITHIN_TARGETS)
    net_cents = F.when(is_boosted, terms.net_cents_at_factor("boost")).otherwise(
        F.col("base_cents")
    )
    return offers.withColumns({"rule": terms.rule(is_boosted), "net_cents": net_cents})


def allocate(offers: DataFrame, policy: Policy) -> DataFrame:
    """Reprice the output of ``prioritise_offers`` under one shared budget, without shuffling it."""
    decision_literals = collect_as_literals(
        compute_shared_budget(offers, policy).select(*DECISION_COLUMNS)
    )
    return reprice(offers.withColumns(decision_literals))


def allocate_by_portfolio(offers: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Reprice the output of ``prioritise_offers`` under each known portfolio's own budget."""
    budgets = compute_portfolio_budgets(offers, portfolios).select(
        PORTFOLIO, *DECISION_COLUMNS
    )
    return apply_budgets(offers, checkpoint_dataframe(budgets))


def apply_budgets(offers: DataFrame, budgets: DataFrame) -> DataFrame:
    """Reprice prioritised offers using the stored output of ``compute_portfolio_budgets``."""
    decisions = budgets.select(PORTFOLIO, *DECISION_COLUMNS)
    return reprice(lookup(offers, decisions, [PORTFOLIO], spread_by="offer_id"))


def reprice(offers: DataFrame) -> DataFrame:
    """Add ``rule``, ``multiplier``, ``applied_rate``, ``net_cents`` and ``net_amount``.

    ``offers`` must include ``DECISION_COLUMNS``. Rates are not capped, so a net amount can be
    negative.
    """
    is_boosted = F.col("priority") <= F.col("cutoff")
    factor = F.when(F.col("rule") == BOOSTED_RULE, F.col("boost")).otherwise(
        F.col("rebalance")
    )
    price_columns = {
        "multiplier": money.factor_to_double("factor"),
        "applied_rate": money.scaled_rate("points", "factor"),
        "net_cents": terms.net_cents_at_factor("factor"),
    }
    return (
        offers.withColumn("rule", terms.rule(is_boosted))
        .withColumn("factor", factor)
        .withColumns(price_columns)
        .withColumn("net_amount", money.cents_to_amount("net_cents"))
    )


def allocate_under_ceiling(offers: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Allocate each portfolio's budget with rates capped at its ``max_rate``, or at 1 if null.

    The excess from capped offers is redistributed to the others through a higher multiplier. Adds
    ``rule``, ``applied_rate`` and ``discount``, without rounding.
    """
    ceilings = portfolios.select(
        PORTFOLIO,
        F.coalesce(money.to_points("max_rate"), F.lit(money.POINTS_PER_UNIT)).alias(
            "ceiling"
        ),
    )
    budgets = compute_portfolio_budgets(offers, portfolios).join(ceilings, PORTFOLIO)
    budgets = checkpoint_dataframe(
        budgets.select(PORTFOLIO, "cutoff", "boost", "cap_points", "ceiling")
    )
    is_boosted = F.coalesce(F.col("priority") <= F.col("cutoff"), F.lit(False))

    gross_by_rate = (
        lookup(
            offers,
            budgets.select(PORTFOLIO, "cutoff"),
            [PORTFOLIO],
            spread_by="offer_id",
        )
        .groupBy(PORTFOLIO, is_boosted.alias("is_boosted"), "points")
        .agg(money.total("cents").alias("gross"))
    )
    multipliers = _solve_capped_multipliers(
        gross_by_rate.join(budgets.drop("cutoff"), PORTFOLIO)
    )
    decisions = checkpoint_dataframe(budgets.join(multipliers, PORTFOLIO))

    factor = F.when(is_boosted, money.factor_to_double("boost")).otherwise(
        F.col("multiplier")
    )
    applied_rate = (
        F.least(factor * F.col("points"), F.col("ceiling")) / money.POINTS_PER_UNIT
    )
    return (
        lookup(offers, decisions, [PORTFOLIO], spread_by="offer_id")
        .withColumns({"rule": terms.rule(is_boosted), "applied_rate": applied_rate})
        .withColumn("discount", F.col("amount") * F.col("applied_rate"))
    )


def _solve_capped_multipliers(gross_by_rate: DataFrame) -> DataFrame:
    """Find the smallest multiplier, at least 1, that exhausts each portfolio's budget.

    The input has one row per portfolio, rule and rate. For each rate, assume that exactly the
    higher rates are capped at the ceiling. This can only overestimate the spend, so the resulting
    multiplier is a lower bound, and it is exact when the assumption holds. The solution is the
    maximum of these bounds. If the budget cannot be exhausted, that bound raises every positive
    rate to the ceiling.
    """
    portfolio_window = Window.partitionBy(PORTFOLIO).orderBy(F.desc("points"))
    preceding_window = portfolio_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = portfolio_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_discount(condition: Column, rate_times_100: Column) -> Column:
        return F.sum(F.when(condition, F.col("gross") * rate_times_100).otherwise(0))

    is_boosted = F.col("is_boosted")
    points = F.col("points")
    ceiling = F.col("ceiling")
    # Clamping is safe: any higher boost raises even the smallest positive rate to the ceiling.
    boost = F.least(money.factor_to_double("boost"), F.lit(money.POINTS_PER_UNIT))
    boost_percent = F.rint(boost * 100).cast("long")
    boosted_rate = F.least(boost_percent * points, ceiling * 100)
    remaining_budget = (
        sum_discount(F.lit(True), F.col("cap_points") * money.POINTS_PER_UNIT).over(
            full_window
        )
        - sum_discount(is_boosted, boosted_rate).over(full_window)
        - F.coalesce(
            sum_discount(~is_boosted, ceiling * 100).over(preceding_window), F.lit(0)
        )
    )
    base_discount = sum_discount(~is_boosted, points * 100)
    uncapped_discount = base_discount.over(full_window) - F.coalesce(
        base_discount.over(preceding_window), F.lit(0)
    )
    return (
        gross_by_rate.select(
            PORTFOLIO, money.share(remaining_budget, uncapped_discount).alias("bound")
        )
        .groupBy(PORTFOLIO)
        .agg(F.greatest(F.max("bound"), F.lit(1.0)).alias("multiplier"))
    )
