"""Reports on budgets and on repriced offers."""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions import money
from weighbridge.functions.columns import collect_as_array_literal, sum_where
from weighbridge.operators.discount import budget, terms
from weighbridge.operators.discount.allocation import (
    DECISION_COLUMNS,
    apply_budgets,
    reprice,
)
from weighbridge.operators.discount.terms import BOOSTED_RULE, PORTFOLIO, Policy
from weighbridge.operators.ranges import split_ranges
from weighbridge.sources.tables import create_small_dataframe
from weighbridge.sources.workspace import checkpoint_dataframe


def build_budget_statement(budgets: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Report the discount allowed and used per rule, the remaining budget and its multiplier."""

    def to_amount(hundredths_of_a_cent: Column) -> Column:
        return (hundredths_of_a_cent.cast(money.TOTAL_CENTS_TYPE) / 10_000).cast(
            "decimal(28,4)"
        )

    return budgets.select(
        *keys,
        to_amount(F.col("gross1") * F.col("cap_points")).alias("allowed1"),
        to_amount(F.col("gross2") * F.col("cap_points")).alias("allowed2"),
        money.cents_to_total("used1").alias("used1"),
        money.cents_to_total("used2").alias("used2"),
        to_amount(F.col("available")).alias("available"),
        budget.first_pass_rate().alias("first_pass_rate"),
        money.factor_to_double("rebalance").alias("multiplier"),
    )


def compute_effective_rates(repriced: DataFrame) -> DataFrame:
    """Compute effective discount rates: overall before rebalancing, overall and per rule after."""
    is_boosted = F.col("rule") == BOOSTED_RULE
    final_net = F.col("net_cents")
    rule_totals = repriced.groupBy("rule").agg(
        F.count("*").alias("n"),
        money.total("cents").alias("cents"),
        money.total("base_cents").alias("base_cents"),
        money.total("net_cents").alias("net_cents"),
    )

    def build_row(stage: str, scope: str, condition: Column, net: Column) -> Column:
        return F.struct(
            F.lit(stage).alias("stage"),
            F.lit(scope).alias("scope"),
            sum_where(condition, "n").alias("n_offers"),
            *_value_columns(sum_where(condition, "cents"), sum_where(condition, net)),
        )

    first_pass_net = F.when(is_boosted, final_net).otherwise(F.col("base_cents"))
    report_rows = F.array(
        build_row("first_pass", "all", F.lit(True), first_pass_net),
        build_row("final", "all", F.lit(True), final_net),
        build_row("final", "rule_1", is_boosted, final_net),
        build_row("final", "rule_2", ~is_boosted, final_net),
    )
    return rule_totals.agg(report_rows.alias("lines")).select(F.inline("lines"))


def build_tier_rollup(repriced: DataFrame) -> DataFrame:
    """Roll up counts and values by tier and subtier, by tier, and overall.

    The grand total row is returned even when the input is empty.
    """
    subtier_totals = repriced.groupBy("tier", "subtier").agg(
        F.count("*").alias("n_offers"),
        F.count_if(F.col("rule") == BOOSTED_RULE).alias("n_boosted"),
        money.total("cents").alias("cents"),
        money.total("net_cents").alias("net_cents"),
    )
    subtier_totals = checkpoint_dataframe(subtier_totals)

    def compute_subtotals(level: str, *by: str) -> DataFrame:
        counts = [
            F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("n_offers", "n_boosted")
        ]
        values = _value_columns(
            *[F.coalesce(F.sum(n), F.lit(0)) for n in ("cents", "net_cents")]
        )
        return (
            subtier_totals.groupBy(*by)
            .agg(*counts, *values)
            .select(F.lit(level).alias("level"), "*")
        )

    return (
        compute_subtotals("subtier", "tier", "subtier")
        .unionByName(compute_subtotals("tier", "tier"), allowMissingColumns=True)
        .unionByName(compute_subtotals("all"), allowMissingColumns=True)
    )


def compute_monthly_reach(repriced: DataFrame, month: Column) -> DataFrame:
    """Count offers and distinct customers (HyperLogLog, within about 1%) per month and rule."""
    approx_customers = F.hll_sketch_estimate(
        F.hll_sketch_agg("customer_id", lgConfigK=15)
    )
    return repriced.groupBy(month.alias("month_start"), "rule").agg(
        F.count("*").alias("n_offers"), approx_customers.alias("n_customers")
    )


def audit_portfolios(offers: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Report each portfolio's pricing outcomes, deciding target and whether it exceeded its cap."""
    prioritised_offers = terms.prioritise_offers(offers)
    budgets = checkpoint_dataframe(
        budget.compute_portfolio_budgets(prioritised_offers, portfolios)
    )
    outcomes = (
        apply_budgets(prioritised_offers, budgets)
        .groupBy(PORTFOLIO)
        .agg(F.count("*").alias("n_priced"), *_outcome_columns())
    )
    unpriced_counts = (
        offers.filter(F.col("amount").isNull() | F.col("rate").isNull())
        .groupBy(PORTFOLIO)
        .agg(F.count("*").alias("n_unpriced"))
    )
    count_diff = F.col("n_within_value") - F.col("n_within_count")
    decided_by = (
        F.when(count_diff > 0, "value")
        .when(count_diff < 0, "count")
        .when(count_diff == 0, "equal")
    )
    return (
        portfolios.select(PORTFOLIO)
        .join(unpriced_counts, PORTFOLIO, "left")
        .join(outcomes, PORTFOLIO, "left")
        .join(budgets, PORTFOLIO, "left")
        .select(
            PORTFOLIO,
            *map(_count_or_zero, ("n_unpriced", "n_priced", "n_boosted", "n_negative")),
            decided_by.alias("decided_by"),
            "over_cap",
            _final_rate(),
        )
    )


def compare_policies(offers: DataFrame, policies: Sequence[Policy]) -> DataFrame:
    """Simulate each policy on all prioritised offers and return one summary row per policy.

    Policies share the same few scans, so the scan count does not grow with the number of policies.
    """
    if not policies:
        raise ValueError("Give at least one policy to compare.")
    scenarios = create_small_dataframe(
        offers.sparkSession,
        [
            (scenario_id, *astuple(policy))
            for scenario_id, policy in enumerate(policies)
        ],
        f"{PORTFOLIO} int, value_target double, count_target long, cap double, boost double",
    )
    budgets = checkpoint_dataframe(
        _compute_scenario_budgets(
            offers, policies, terms.get_portfolio_terms(scenarios)
        )
    )
    decisions = collect_as_array_literal(budgets.select(PORTFOLIO, *DECISION_COLUMNS))
    outcomes = (
        reprice(offers.select("priority", "cents", "points", F.inline(decisions)))
        .groupBy(PORTFOLIO)
        .agg(*_outcome_columns())
    )
    return (
        scenarios.join(budgets.drop("boost"), PORTFOLIO, "left")
        .join(outcomes, PORTFOLIO, "left")
        .select(
            "value_target",
            "count_target",
            "boost",
            "cap",
            _count_or_zero("n_boosted"),
            budget.first_pass_rate().alias("first_pass_rate"),
            F.coalesce(money.factor_to_double("rebalance"), F.lit(1.0)).alias(
                "multiplier"
            ),
            _final_rate(),
            _count_or_zero("n_negative"),
        )
    )


def _compute_scenario_budgets(
    offers: DataFrame, policies: Sequence[Policy], scenario_terms: DataFrame
) -> DataFrame:
    """Compute each scenario's budget as a portfolio of all offers, reusing one set of bands."""

    def get_distinct_literals(policy_field: str, term_name: str) -> list[Column]:
        values = {getattr(policy, policy_field) for policy in policies}
        return [
            Policy(**{policy_field: value}).columns()[term_name] for value in values
        ]

    boost_columns = {
        f"boost_{index}": boost
        for index, boost in enumerate(get_distinct_literals("boost", "boost"))
    }
    net_columns = {
        f"at_{name}": terms.net_cents_at_factor(name) for name in boost_columns
    }
    bands = budget.aggregate_into_bands(
        offers.withColumns(boost_columns).withColumns(net_columns),
        split_ranges(offers, [], terms.priority_order(offers)),
        get_distinct_literals("value_target", "target_cents"),
        get_distinct_literals("count_target", "count_target"),
        extra_sums=list(net_columns),
    )
    scenario_net = F.coalesce(
        *[
            F.when(F.col("boost") == boost, F.col(f"at_{name}"))
            for name, boost in boost_columns.items()
        ]
    )
    scenarios = F.inline(collect_as_array_literal(scenario_terms))
    scenario_bands = bands.repartition("priority").select("*", scenarios)
    return budget.compute_budgets_from_bands(
        scenario_bands.withColumn("boosted_cents", scenario_net), [PORTFOLIO]
    )


def _value_columns(gross: Column, net: Column) -> list[Column]:
    return [
        money.cents_to_total(gross).alias("gross"),
        money.cents_to_total(net).alias("net"),
        money.share(gross - net, gross).alias("effective_rate"),
    ]


def _outcome_columns() -> list[Column]:
    return [
        F.count_if(F.col("rule") == BOOSTED_RULE).alias("n_boosted"),
        F.count_if(F.col("net_cents") < 0).alias("n_negative"),
        money.total("net_cents").alias("net_cents"),
    ]


def _final_rate() -> Column:
    gross = F.col("gross1") + F.col("gross2")
    return money.share(gross - F.col("net_cents"), gross).alias("final_rate")


def _count_or_zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0)).alias(name)
