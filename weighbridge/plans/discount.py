"""Discount budget allocation jobs over the ``offers`` and ``portfolios`` tables."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions import money
from weighbridge.functions.columns import month_start
from weighbridge.operators import documents
from weighbridge.operators.discount import (
    allocation,
    budget,
    price_list,
    reports,
    terms,
)
from weighbridge.operators.discount.terms import (
    BOOSTED_RULE,
    PORTFOLIO,
    REBALANCED_RULE,
    Policy,
)
from weighbridge.operators.lookup import lookup
from weighbridge.operators.running import get_top_n_rows
from weighbridge.operators.timeseries.causality import run_causality_test
from weighbridge.operators.timeseries.panel import Panel
from weighbridge.operators.uplift.score_log import compute_customer_uplift
from weighbridge.sources.json_lines import write_documents
from weighbridge.sources.tables import read_table, replace_table, write_table
from weighbridge.sources.workspace import checkpoint_dataframe, new_folder

_PRICE_COLUMNS = ("rule", "multiplier", "applied_rate", "net_amount")


def discount_allocation(
    spark: SparkSession,
    data_dir: str,
    *,
    value_target: float = Policy.value_target,
    count_target: int = Policy.count_target,
    cap: float = Policy.cap,
    boost: float = Policy.boost,
    output: str | None = None,
) -> DataFrame:
    """Boost top-priority offers and allocate the remaining shared budget to the other offers.

    Prices are written to the table at ``output``, which is overwritten on every run.
    """
    policy = Policy(value_target, count_target, cap, boost)
    prices = allocation.allocate(
        _read_prioritised_offers(spark, data_dir), policy
    ).select("offer_id", *_PRICE_COLUMNS)
    return replace_table(prices, output or new_folder(spark, "prices"))


def discount_rates(
    spark: SparkSession, data_dir: str, *, policy: Policy = Policy()
) -> DataFrame:
    """Report the effective discount rate before and after rebalancing, overall and per rule."""
    return reports.compute_effective_rates(
        allocation.allocate(_read_prioritised_offers(spark, data_dir), policy)
    )


def discount_boost(
    spark: SparkSession, data_dir: str, *, boost: float = Policy.boost
) -> DataFrame:
    """Price every offer at its base rate and, as a what-if, at the boosted rate."""
    boost_factor = Policy(boost=boost).columns()["boost"]
    return allocation.quote_offers(read_table(spark, data_dir, "offers"), boost_factor)


def discount_eligibility(
    spark: SparkSession, data_dir: str, *, policy: Policy = Policy()
) -> DataFrame:
    """Return each offer's running totals in priority order, with its rule and first-pass price."""
    return allocation.first_pass(
        _read_prioritised_offers(spark, data_dir), policy
    ).select(
        "offer_id",
        money.cents_to_total("running_cents").alias("running_net"),
        "running_count",
        "rule",
        money.cents_to_amount("net_cents").alias("first_pass_net"),
    )


def discount_budget(
    spark: SparkSession, data_dir: str, *, policy: Policy = Policy()
) -> DataFrame:
    """Report the allowed and used discount per rule, and the rebalancing multiplier."""
    return reports.build_budget_statement(
        budget.compute_shared_budget(_read_prioritised_offers(spark, data_dir), policy)
    )


def discount_remainder_preview(
    spark: SparkSession, data_dir: str, *, policy: Policy = Policy(), size: int = 20
) -> DataFrame:
    """Return the ``size`` highest-priority non-boosted offers with their rebalanced prices."""
    allocated = allocation.allocate(_read_prioritised_offers(spark, data_dir), policy)
    rebalanced = allocated.filter(F.col("rule") == REBALANCED_RULE).select(
        "priority",
        "offer_id",
        "tier",
        "subtier",
        money.cents_to_amount("cents").alias("amount"),
        "applied_rate",
        "net_amount",
    )
    return get_top_n_rows(rebalanced, ["priority", "offer_id"], size, "position").drop(
        "priority"
    )


def discount_scenario_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    value_targets: Sequence[int] = (5_000_000, 50_000_000, 500_000_000),
    count_targets: Sequence[int] = (3_000, 30_000),
    caps: Sequence[float] = (0.4, 0.7),
    boosts: Sequence[float] = (1.5, 2.0, 2.5),
) -> DataFrame:
    """Compare allocation outcomes for every combination of targets, cap and boost."""
    param_grid = itertools.product(value_targets, count_targets, caps, boosts)
    comparison = reports.compare_policies(
        _read_prioritised_offers(spark, data_dir),
        [Policy(*params) for params in param_grid],
    )
    column_types = {
        "value_target": "long",
        "boost": "decimal(4,2)",
        "cap": "decimal(4,2)",
    }
    return comparison.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in column_types.items()}
    )


def discount_by_uplift(
    spark: SparkSession, data_dir: str, *, policy: Policy = Policy()
) -> DataFrame:
    """Allocate a shared budget, prioritising offers by descending customer uplift.

    Uplift is computed from the ``score_log`` table. Offers with a null uplift are ranked last.
    """
    uplifts = compute_customer_uplift(read_table(spark, data_dir, "score_log"))
    offers = read_table(spark, data_dir, "offers")
    joined = lookup(
        offers.select("offer_id", "customer_id", "amount", "rate"),
        checkpoint_dataframe(uplifts.select("customer_id", "uplift")),
        ["customer_id"],
        spread_by="offer_id",
        how="left",
    )
    # Allocation scans its input several times, so materialise the join to avoid recomputing it.
    materialised = write_table(
        joined.drop("customer_id"), new_folder(spark, "offers-with-uplift")
    )
    prioritised = terms.prioritise_offers(
        materialised, by=[F.col("uplift").isNull(), -F.col("uplift")]
    )
    return allocation.allocate(prioritised, policy).select(
        "offer_id", "uplift", *_PRICE_COLUMNS
    )


def discount_price_list(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = Policy(),
    by: Sequence[str] = (PORTFOLIO, "tier", "subtier"),
) -> DataFrame:
    """Assign each offer group a six-decimal list rate and allocate a shared budget at those rates."""
    list_rate_offers = price_list.apply_list_rates(
        read_table(spark, data_dir, "offers"), by
    )
    projected = list_rate_offers.select("offer_id", "tier", "subtier", "amount", "rate")
    offers = terms.prioritise_offers(
        write_table(projected, new_folder(spark, "offers-at-list-rates"))
    )
    list_rate = F.col("rate").cast("decimal(7,6)").alias("list_rate")
    return allocation.allocate(offers, policy).select(
        "offer_id", list_rate, *_PRICE_COLUMNS
    )


def discount_by_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate every portfolio's budget using its own targets, cap and boost."""
    return _allocate_portfolio_discounts(spark, data_dir).select(
        "offer_id", PORTFOLIO, *_PRICE_COLUMNS
    )


def discount_portfolio_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the allowed and used discount and the rebalancing multiplier per portfolio."""
    portfolios = read_table(spark, data_dir, "portfolios")
    budgets = budget.compute_portfolio_budgets(
        _read_prioritised_offers(spark, data_dir), portfolios
    )
    return reports.build_budget_statement(budgets, [PORTFOLIO])


def discount_portfolio_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each portfolio's binding target, cap violation flag and count of negative prices."""
    return reports.audit_portfolios(
        read_table(spark, data_dir, "offers"), read_table(spark, data_dir, "portfolios")
    )


def discount_capped_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each portfolio's budget, capping offer rates at the portfolio's rate ceiling."""
    portfolios = read_table(spark, data_dir, "portfolios")
    capped = allocation.allocate_under_ceiling(
        _read_prioritised_offers(spark, data_dir), portfolios
    )
    return capped.select("offer_id", PORTFOLIO, "rule", "applied_rate", "discount")


def discount_tier_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the portfolio allocations by tier and subtier, with subtotals."""
    return reports.build_tier_rollup(_allocate_portfolio_discounts(spark, data_dir))


def discount_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count per rule and month across all portfolios."""
    return reports.compute_monthly_reach(
        _allocate_portfolio_discounts(spark, data_dir), month_start("created_at")
    )


def discount_customer_documents(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each customer's boosted and rebalanced offers to ``output`` as one JSON line."""
    key = "customer_id"
    list_names = ("boosted", "rebalanced")
    offers = _allocate_portfolio_discounts(spark, data_dir).filter(
        F.col(key).isNotNull()
    )
    offers = write_table(
        offers.select(key, "offer_id", PORTFOLIO, "rule", "net_amount"),
        new_folder(spark, "prices"),
    )
    offer_struct = F.struct(
        "offer_id", PORTFOLIO, F.col("net_amount").cast("string").alias("net_amount")
    )
    list_name = F.when(F.col("rule") == BOOSTED_RULE, list_names[0]).otherwise(
        list_names[1]
    )
    fragments = documents.build_fragments(
        offers, [key], list_name, F.col("offer_id"), F.array(offer_struct)
    )
    totals = offers.groupBy(key).agg(F.sum("net_amount").alias("total_net"))

    rendered = documents.render_documents(
        documents.aggregate_lists(fragments, key, list_names), [key], list_names
    )
    result = checkpoint_dataframe(
        rendered.join(totals, key).select(
            key, F.col("n_records").alias("n_offers"), "total_net", "document"
        )
    )
    write_documents(result, output or new_folder(spark, "customer-documents"))
    return result


def discount_demand_causality(
    spark: SparkSession, data_dir: str, *, alpha: float = 0.05
) -> DataFrame:
    """Test whether the daily mean discount rate Granger-causes demand in each portfolio."""
    offers = terms.get_priced_offers(read_table(spark, data_dir, "offers")).filter(
        F.col(PORTFOLIO).isNotNull()
    )
    daily_series = offers.groupBy(
        PORTFOLIO, F.col("created_at").cast("date").alias("ts")
    ).agg(
        (F.sum(F.col("cents").cast(money.TOTAL_CENTS_TYPE)).cast("double") / 100).alias(
            "y"
        ),
        (F.sum("points") / (F.count("*") * money.POINTS_PER_UNIT)).alias("x"),
    )
    return run_causality_test(
        Panel.of(checkpoint_dataframe(daily_series), [PORTFOLIO]), alpha
    )


def _read_prioritised_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.prioritise_offers(read_table(spark, data_dir, "offers"))


def _allocate_portfolio_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    portfolios = read_table(spark, data_dir, "portfolios")
    return allocation.allocate_by_portfolio(
        _read_prioritised_offers(spark, data_dir), portfolios
    )
