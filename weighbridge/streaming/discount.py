"""Compute discounts on a stream of offers, joined to a static table of portfolios."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.functions import money
from weighbridge.functions.columns import month_start
from weighbridge.operators.discount import allocation, terms
from weighbridge.operators.discount.terms import PORTFOLIO, Policy
from weighbridge.operators.lookup import lookup
from weighbridge.operators.ranges import split_ranges
from weighbridge.operators.running import with_running_measures
from weighbridge.sources.batch_table import AppendOnlyTable, UpsertTable
from weighbridge.sources.workspace import checkpoint_dataframe
from weighbridge.streaming.job import StreamJob, create_foreach_batch_job


def quotes(offers: DataFrame, folder: str, portfolios: DataFrame) -> StreamJob:
    """Append each offer's base and boosted price. Unknown portfolios get the default boost."""
    table = AppendOnlyTable(offers.sparkSession, f"{folder}/table", snapshot_every=None)
    boosts = terms.get_portfolio_terms(portfolios).select(PORTFOLIO, "boost")
    boost = F.coalesce("boost", Policy().columns()["boost"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Joining per micro-batch, rather than on the stream, allows salting skewed portfolio keys.
        joined = lookup(batch, boosts, [PORTFOLIO], spread_by="offer_id", how="left")
        table.write(batch_id, allocation.quote_offers(joined, boost))

    projected = offers.select("offer_id", PORTFOLIO, "amount", "rate")
    return create_foreach_batch_job(projected, folder, process_batch, table.read)


def monthly_spend(offers: DataFrame, folder: str, portfolios: DataFrame) -> StreamJob:
    """Upsert each known portfolio's monthly base discount, flagging totals that exceed the cap."""
    table = UpsertTable(
        offers.sparkSession, f"{folder}/table", keys=(PORTFOLIO, "month_start")
    )
    caps = terms.get_portfolio_terms(portfolios).select(PORTFOLIO, "cap_points")
    totals = (
        terms.get_priced_offers(offers.filter(F.col(PORTFOLIO).isNotNull()))
        .groupBy(PORTFOLIO, month_start("created_at").alias("month_start"))
        .agg(
            F.count("*").alias("n_offers"),
            money.total("cents").alias("gross"),
            money.total("cents - base_cents").alias("spent"),
        )
    )
    gross, spent = F.col("gross"), F.col("spent")
    metrics = [
        money.cents_to_total(gross).alias("gross"),
        money.cents_to_total(spent).alias("spent"),
        money.share(spent, gross).alias("effective_rate"),
        (spent * 100 > gross * F.col("cap_points")).alias("over_cap"),
    ]

    def process_batch(updated_totals: DataFrame, batch_id: int) -> None:
        joined = updated_totals.join(caps, PORTFOLIO)
        table.write(batch_id, joined.select(*table.keys, "n_offers", *metrics))

    return create_foreach_batch_job(
        totals, folder, process_batch, table.read, mode="update"
    )


def first_come(offers: DataFrame, folder: str, portfolios: DataFrame) -> StreamJob:
    """Boost offers in id order until their portfolio has exceeded both targets.

    Batches must arrive in id order: the query fails on an offer whose id is not above the last one
    processed for its portfolio. Running totals are stored in a table rather than in Spark's per-key
    state, which would route all of a large portfolio's offers through one task.
    """
    spark = offers.sparkSession
    decisions = AppendOnlyTable(spark, f"{folder}/table", snapshot_every=None)
    balances = UpsertTable(spark, f"{folder}/balances", keys=(PORTFOLIO,))
    portfolio_terms = terms.get_portfolio_terms(portfolios)
    measures = allocation.running_measures()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_totals = batch.groupBy(PORTFOLIO).agg(
            *[
                F.sum(measure.value).alias(f"added_{name}")
                for name, measure in measures.items()
            ],
            F.min("offer_id").alias("first_id"),
            F.max("offer_id").alias("last_id"),
        )
        opening_balances = balances.read(before=batch_id)
        if opening_balances is not None:
            batch_totals = batch_totals.join(opening_balances, PORTFOLIO, "left")
        opening_columns = {
            f"before_{name}": (
                F.lit(0) if opening_balances is None else F.coalesce(name, F.lit(0))
            )
            for name in measures
        }
        portfolio_state = batch_totals.withColumns(opening_columns).drop(*measures)
        portfolio_state = checkpoint_dataframe(
            portfolio_state.join(portfolio_terms, PORTFOLIO)
        )
        if opening_balances is not None and (
            out_of_order := portfolio_state.filter("first_id <= decided_to").take(1)
        ):
            raise ValueError(
                f"Offer {out_of_order[0].first_id} came after later ones were decided."
            )

        batch_running_totals = with_running_measures(
            batch, split_ranges(batch, [PORTFOLIO], ["offer_id"]), measures
        )
        running_totals = lookup(
            batch_running_totals, portfolio_state, [PORTFOLIO], spread_by="offer_id"
        ).withColumns(
            {name: F.col(f"before_{name}") + F.col(name) for name in measures}
        )
        batch_decisions = allocation.boost_within_targets(running_totals).select(
            "offer_id",
            PORTFOLIO,
            money.cents_to_total("running_cents").alias("running_net"),
            "running_count",
            "rule",
            money.cents_to_amount("net_cents").alias("net_amount"),
        )
        decisions.write(batch_id, batch_decisions)
        closing_columns = [
            (F.col(f"before_{n}") + F.col(f"added_{n}")).alias(n) for n in measures
        ]
        last_processed_id = F.col("last_id").alias("decided_to")
        balances.write(
            batch_id,
            portfolio_state.select(PORTFOLIO, *closing_columns, last_processed_id),
        )

    priced = terms.get_priced_offers(offers.filter(F.col(PORTFOLIO).isNotNull()))
    projected = priced.select("offer_id", PORTFOLIO, "cents", "points", "base_cents")
    return create_foreach_batch_job(projected, folder, process_batch, decisions.read)
