"""Replace individually negotiated rates with a single list rate per group of offers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.functions import money
from weighbridge.operators.discount import terms
from weighbridge.operators.lookup import lookup
from weighbridge.sources.workspace import checkpoint_dataframe


def apply_list_rates(offers: DataFrame, by: Sequence[str]) -> DataFrame:
    """Replace each offer's ``rate`` with its group's amount-weighted mean, rounded to six decimals.

    Matching on the ``by`` columns is null-safe. Groups with no priced offers are dropped.
    """
    keyed_offers = offers.withColumn("price_group", F.struct(*by))
    group_totals = (
        terms.get_priced_offers(keyed_offers)
        .groupBy("price_group")
        .agg(
            F.sum(F.expr("CAST(cents * points AS DECIMAL(20, 0))")).alias("discount"),
            money.total("cents").alias("gross"),
        )
    )
    mean_rate = F.expr("(2 * discount + gross) DIV (2 * gross)") / money.POINTS_PER_UNIT
    list_rates = checkpoint_dataframe(
        group_totals.select("price_group", mean_rate.alias("rate"))
    )
    joined = lookup(
        keyed_offers.drop("rate"), list_rates, ["price_group"], spread_by="offer_id"
    )
    return joined.select(*offers.columns)
