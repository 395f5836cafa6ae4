"""Compute uplift and targeting from a log of predictions, with one row per arm model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weighbridge.operators.latest import get_latest_records
from weighbridge.operators.ranges import split_ranges
from weighbridge.operators.running import Span, row_count, with_running_measures
from weighbridge.operators.uplift.experiment import ARMS, is_binary
from weighbridge.sources.workspace import checkpoint_dataframe

_OUTCOME_COLUMNS = ("campaign_id", "treatment", "label")


def with_score(score_log: DataFrame) -> DataFrame:
    """Add the positive-class probability as ``score``, dropping rows where it is null."""
    return score_log.withColumn("score", F.get("probability", 1)).filter(
        F.col("score").isNotNull()
    )


def has_observed_outcome() -> Column:
    """Return whether the customer was in the model's arm and has a binary label."""
    model_arm = F.when(F.col("side") == "treated", ARMS["treated"]).otherwise(
        ARMS["untreated"]
    )
    return (F.col("treatment") == model_arm) & is_binary("label")


def get_latest_labelled_scores(score_log: DataFrame) -> DataFrame:
    """Return each customer's latest score per arm model, if it has an observed outcome."""
    scores = _get_customer_scores(score_log).select(
        "customer_id", "side", "score_id", "score", *_OUTCOME_COLUMNS
    )
    return get_latest_records(scores, ["customer_id", "side"], "score_id").filter(
        has_observed_outcome()
    )


def compute_customer_uplift(score_log: DataFrame) -> DataFrame:
    """Return the latest scores and their difference for each customer scored by both models.

    The difference is rounded to 9 decimal places. Campaign, treatment and label come from the
    treated model's row. A single aggregation covers both arms, which avoids a join.
    """

    def latest_value(arm: str, name: str) -> Column:
        return F.max_by(name, F.when(F.col("side") == arm, F.col("score_id")))

    return (
        _get_customer_scores(score_log)
        .groupBy("customer_id")
        .agg(
            *[latest_value(arm, "score").alias(f"{arm}_prob") for arm in ARMS],
            *[latest_value("treated", name).alias(name) for name in _OUTCOME_COLUMNS],
        )
        .filter(F.col("treated_prob").isNotNull() & F.col("untreated_prob").isNotNull())
        .withColumn(
            "uplift", F.round(F.col("treated_prob") - F.col("untreated_prob"), 9)
        )
    )


def compute_gain_deciles(uplift_df: DataFrame) -> DataFrame:
    """Aggregate observed outcomes by decile of predicted uplift, where decile 1 is the highest.

    ``gain`` is the cumulative number of incremental responses, up to and including the decile.
    """
    observed = uplift_df.filter(is_binary("treatment") & is_binary("label"))
    observed = checkpoint_dataframe(
        observed.select("customer_id", "uplift", "treatment", "label")
    )
    ranges = split_ranges(observed, [], _uplift_desc_order())
    decile = (
        F.call_function("div", 10 * (F.col("rank") - 1), F.lit(max(ranges.n_rows, 1)))
        + 1
    )

    is_treated = F.col("treatment") == 1
    is_positive = F.col("label") == 1
    count_conditions = {
        "n_treated": is_treated,
        "n_control": ~is_treated,
        "treated_positive": is_treated & is_positive,
        "control_positive": ~is_treated & is_positive,
    }
    deciles = (
        with_running_measures(observed, ranges, {"rank": row_count()})
        .groupBy(decile.cast("int").alias("decile"))
        .agg(
            F.avg("uplift").alias("mean_uplift"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
        )
    )
    # An unpartitioned window is safe here because there are at most ten rows.
    cumulative = {
        name: F.sum(name).over(Window.orderBy("decile")) for name in count_conditions
    }
    arm_ratio = F.try_divide(cumulative["n_treated"], cumulative["n_control"])
    gain = cumulative["treated_positive"] - cumulative["control_positive"] * arm_ratio
    return deciles.withColumn("gain", gain)


def select_target_customers(uplift_df: DataFrame, percent: int = 10) -> DataFrame:
    """Select each campaign's top ``percent`` of customers by uplift, if their uplift is positive."""
    customers = checkpoint_dataframe(
        uplift_df.select("customer_id", "campaign_id", "uplift")
    )
    ranges = split_ranges(customers, ["campaign_id"], _uplift_desc_order())
    measures = {"rank": row_count(), "n": row_count(Span.WHOLE_GROUP)}
    is_top_percent = (F.col("rank") - 1) * 100 < F.col("n") * percent
    ranked = with_running_measures(customers, ranges, measures)
    return ranked.filter(is_top_percent & (F.col("uplift") > 0)).drop("n")


def compute_uplift_thresholds(
    uplift_df: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Approximate each campaign's uplift percentiles with a mergeable sketch (0.01% rank error)."""
    quantiles = [percent / 100 for percent in percents]
    campaign_percentiles = uplift_df.groupBy("campaign_id").agg(
        F.count("*").alias("n"),
        F.percentile_approx("uplift", quantiles, 10_000).alias("threshold"),
    )
    threshold_pairs = F.arrays_zip(F.lit(list(percents)).alias("pct"), "threshold")
    return campaign_percentiles.select(
        "campaign_id", "n", F.inline(threshold_pairs)
    ).select("campaign_id", "pct", "n", "threshold")


def _get_customer_scores(score_log: DataFrame) -> DataFrame:
    return with_score(score_log).filter(F.col("customer_id").isNotNull())


def _uplift_desc_order() -> list[Column]:
    return [-F.col("uplift"), F.col("customer_id")]
