"""Estimate the response rate of a policy that treats only the subjects with the highest uplift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.operators.running import with_rank
from weighbridge.operators.uplift.propensity import clipped_score
from weighbridge.sources.workspace import checkpoint_dataframe


def estimate_policy_value(
    scored: DataFrame, id_column: str, percents: Sequence[int]
) -> DataFrame:
    """Estimate the ``response_rate``, its ``std_error`` and ``gain`` over 0% per ``treat_pct``.

    Requires ``treatment``, ``label``, the uplift columns and a propensity score. The estimate is
    doubly robust: each model's prediction is corrected by its residuals on its own arm, weighted by
    inverse propensity. The estimates are null if the scores are null.
    """
    if not all(0 <= percent <= 100 for percent in percents):
        raise ValueError("Percentages run from 0 to 100.")
    treatment = F.col("treatment")
    label = F.col("label")
    treated_prob = F.col("treated_prob")
    untreated_prob = F.col("untreated_prob")
    propensity = clipped_score()
    potential_outcomes = checkpoint_dataframe(
        scored.select(
            id_column,
            "uplift",
            (treated_prob + treatment * (label - treated_prob) / propensity).alias(
                "if_treated"
            ),
            (
                untreated_prob
                + (1 - treatment) * (label - untreated_prob) / (1 - propensity)
            ).alias("if_not"),
        )
    )
    n_subjects = potential_outcomes.count()

    def policy_metrics(percent: int) -> Column:
        n_targeted = F.lit(n_subjects * percent // 100).cast("long")
        outcome = F.when(F.col("rank") <= n_targeted, F.col("if_treated")).otherwise(
            F.col("if_not")
        )
        return F.struct(
            F.lit(percent).alias("treat_pct"),
            n_targeted.alias("n_targeted"),
            F.avg(outcome).alias("response_rate"),
            F.try_divide(F.stddev(outcome), F.lit(n_subjects**0.5)).alias("std_error"),
            (F.avg(outcome) - F.avg("if_not")).alias("gain"),
        )

    ranked = with_rank(potential_outcomes, [], [-F.col("uplift"), id_column])
    return ranked.agg(F.array(*map(policy_metrics, percents)).alias("lines")).select(
        F.inline("lines")
    )
