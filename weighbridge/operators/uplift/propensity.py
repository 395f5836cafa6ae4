"""Propensity scores, inverse propensity weighting (IPW), covariate balance and matching."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.columns import all_finite, named, null_if_nan
from weighbridge.operators.ranges import split_ranges
from weighbridge.operators.running import Measure, Span, lowest, with_running_measures
from weighbridge.operators.uplift.classifier import logistic
from weighbridge.operators.uplift.experiment import is_binary
from weighbridge.operators.uplift.likelihood import fit_log_odds

SCORE = "propensity_score"

# Scores are clipped to this range before they are inverted, which caps each weight at 100.
CLIP_BOUNDS = (0.01, 0.99)

_TREATMENT_CODES = {"treated": 1, "control": 0}


class PropensityModel:
    """Unpenalised logistic regression of a binary treatment on the given features."""

    def __init__(
        self, features: Sequence[str], treatment: str = "treatment", score: str = SCORE
    ) -> None:
        self.features = list(features)
        self.treatment = treatment
        self.score = score
        self._chance: Column | None = None

    def fit(self, subjects: DataFrame) -> "PropensityModel":
        """Train on subjects with a binary treatment and finite values for all features."""
        train_df = subjects.filter(
            is_binary(self.treatment) & all_finite(self.features)
        )
        log_odds = fit_log_odds(train_df, self.features, self.treatment)
        self._chance = (
            F.lit(None).cast("double") if log_odds is None else logistic(log_odds)
        )
        return self

    def transform(self, subjects: DataFrame) -> DataFrame:
        """Add the score, which is null if a feature is missing or the model has no finite fit."""
        if self._chance is None:
            raise ValueError("This model has not been trained yet.")
        return subjects.withColumn(
            self.score, F.when(all_finite(self.features), self._chance)
        )


def clipped_score() -> Column:
    """Clip the propensity score to ``CLIP_BOUNDS``, preserving nulls."""
    score, (low, high) = F.col(SCORE), CLIP_BOUNDS
    return F.when(score < low, low).when(score > high, high).otherwise(score)


def estimate_ipw_effect(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate each group's average treatment effect by inverse propensity weighting."""

    def weighted_rate(code: int) -> Column:
        weight = F.when(F.col("treatment") == code, F.col("weight"))
        return F.sum(weight * F.col("label")) / F.sum(weight)

    return (
        _with_ipw_weight(scored)
        .filter(is_binary("label"))
        .groupBy(*by)
        .agg(
            *[
                F.count_if(F.col("treatment") == code).alias(f"n_{arm}")
                for arm, code in _TREATMENT_CODES.items()
            ],
            *[
                weighted_rate(code).alias(f"{arm}_rate")
                for arm, code in _TREATMENT_CODES.items()
            ],
        )
        .withColumn("effect", F.col("treated_rate") - F.col("control_rate"))
    )


def compute_covariate_balance(scored: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute per-feature arm means and standardised mean differences, before and after IPW."""
    exploded_features = F.posexplode(
        F.array(*[null_if_nan(named(name)) for name in features])
    )
    agg_exprs = []
    for arm, code in _TREATMENT_CODES.items():
        value = F.when(F.col("treatment") == code, F.col("value"))
        weight = F.when(value.isNotNull(), F.col("weight"))
        agg_exprs += [
            F.avg(value).alias(f"{arm}_mean"),
            F.var_samp(value).alias(f"{arm}_variance"),
            (F.sum(value * weight) / F.sum(weight)).alias(f"{arm}_weighted_mean"),
        ]
    feature_stats = (
        _with_ipw_weight(scored)
        .select("treatment", "weight", exploded_features.alias("index", "value"))
        .groupBy("index")
        .agg(*agg_exprs)
    )
    feature_names_df = scored.sparkSession.tvf.posexplode(F.lit(list(features))).toDF(
        "index", "feature"
    )
    pooled_stddev = F.sqrt((F.col("treated_variance") + F.col("control_variance")) / 2)

    def standardised_difference(statistic: str) -> Column:
        return F.try_divide(
            F.col(f"treated_{statistic}") - F.col(f"control_{statistic}"), pooled_stddev
        )

    return feature_names_df.join(feature_stats, "index", "left").select(
        "feature",
        *[
            f"{arm}_{statistic}"
            for statistic in ("mean", "weighted_mean")
            for arm in _TREATMENT_CODES
        ],
        standardised_difference("mean").alias("gap_before"),
        standardised_difference("weighted_mean").alias("gap_after"),
    )


def match_controls(scored: DataFrame, id_column: str, by: Sequence[str]) -> DataFrame:
    """Match each treated subject to the control in its group with the nearest score.

    Ties go to the lowest ID. The nearest control is either the previous or the next one in score
    order, so two running aggregates find it without a self-join.
    """
    subjects = scored.filter(is_binary("treatment")).select(
        id_column, *by, "treatment", SCORE
    )
    subjects = subjects.dropna(subset=[*by, SCORE])
    score = F.col(SCORE)
    is_control = F.col("treatment") == _TREATMENT_CODES["control"]

    def nearest_control(sort_key: Column, span: Span) -> Measure:
        control = F.struct(sort_key.alias("remoteness"), id_column, SCORE)
        return lowest(F.when(is_control, control), span)

    def candidate_with_distance(name: str) -> Column:
        control = F.col(name)
        distance = F.abs(control[SCORE] - score)
        return F.when(control.isNotNull(), control.withField("remoteness", distance))

    neighbours = {
        "below": nearest_control(-score, Span.SO_FAR),
        "above": nearest_control(score, Span.ONWARD),
    }
    return (
        with_running_measures(
            subjects, split_ranges(subjects, by, [SCORE]), neighbours, id_column
        )
        .filter(~is_control)
        .withColumn("match", F.least(*map(candidate_with_distance, neighbours)))
        .select(
            id_column,
            *by,
            SCORE,
            F.col("match")[id_column].alias("control_id"),
            F.col("match")[SCORE].alias("control_score"),
        )
    )


def _with_ipw_weight(scored: DataFrame) -> DataFrame:
    propensity = clipped_score()
    assigned_arm_prob = F.when(
        F.col("treatment") == _TREATMENT_CODES["treated"], propensity
    ).otherwise(1 - propensity)
    return scored.filter(F.col(SCORE).isNotNull() & is_binary("treatment")).withColumn(
        "weight", 1 / assigned_arm_prob
    )
