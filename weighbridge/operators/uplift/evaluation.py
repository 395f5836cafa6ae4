"""ROC and calibration metrics for binary classifiers. Inputs have a ``score`` and a 0/1 ``label``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weighbridge.operators.ranges import split_ranges
from weighbridge.operators.running import total, with_running_measures
from weighbridge.sources.workspace import checkpoint_dataframe

# A sketch approximates each label's scores with _QUANTILES equally weighted quantiles, each with
# a relative rank error of at most 1 / _ACCURACY. This bounds the error in row fractions at 0.0006,
# and the error in AUC at twice that.
_QUANTILES = 1_000
_ACCURACY = 10_000


def count_labels_by_score(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct score."""
    return scored_df.groupBy(*keys, "score").agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )


def approx_count_labels_by_score(
    scored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Approximate ``count_labels_by_score`` using at most 2,000 distinct scores per group.

    The scores are quantiles, so the error doesn't depend on the score distribution. Total counts
    remain exact, and sketches from several batches can be merged by summing.
    """
    percentiles = F.expr(
        f"array({','.join(f'{(i + 0.5) / _QUANTILES}D' for i in range(_QUANTILES))})"
    )
    sketches_df = scored_df.groupBy(*keys, "label").agg(
        F.count("*").alias("n"),
        F.percentile_approx("score", percentiles, _ACCURACY).alias("quantiles"),
    )

    def count_rows_below(index: Column) -> Column:
        return F.call_function(
            "div", F.col("n") * index + _QUANTILES // 2, F.lit(_QUANTILES)
        )

    weight = count_rows_below(F.col("index") + 1) - count_rows_below(F.col("index"))
    return (
        sketches_df.select(
            *keys, "label", "n", F.posexplode("quantiles").alias("index", "score")
        )
        .filter(weight > 0)
        .groupBy(*keys, "score")
        .agg(
            F.sum(weight * F.col("label")).alias("positives"),
            F.sum(weight * (1 - F.col("label"))).alias("negatives"),
        )
    )


def merge_score_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the label counts from several batches."""
    totals = [F.sum(name).alias(name) for name in ("positives", "negatives")]
    return counts_df.groupBy(*keys, "score").agg(*totals)


def roc_auc(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC per group; null unless the group has both classes."""
    return roc_auc_from_counts(count_labels_by_score(scored_df, keys), keys)


def roc_auc_from_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half.

    Pairs are never materialised: each score only needs the running count of negatives below it.
    """
    counts_df = checkpoint_dataframe(counts_df)
    ranges = split_ranges(counts_df, keys, ["score"])
    cumulative_df = with_running_measures(
        counts_df, ranges, {"negatives_so_far": total(F.col("negatives"))}
    )
    u_statistic = F.sum(
        F.col("positives") * (F.col("negatives_so_far") - F.col("negatives") / 2)
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        F.try_divide(
            u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
        ).alias("auc"),
    )


def approximate_roc_curve(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate AUC and ``tpr`` at false positive rates of 1% to 99% per group with both classes."""
    score_desc_window = Window.partitionBy(*keys).orderBy(F.desc("score"))
    full_window = score_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    segments_df = approx_count_labels_by_score(scored_df, keys).withColumns(
        {
            "hits": F.sum(positives).over(score_desc_window) - positives,
            "alarms": F.sum(negatives).over(score_desc_window) - negatives,
            "n_positive": F.sum(positives).over(full_window),
            "n_negative": F.sum(negatives).over(full_window),
        }
    )
    n_positive = F.col("n_positive")
    n_negative = F.col("n_negative")

    def interpolate_tpr(segment_fraction: Column | float) -> Column:
        return (F.col("hits") + positives * segment_fraction) / n_positive

    def floor_fpr_pct(false_positives: Column) -> Column:
        return F.call_function(
            "div", false_positives * 100, F.greatest(n_negative, F.lit(1))
        ).cast("int")

    first_pct = floor_fpr_pct(F.col("alarms")) + 1
    last_pct = F.least(floor_fpr_pct(F.col("alarms") + negatives), F.lit(99))
    segment_fraction = (
        F.col("fpr_pct") * n_negative / 100 - F.col("alarms")
    ) / negatives
    return (
        segments_df.filter((n_positive > 0) & (negatives > 0))
        .withColumn(
            "auc",
            F.sum(interpolate_tpr(0.5) * negatives / n_negative).over(full_window),
        )
        .withColumn(
            "fpr_pct",
            F.explode(F.when(first_pct <= last_pct, F.sequence(first_pct, last_pct))),
        )
        .select(*keys, "fpr_pct", interpolate_tpr(segment_fraction).alias("tpr"), "auc")
    )


def compute_calibration(
    scored_df: DataFrame, keys: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute mean score, observed response rate and squared error per equal-width probability bin."""
    bin_index = F.least(F.floor(n_bins * F.col("score")), F.lit(n_bins - 1)).cast("int")
    return scored_df.groupBy(*keys, bin_index.alias("band")).agg(
        F.count("*").alias("n"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("response_rate"),
        F.avg(F.pow(F.col("score") - F.col("label"), 2)).alias("squared_error"),
    )
