"""Score, rescale and rank alternatives. Missing ratings do not contribute to a score."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weighbridge.functions.columns import (
    collect_as_array_literal,
    collect_as_literals,
    named,
    null_if_nan,
    sum_non_null,
    sum_where,
    with_count_below,
)
from weighbridge.operators.lookup import lookup
from weighbridge.operators.ranges import split_ranges
from weighbridge.operators.running import (
    highest,
    row_count,
    with_rank,
    with_running_measures,
)
from weighbridge.sources.tables import create_small_dataframe
from weighbridge.sources.workspace import checkpoint_dataframe

_PERCENTILE_STEPS = 1_000


def normalize(alternatives: DataFrame, criteria: Sequence[str]) -> DataFrame:
    """Divide each rating by that criterion's total over all alternatives."""
    ratings = _rating_columns(criteria)
    totals = alternatives.agg(*map(F.sum, ratings.values())).first()
    return alternatives.withColumns(
        {
            name: ratings[name] / F.lit(total or None)
            for name, total in zip(criteria, totals)
        }
    )


def score(alternatives: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Normalize and weight each rating, and add their sum as ``score``."""
    contributions = {name: named(name) * weight for name, weight in weights.items()}
    normalized_df = normalize(alternatives, list(weights))
    return normalized_df.withColumns(
        {**contributions, "score": sum_non_null(contributions.values())}
    )


def rank(scored_df: DataFrame, id_column: str, within: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``rank`` by descending score, breaking ties by ascending id."""
    return with_rank(scored_df, within, [-F.col("score"), id_column])


def rank_and_rescale(scored_df: DataFrame, id_column: str) -> DataFrame:
    """Add ``rank`` and ``rescaled_score`` (see ``log_relative_to_best``) in the same passes."""
    ranges = split_ranges(scored_df, [], [-F.col("score"), id_column])
    measures = {"rescaled_score": highest(F.col("score")), "rank": row_count()}
    rescaled = F.try_divide(F.log("score"), F.log("rescaled_score"))
    return with_running_measures(scored_df, ranges, measures).withColumn(
        "rescaled_score", rescaled
    )


def relative_to_best(scored_df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return expressions that divide each column by its maximum."""
    return {
        name: F.try_divide(named(name), max_value)
        for name, max_value in _compute_max_values(scored_df, columns).items()
    }


def log_relative_to_best(
    scored_df: DataFrame, columns: Sequence[str]
) -> dict[str, Column]:
    """Return expressions that divide each column's logarithm by the logarithm of its maximum.

    Normalized values are below 1, so the best value maps to 1 and worse values map above 1. This
    reverses the order, so rank before rescaling.
    """
    max_values = _compute_max_values(scored_df, columns)
    return {
        name: F.try_divide(F.log(named(name)), F.log(max_values[name]))
        for name in columns
    }


def with_approx_percentile(scored_df: DataFrame) -> DataFrame:
    """Add ``standing``, the fraction of scores <= this one, accurate to 0.0011. Avoids a sort."""
    probabilities = ",".join(
        f"{step / _PERCENTILE_STEPS}D" for step in range(1, _PERCENTILE_STEPS + 1)
    )
    quantiles_df = scored_df.selectExpr(
        f"percentile_approx(score, array({probabilities}), 10000) AS quantiles"
    )
    quantiles = collect_as_literals(quantiles_df)["quantiles"]
    bucketed_df = with_count_below(
        scored_df, "standing", quantiles, _PERCENTILE_STEPS, "<= score"
    )
    return bucketed_df.withColumn("standing", F.col("standing") / _PERCENTILE_STEPS)


def aggregate_mean_ratings(
    alternatives: DataFrame, by: str, criteria: Sequence[str], count_column: str
) -> DataFrame:
    """Return the row count and mean ratings for each non-null value of ``by``."""
    means = [
        F.avg(rating).alias(name) for name, rating in _rating_columns(criteria).items()
    ]
    return (
        alternatives.dropna(subset=[by])
        .groupBy(by)
        .agg(F.count("*").alias(count_column), *means)
    )


def build_weight_vectors(
    leaf_weights: DataFrame, keys: Sequence[str], criteria: Sequence[str]
) -> DataFrame:
    """Pivot rows of ``criterion`` and ``weight`` into one ``weights`` array per key."""
    weight_sums = [sum_where(F.col("criterion") == name, "weight") for name in criteria]
    return leaf_weights.groupBy(*keys).agg(F.array(*weight_sums).alias("weights"))


def rank_per_owner(
    alternatives: DataFrame,
    id_column: str,
    owner_column: str,
    criteria: Sequence[str],
    vectors: DataFrame,
) -> DataFrame:
    """Rank each owner's alternatives under each of its vectors from ``build_weight_vectors``."""
    keys = [name for name in vectors.columns if name != "weights"]
    ratings = _rating_columns(criteria).values()
    totals = alternatives.groupBy(owner_column).agg(
        F.array(*map(F.sum, ratings)).alias("totals")
    )
    contributions = [
        F.col("weights")[index] * F.try_divide(rating, F.col("totals")[index])
        for index, rating in enumerate(ratings)
    ]
    joined_df = lookup(
        alternatives,
        checkpoint_dataframe(vectors.join(totals, owner_column)),
        [owner_column],
        id_column,
    )
    scored_df = checkpoint_dataframe(
        joined_df.select(*keys, id_column, sum_non_null(contributions).alias("score"))
    )
    return rank(scored_df, id_column, within=keys)


def analyze_sensitivity(
    alternatives: DataFrame,
    id_column: str,
    weights: Mapping[str, float],
    percents: Sequence[int],
    shortlist_size: int = 100,
) -> DataFrame:
    """Scale one weight at a time, and report the winner and the overlap with the baseline shortlist.

    The baseline shortlist's minimum score under the adjusted weights is a lower bound for the new
    shortlist, so only the few alternatives that meet it are re-ranked.
    """
    contributions = F.array(*[F.coalesce(named(name), F.lit(0.0)) for name in weights])
    scored_df = score(alternatives, weights).select(
        id_column, "score", contributions.alias("parts")
    )
    baseline_rows = scored_df.orderBy(F.desc("score"), id_column).take(shortlist_size)
    was_shortlisted = F.col(id_column).isin([row[id_column] for row in baseline_rows])

    def build_scenario(index: int, name: str, percent: int) -> tuple:
        delta = percent / 100 - 1
        min_score = min(
            (row.score + delta * row.parts[index] for row in baseline_rows), default=0.0
        )
        return (
            name,
            percent,
            index,
            delta,
            min_score,
            sum(weights.values()) + delta * weights[name],
        )

    scenarios = create_small_dataframe(
        alternatives.sparkSession,
        [
            build_scenario(i, name, percent)
            for i, name in enumerate(weights)
            for percent in percents
        ],
        "criterion string, weight_pct int, index int, extra double, floor double, total double",
    )
    adjusted_score = F.col("score") + F.col("extra") * F.get("parts", "index")
    rank_window = Window.partitionBy("criterion", "weight_pct").orderBy(
        F.desc("changed"), id_column
    )
    return (
        scored_df.select("*", F.inline(collect_as_array_literal(scenarios)))
        .withColumn("changed", adjusted_score)
        .filter(F.col("changed") >= F.col("floor"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= shortlist_size)
        .groupBy("criterion", "weight_pct")
        .agg(
            F.min_by(id_column, "rank").alias("winner_id"),
            F.max(F.col("changed") / F.col("total")).alias("winner_score"),
            F.count_if(was_shortlisted).cast("int").alias("n_kept"),
        )
    )


def _rating_columns(criteria: Sequence[str]) -> dict[str, Column]:
    return {name: null_if_nan(named(name).cast("double")) for name in criteria}


def _compute_max_values(
    scored_df: DataFrame, columns: Sequence[str]
) -> dict[str, Column]:
    return collect_as_literals(
        scored_df.agg(*[F.max(named(name)).alias(name) for name in columns])
    )
