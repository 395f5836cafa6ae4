"""AHP jobs that derive ``criteria`` weights from buyers' pairwise ``judgments`` and rank ``bids``."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.operators.ahp import judgments, scoring, weights
from weighbridge.operators.ahp.hierarchy import Hierarchy
from weighbridge.operators.ahp.judgments import PROFILE
from weighbridge.operators.ahp.preferences import (
    STANDARD_PREFERENCES,
    STANDARD_WEIGHTS,
    Preferences,
)
from weighbridge.operators.ahp.top_k import get_top_k_alternatives
from weighbridge.operators.ahp.weights import RANDOM_INDEX, RandomIndex
from weighbridge.sources.tables import read_table, write_table
from weighbridge.sources.workspace import checkpoint_dataframe, new_folder

log = logging.getLogger(__name__)

BID = "bid_id"
RATINGS = tuple(STANDARD_WEIGHTS)


def ahp_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    preferences: Preferences = STANDARD_PREFERENCES,
    random_index: RandomIndex = RANDOM_INDEX,
    report: str | None = None,
) -> DataFrame:
    """Derive criterion weights from pairwise judgments, then score and rank all bids.

    Each judgment set's weights and consistency ratio are written to the ``report`` table.
    """
    leaf_weights, report_df = preferences.solve(spark, random_index)
    log.info("Criterion weights: %s", leaf_weights)
    write_table(report_df.coalesce(1), report or new_folder(spark, "criterion-weights"))

    scored = scoring.score(
        _read_bids(spark, data_dir).select(BID, *leaf_weights), leaf_weights
    )
    contributions = _alias_with_suffix(
        {name: F.col(name) for name in leaf_weights}, "part"
    )
    ranked = scoring.rank_and_rescale(scored, BID)
    return ranked.select(BID, *contributions, "score", "rescaled_score", "rank")


def ahp_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express each rating as its share of the criterion's total over all bids."""
    normalized = scoring.normalize(_read_bids(spark, data_dir), RATINGS)
    return normalized.select(
        BID, *_alias_with_suffix({name: F.col(name) for name in RATINGS}, "share")
    )


def ahp_rescale_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale each contribution and the score by the log of its best value; higher is worse."""
    scored = _compute_standard_scores(spark, data_dir)
    rescaled = scoring.log_relative_to_best(scored, [*RATINGS, "score"])
    return scored.select(BID, *_alias_with_suffix(rescaled, "rescaled"))


def ahp_rescale_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express each contribution and the score as a fraction of its best value."""
    scored = _compute_standard_scores(spark, data_dir)
    relative = scoring.relative_to_best(scored, [*RATINGS, "score"])
    return scored.select(BID, *_alias_with_suffix(relative, "rel"))


def ahp_percentile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bid's approximate percentile rank: the share of bids scoring at or below it."""
    return scoring.with_approx_percentile(
        _compute_standard_scores(spark, data_dir).select(BID, "score")
    )


def ahp_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (50, 80, 125, 200),
    shortlist: int = 100,
) -> DataFrame:
    """Check whether the top bid and the shortlist change when one criterion's weight is varied."""
    return scoring.analyze_sensitivity(
        _read_bids(spark, data_dir), BID, STANDARD_WEIGHTS, percents, shortlist
    )


def ahp_supplier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by the average ratings of all their bids."""
    suppliers = scoring.aggregate_mean_ratings(
        _read_bids(spark, data_dir), "supplier_id", RATINGS, "n_bids"
    )
    scored = scoring.score(checkpoint_dataframe(suppliers), STANDARD_WEIGHTS).drop(
        *RATINGS
    )
    return scoring.rank(scored, "supplier_id")


def ahp_judgment_audit(
    spark: SparkSession, data_dir: str, *, quarantine: str | None = None
) -> DataFrame:
    """Report why a buyer's judgment set is unusable, and write rejected rows to ``quarantine``."""
    raw_judgments = read_table(spark, data_dir, "judgments")
    hierarchy = _load_hierarchy(spark, data_dir)
    rejected = judgments.get_rejected_judgments(raw_judgments, hierarchy)
    write_table(rejected, quarantine or new_folder(spark, "rejected-judgments"))
    return judgments.audit_judgments(raw_judgments, hierarchy)


def ahp_local_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute local criterion weights under each parent from each buyer's complete judgment sets."""
    return weights.compute_local_weights(_load_judgment_sets(spark, data_dir)[0])


def ahp_consistency(
    spark: SparkSession, data_dir: str, *, random_index: RandomIndex = RANDOM_INDEX
) -> DataFrame:
    """Compute consistency metrics for each complete judgment set."""
    return weights.compute_consistency(
        _load_judgment_sets(spark, data_dir)[0], random_index
    )


def ahp_judgment_deviations(
    spark: SparkSession, data_dir: str, *, random_index: RandomIndex = RANDOM_INDEX
) -> DataFrame:
    """Report which answers deviate in each inconsistent judgment set, and by how much."""
    return weights.deviations(_load_judgment_sets(spark, data_dir)[0], random_index)


def ahp_incomplete_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weights for buyers with missing or invalid comparisons."""
    return weights.estimate_incomplete_weights(_load_judgment_sets(spark, data_dir)[0])


def ahp_group_weights(
    spark: SparkSession, data_dir: str, *, random_index: RandomIndex = RANDOM_INDEX
) -> DataFrame:
    """Aggregate all consistent buyers' judgments into consensus weights under each parent."""
    return weights.compute_consensus_weights(
        *_load_judgment_sets(spark, data_dir), random_index
    )


def ahp_global_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's leaf weights by multiplying local weights down each fully judged tree."""
    return weights.compute_leaf_weights(*_load_judgment_sets(spark, data_dir))


def ahp_profile_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the bids each buyer received, using that buyer's weights."""
    weight_vectors = _load_weight_vectors(spark, data_dir)
    return scoring.rank_per_owner(
        _read_bids(spark, data_dir), BID, PROFILE, RATINGS, weight_vectors
    )


def ahp_profile_top_k(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Recommend the top ``k`` of all bids to each buyer, using that buyer's weights."""
    weight_vectors = _load_weight_vectors(spark, data_dir)
    return get_top_k_alternatives(
        _read_bids(spark, data_dir), BID, RATINGS, weight_vectors, k
    )


def _read_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bids")


def _compute_standard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score(_read_bids(spark, data_dir), STANDARD_WEIGHTS)


def _load_hierarchy(spark: SparkSession, data_dir: str) -> Hierarchy:
    return Hierarchy.from_table(read_table(spark, data_dir, "criteria"))


def _load_judgment_sets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Hierarchy]:
    hierarchy = _load_hierarchy(spark, data_dir)
    answers = judgments.get_latest_answers(
        read_table(spark, data_dir, "judgments"), hierarchy
    )
    return judgments.build_judgment_sets(answers, hierarchy), hierarchy


def _load_weight_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.build_weight_vectors(
        ahp_global_weights(spark, data_dir), [PROFILE, "tree"], RATINGS
    )


def _alias_with_suffix(columns: Mapping[str, Column], suffix: str) -> list[Column]:
    return [column.alias(f"{name}_{suffix}") for name, column in columns.items()]
