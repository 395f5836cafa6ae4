"""Validate and deduplicate a log of pairwise judgments, and group it into judgment sets."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.columns import sum_where
from weighbridge.functions.eigenvector import pair_index
from weighbridge.operators.ahp.hierarchy import Hierarchy
from weighbridge.operators.latest import get_latest_records

PROFILE = "profile_id"
SET_KEYS = (PROFILE, "parent_path")
ANSWER_KEYS = (*SET_KEYS, "pair")
VERSION = "judgment_id"


def get_latest_answers(judgments: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    """Return the latest judgment for each ``pair`` of siblings, regardless of criterion order.

    ``log_ratio`` compares the lower-indexed child with the higher-indexed one. It is null if the
    latest judgment has no positive ratio, even if an older one did.
    """
    valid_df = _with_pair_and_log_ratio(judgments, hierarchy).filter(
        F.col("pair").isNotNull()
    )
    return get_latest_records(
        valid_df.select(*ANSWER_KEYS, VERSION, "log_ratio"), ANSWER_KEYS, VERSION
    )


def build_judgment_sets(answers: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    """Return one row per set with ``children``, ``log_ratios`` and the ``n_unknown`` pair count."""
    # A profile has at most one answer per pair, so partitioning by profile is safe from skew and
    # avoids downstream shuffles.
    return collect_pair_arrays(answers.repartition(PROFILE), list(SET_KEYS), hierarchy)


def collect_pair_arrays(
    pairs: DataFrame, keys: list[str], hierarchy: Hierarchy
) -> DataFrame:
    """Collect ``log_ratio`` into one array per key, indexed by ``pair``. Missing pairs are null."""
    entry = F.when(F.col("log_ratio").isNotNull(), F.struct("pair", "log_ratio"))
    return (
        pairs.groupBy(*keys)
        .agg(F.map_from_entries(F.collect_list(entry)).alias("known"))
        .join(hierarchy.parent_table(pairs.sparkSession), "parent_path")
        .withColumns(
            {
                "log_ratios": _ordered_log_ratios(),
                "n_unknown": _n_pairs() - F.size("known"),
            }
        )
        .drop("known")
    )


def build_sets_without_hierarchy(
    judgments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one judgment set per key, inferring ``children`` from the criteria it compares.

    Repeated judgments of a pair are aggregated by geometric mean. Only finite, positive ratios
    count, and a pair without one is unknown. Self-comparisons and null criteria are ignored.
    """
    a = F.col("crit_a")
    b = F.col("crit_b")
    ratio = F.col("ratio")
    log_ratio = F.when(ratio < math.inf, F.log(ratio) * F.when(a < b, 1).otherwise(-1))

    def to_pair_index(pair: Column, _: Column) -> Column:
        return pair_index(
            *[F.array_position("children", pair[i]) - 1 for i in (0, 1)]
        ).cast("int")

    return (
        judgments.filter(a != b)
        .groupBy(*keys, F.sort_array(F.array(a, b)).alias("pair"))
        .agg(F.avg(log_ratio).alias("log_ratio"))
        .groupBy(*keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("pair", "log_ratio"))).alias(
                "known"
            )
        )
        .withColumn(
            "children", F.sort_array(F.array_distinct(F.flatten(F.map_keys("known"))))
        )
        # The explode stops Spark from inlining transform_keys and re-evaluating it on every lookup.
        .withColumn(
            "known", F.explode(F.array(F.transform_keys("known", to_pair_index)))
        )
        .select(*keys, "children", _ordered_log_ratios().alias("log_ratios"))
    )


def audit_judgments(judgments: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    """Count ignored, superseded, invalid and missing judgments per set, and flag complete sets."""
    pair_stats = (
        _deduplicate_judgments(judgments, hierarchy)
        .groupBy(*ANSWER_KEYS)
        .agg(
            F.count("*").alias("n"),
            F.max_by("log_ratio", VERSION).alias("log_ratio"),
            F.coalesce(F.max(_n_pairs()), F.lit(0)).alias("n_pairs"),
        )
    )
    is_valid_pair = F.col("pair").isNotNull()
    n_pairs = F.max("n_pairs")
    return pair_stats.groupBy(*SET_KEYS).agg(
        F.sum("n").alias("n_judgments"),
        sum_where(~is_valid_pair, "n").alias("n_ignored"),
        sum_where(is_valid_pair, F.col("n") - 1).alias("n_replaced"),
        (F.count("pair") - F.count("log_ratio")).alias("n_bad_ratio"),
        (n_pairs - F.count("pair")).alias("n_missing"),
        ((n_pairs > 0) & (F.count("log_ratio") == n_pairs)).alias("complete"),
    )


def get_rejected_judgments(judgments: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    """Return the distinct invalid judgments, each with its rejection ``reason``."""
    compared_criteria = F.array("crit_a", "crit_b")
    reason = (
        F.when(F.col("children").isNull(), "parent_not_judged")
        .when(
            F.size(F.array_except(compared_criteria, "children")) > 0,
            "unknown_criterion",
        )
        .when(F.col("pair").isNull(), "compared_with_itself")
        .otherwise("bad_ratio")
    )
    invalid_df = _with_pair_and_log_ratio(judgments, hierarchy).filter(
        F.col("log_ratio").isNull()
    )
    return invalid_df.select(*judgments.columns, reason.alias("reason")).distinct()


def _deduplicate_judgments(judgments: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    distinct_df = judgments.select(
        VERSION, *SET_KEYS, "crit_a", "crit_b", "ratio"
    ).distinct()
    return _with_pair_and_log_ratio(distinct_df, hierarchy)


def _with_pair_and_log_ratio(judgments: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    """Add ``pair`` and ``log_ratio``; both are null unless two different siblings are compared."""
    a, b = (
        F.array_position("children", F.col(name)) - 1 for name in ("crit_a", "crit_b")
    )
    min_index = F.least(a, b)
    max_index = F.greatest(a, b)
    are_siblings = (min_index >= 0) & (min_index < max_index)
    log_ratio = F.signum(b - a) * F.log("ratio")
    parents = hierarchy.parent_table(judgments.sparkSession)
    return judgments.join(parents, "parent_path", "left").withColumns(
        {
            "pair": F.when(are_siblings, pair_index(min_index, max_index).cast("int")),
            "log_ratio": F.when(are_siblings & (F.col("ratio") > 0), log_ratio),
        }
    )


def _ordered_log_ratios() -> Column:
    return F.transform(
        F.sequence(F.lit(0), _n_pairs() - 1), lambda pair: F.col("known")[pair]
    )


def _n_pairs() -> Column:
    return pair_index(0, F.array_size("children")).cast("int")
