"""Compute criterion weights and consistency for any number of judgment sets."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions import eigenvector
from weighbridge.operators.ahp.hierarchy import Hierarchy
from weighbridge.operators.ahp.judgments import (
    PROFILE,
    SET_KEYS,
    collect_pair_arrays,
    build_sets_without_hierarchy,
)

# The mean consistency index of random judgments, by number of criteria (Donegan and Dodd 1991).
RANDOM_INDEX = {
    3: 0.4914,
    4: 0.8286,
    5: 1.0591,
    6: 1.1797,
    7: 1.2519,
    8: 1.3171,
    9: 1.3733,
    10: 1.4055,
}
RandomIndex = Mapping[int, float]

# The conventional threshold for the consistency ratio.
MAX_CONSISTENCY_RATIO = 0.1

# Local weights are rounded to 4 decimal places. Ties round up despite solver error up to epsilon.
WEIGHT_SCALE = 10_000
ROUNDING_EPSILON = 1e-9

_SOLUTION_SCHEMA = "weights array<double>, lambda_max double"


def compute_local_weights(sets: DataFrame) -> DataFrame:
    """Return each ``criterion``'s ``weight`` among its siblings per complete set, to 4 decimals."""
    unrounded_df = _explode_by_criterion(
        _solve_sets(_filter_complete_sets(sets)), SET_KEYS
    )
    return unrounded_df.withColumn("weight", _round_weight(F.col("weight")))


def estimate_incomplete_weights(sets: DataFrame) -> DataFrame:
    """Estimate unrounded weights for incomplete sets whose comparison graph is connected.

    A set's weights are null if the estimation of its missing pairs does not converge.
    """
    solved_df = _solve_sets(sets.where(F.col("n_unknown") > 0))
    weights_df = _explode_by_criterion(solved_df, [*SET_KEYS, "n_unknown"])
    return weights_df.select(*SET_KEYS, "criterion", "n_unknown", "weight")


def compute_consistency(
    sets: DataFrame, random_index: RandomIndex = RANDOM_INDEX
) -> DataFrame:
    """Return the principal eigenvalue and consistency ratio of each complete set.

    Here and in the functions below, the job fails if a set's size is missing from ``random_index``.
    """
    metric_columns = ("n", "lambda_max", "consistency_ratio", "consistent")
    return _solve_with_consistency(sets, random_index).select(
        *SET_KEYS, *metric_columns
    )


def build_weights_report(
    sets: DataFrame, random_index: RandomIndex = RANDOM_INDEX
) -> DataFrame:
    """Combine the results of ``compute_local_weights`` and ``compute_consistency``."""
    solved_df = _solve_with_consistency(sets, random_index)
    report_df = _explode_by_criterion(
        solved_df, [*SET_KEYS, "lambda_max", "consistency_ratio"]
    )
    return report_df.withColumn("weight", _round_weight(F.col("weight")))


def compute_weights_from_judgments(
    judgments: DataFrame, keys: Sequence[str], random_index: RandomIndex = RANDOM_INDEX
) -> DataFrame:
    """Compute weights and consistency for sets of any size, without a criteria tree.

    ``judgments`` has ``keys``, ``crit_a``, ``crit_b`` and ``ratio``; see
    ``build_sets_without_hierarchy``. Returns one row per set and criterion. Missing pairs are
    imputed, and the weights and metrics are null for a set whose comparison graph is disconnected.
    """
    solved_df = _with_consistency_ratio(
        _solve_sets(build_sets_without_hierarchy(judgments, keys)), random_index
    )
    exploded_df = solved_df.select(
        "*", F.posexplode("children").alias("place", "criterion")
    )
    weight = _round_weight(F.get("weights", "place")).alias("weight")
    metric_columns = ("lambda_max", "consistency_ratio", "consistent")
    return exploded_df.select(*keys, "criterion", "n", weight, *metric_columns)


def deviations(sets: DataFrame, random_index: RandomIndex = RANDOM_INDEX) -> DataFrame:
    """Return the stated and the weight-implied ratio for each pair of every inconsistent set.

    ``deviation`` is the factor between the two. The pair with the highest one should be reassessed.
    """
    pairs = F.expr(
        """flatten(transform(sequence(1, n - 1), b -> transform(sequence(0, b - 1), a -> struct(
               children[a] AS crit_a, children[b] AS crit_b,
               exp(log_ratios[int(b * (b - 1) / 2) + a]) AS ratio,
               try_divide(weights[a], weights[b]) AS implied_ratio))))"""
    )
    deviation = F.exp(F.abs(F.log("ratio") - F.log("implied_ratio")))
    inconsistent_df = _solve_with_consistency(sets, random_index).where(
        "NOT consistent"
    )
    return inconsistent_df.select(*SET_KEYS, F.inline(pairs)).withColumn(
        "deviation", deviation
    )


def compute_consensus_weights(
    sets: DataFrame, hierarchy: Hierarchy, random_index: RandomIndex = RANDOM_INDEX
) -> DataFrame:
    """Compute unrounded weights per parent from the geometric mean of its consistent sets."""
    mean_log_ratios = (
        _solve_with_consistency(sets, random_index)
        .where("consistent")
        .select("parent_path", F.posexplode("log_ratios").alias("pair", "log_ratio"))
        .groupBy("parent_path", "pair")
        .agg(F.count("*").alias("n_profiles"), F.avg("log_ratio").alias("log_ratio"))
    )
    keys = ["parent_path", "n_profiles"]
    weights_df = _explode_by_criterion(
        _solve_sets(collect_pair_arrays(mean_log_ratios, keys, hierarchy)), keys
    )
    return weights_df.select("parent_path", "criterion", "n_profiles", "weight")


def compute_leaf_weights(sets: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    """Compute the global weight of each leaf ``criterion`` per profile and fully judged ``tree``.

    This is the product of the rounded local weights on its path. The product is not rounded.
    """
    entries = F.arrays_zip("paths", F.transform("weights", _round_weight))
    weights_by_tree = (
        _solve_sets(_filter_complete_sets(sets))
        .groupBy(PROFILE, "tree")
        .agg(
            F.count("*").alias("n_parents"),
            F.map_from_entries(F.flatten(F.collect_list(entries))).alias("local"),
        )
    )
    global_weight = F.aggregate(
        "steps", F.lit(1.0), lambda acc, path: acc * F.col("local")[path]
    )
    return weights_by_tree.join(
        hierarchy.leaf_table(sets.sparkSession), ["tree", "n_parents"]
    ).select(PROFILE, "tree", "criterion", global_weight.alias("weight"))


def _filter_complete_sets(sets: DataFrame) -> DataFrame:
    return sets.where(F.col("n_unknown") == 0)


def _solve_with_consistency(sets: DataFrame, random_index: RandomIndex) -> DataFrame:
    return _with_consistency_ratio(
        _solve_sets(_filter_complete_sets(sets)), random_index
    )


def _with_consistency_ratio(
    solved_df: DataFrame, random_index: RandomIndex
) -> DataFrame:
    n = F.size("children")
    random_index_cases = [
        F.when(n == size, value) for size, value in random_index.items()
    ]
    missing_size_error = F.raise_error(
        F.format_string("random_index has no entry for %d criteria.", n)
    )
    consistency_index = F.greatest((F.col("lambda_max") - n) / (n - 1), F.lit(0.0))
    ratio = F.when(n == 2, 0.0).otherwise(
        _round_weight(
            consistency_index / F.coalesce(*random_index_cases, missing_size_error)
        )
    )
    ratio = F.when(F.col("lambda_max").isNotNull(), ratio)
    return solved_df.withColumns(
        {
            "n": n,
            "consistency_ratio": ratio,
            "consistent": ratio <= MAX_CONSISTENCY_RATIO,
        }
    )


def _round_weight(value: Column) -> Column:
    return F.rint((value + ROUNDING_EPSILON) * WEIGHT_SCALE) / WEIGHT_SCALE


def _explode_by_criterion(solved_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    entries = F.arrays_zip(
        F.col("children").alias("criterion"), F.col("weights").alias("weight")
    )
    return solved_df.select(*keys, F.inline(entries))


def _solve_sets(sets: DataFrame) -> DataFrame:
    """Add ``weights`` and ``lambda_max``, null for a set whose comparison graph is disconnected."""
    # The UDF is marked nondeterministic only to stop Spark re-evaluating it for downstream filters.
    solve_udf = F.arrow_udf(_solve_batch, _SOLUTION_SCHEMA).asNondeterministic()
    return sets.withColumn("solution", solve_udf("log_ratios")).select(
        *sets.columns, "solution.*"
    )


def _solve_batch(sets: pa.Array) -> pa.Array:
    """Solve all sets of the same size in one vectorized call, avoiding a per-set Python loop."""
    lengths = sets.value_lengths().to_numpy()
    log_ratios = sets.flatten().to_numpy(zero_copy_only=False)
    sizes = np.sqrt(2 * lengths).astype(int) + 1
    weights = np.empty(sizes.sum())
    eigenvalues = np.empty(len(sets))
    for length in np.unique(lengths):
        mask = lengths == length
        batch = log_ratios[mask.repeat(lengths)].reshape(-1, length)
        batch_weights, eigenvalues[mask] = eigenvector.compute_priorities(batch)
        weights[mask.repeat(sizes)] = batch_weights.ravel()
    offsets = pa.array(np.concatenate([[0], sizes.cumsum()]), pa.int32())
    return pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(offsets, pa.array(weights, from_pandas=True)),
            eigenvalues,
        ],
        names=["weights", "lambda_max"],
        mask=pa.array(np.isnan(eigenvalues)),
    )
