"""Fit separate treated and untreated models for each of many groups, such as campaigns.

Spark ML runs a sequence of jobs per model, which doesn't scale to thousands of groups. Here, a
group that fits in one block is trained within a single task. All larger groups are trained
together, with one distributed aggregation over their blocks per Newton iteration.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from weighbridge.functions import elastic_net
from weighbridge.functions.arrow import DOUBLE_LIST_TYPE, map_rows
from weighbridge.functions.columns import named
from weighbridge.functions.elastic_net import Penalty, SolverState
from weighbridge.operators.lookup import lookup
from weighbridge.operators.uplift.classifier import linear_margin, logistic
from weighbridge.operators.uplift.experiment import ARMS
from weighbridge.session import BLOCK_ROWS
from weighbridge.sources.workspace import checkpoint_dataframe

_MAX_STEPS = 100
_PROBABILITY_COLUMNS = [f"{arm}_prob" for arm in ARMS]
_SEARCH_STATE_SCHEMA = (
    "trial array<double>, best array<double>, best_objective double,"
    " deviations array<double>, is_done boolean"
)


def score_uplift_per_group(
    subjects: DataFrame,
    id_column: str,
    group_column: str,
    features: Sequence[str],
    penalty: Penalty = Penalty(strength=0.1, l1_share=0.5),
) -> DataFrame:
    """Score trainable subjects with their group's two class-weighted logistic models.

    The probabilities and ``uplift`` are null unless both arms of the group contain both labels and
    both fits converge to a finite minimum.
    """
    double_features = [named(name).cast("double").alias(name) for name in features]
    subjects = subjects.filter(F.col(group_column).isNotNull()).select(
        id_column, group_column, "treatment", "label", *double_features
    )
    block_rows = BLOCK_ROWS.read(subjects.sparkSession)
    large_groups = checkpoint_dataframe(
        subjects.groupBy(group_column)
        .agg(F.count("*").alias("_size"), F.sum("label").alias("_positives"))
        .filter(F.col("_size") > block_rows)
        .withColumn("_blocks", F.ceil(F.col("_size") / block_rows))
    )
    joined = lookup(
        subjects, large_groups, [group_column], spread_by=id_column, how="left"
    )
    is_small_group = F.col("_size").isNull()
    small_group_subjects = joined.filter(is_small_group).select(
        *map(named, subjects.columns)
    )
    scored = _score_in_tasks(
        small_group_subjects, id_column, group_column, features, penalty
    )
    if not large_groups.isEmpty():
        scored = scored.unionByName(
            _score_in_blocks(
                joined.filter(~is_small_group),
                id_column,
                group_column,
                features,
                penalty,
            )
        )
    return scored.withColumn("uplift", F.col("treated_prob") - F.col("untreated_prob"))


def _score_in_tasks(
    subjects: DataFrame,
    id_column: str,
    group_column: str,
    features: Sequence[str],
    penalty: Penalty,
) -> DataFrame:
    def score_group(table: pa.Table) -> pa.Table:
        feature_matrix = np.column_stack([table[name].to_numpy() for name in features])
        labels = table["label"].to_numpy().astype(int)
        block = np.column_stack(
            [len(labels) / np.bincount(labels)[labels], labels, feature_matrix]
        )
        arm_blocks = [
            block[table["treatment"].to_numpy() == code] for code in ARMS.values()
        ]
        arm_coefficients = [_fit_block(arm_block, penalty) for arm_block in arm_blocks]

        result = table.select([id_column, group_column])
        for name, coefficients in zip(
            _PROBABILITY_COLUMNS, arm_coefficients, strict=True
        ):
            probabilities = pa.nulls(len(labels), pa.float64())
            if np.isfinite(arm_coefficients).all():
                probabilities = pa.array(
                    elastic_net.probability(
                        coefficients[0] + feature_matrix @ coefficients[1:]
                    )
                )
            result = result.append_column(name, probabilities)
        return result

    key_fields = subjects.select(id_column, group_column).schema.fields
    schema = StructType(
        key_fields + [StructField(name, DoubleType()) for name in _PROBABILITY_COLUMNS]
    )
    return subjects.groupBy(group_column).applyInArrow(score_group, schema)


def _fit_block(block: np.ndarray, penalty: Penalty) -> np.ndarray:
    """Return the coefficients, or NaNs if either class is absent or the solver doesn't converge."""
    state = None
    coefficients = np.zeros(block.shape[1] - 1)
    for _ in range(_MAX_STEPS if 0 < block[:, 1].sum() < len(block) else 0):
        state = elastic_net.advance_solver(
            state, elastic_net.compute_derivatives(block, coefficients), penalty
        )
        coefficients = state.trial
        if state.is_done:
            return coefficients
    return np.full_like(coefficients, np.nan)


def _score_in_blocks(
    subjects: DataFrame,
    id_column: str,
    group_column: str,
    features: Sequence[str],
    penalty: Penalty,
) -> DataFrame:
    model_keys = [group_column, "treatment"]
    group_size = F.col("_size")
    n_positive = F.col("_positives")
    label = F.col("label")
    weight = group_size / F.when(label == 1, n_positive).otherwise(
        group_size - n_positive
    )
    blocks = checkpoint_dataframe(
        subjects.groupBy(
            *model_keys, F.pmod(F.xxhash64(id_column), "_blocks").alias("block")
        ).agg(
            F.flatten(
                F.collect_list(F.array(weight, label, *map(named, features)))
            ).alias("rows"),
            F.min(label).alias("lowest"),
            F.max(label).alias("highest"),
        )
    )
    trainable_models = (
        blocks.groupBy(*model_keys)
        .agg((F.min("lowest") < F.max("highest")).alias("has_both"))
        .filter("has_both")
        .select(*model_keys)
    )
    fitted_models = _fit_distributed(blocks, trainable_models, len(features), penalty)
    group_coefficients = fitted_models.groupBy(group_column).agg(
        *[
            F.max(F.when(F.col("treatment") == code, F.col("search.trial"))).alias(
                f"_{arm}"
            )
            for arm, code in ARMS.items()
        ]
    )
    probabilities = [
        logistic(linear_margin(F.col(f"_{arm}"), features)).alias(f"{arm}_prob")
        for arm in ARMS
    ]
    joined = lookup(
        subjects,
        checkpoint_dataframe(group_coefficients.dropna()),
        [group_column],
        id_column,
        how="left",
    )
    return joined.select(id_column, group_column, *probabilities)


def _fit_distributed(
    blocks: DataFrame, models: DataFrame, n_features: int, penalty: Penalty
) -> DataFrame:
    """Return the ``models`` that converge to finite coefficients, with solver state in ``search``."""

    @F.arrow_udf("array<double>")
    def block_derivatives(flat_blocks: pa.Array, trials: pa.Array) -> pa.Array:
        def compute_for_block(
            flat_block: np.ndarray, trial: np.ndarray | None
        ) -> np.ndarray:
            coefficients = np.zeros(n_features + 1) if trial is None else trial
            return elastic_net.compute_derivatives(
                flat_block.reshape(-1, n_features + 2), coefficients
            )

        return pa.array(
            map_rows(compute_for_block, flat_blocks, trials), DOUBLE_LIST_TYPE
        )

    @F.arrow_udf(_SEARCH_STATE_SCHEMA)
    def advance_solvers(states: pa.Array, derivative_sums: pa.Array) -> pa.Array:
        def advance_model(derivatives: np.ndarray, *state_fields) -> dict:
            state = None if state_fields[0] is None else SolverState(*state_fields)
            return elastic_net.advance_solver(state, derivatives, penalty)._asdict()

        return pa.array(
            map_rows(advance_model, derivative_sums, *states.flatten()), states.type
        )

    model_keys = models.columns
    is_done = F.col("search.is_done")
    pending = checkpoint_dataframe(
        models.withColumn("search", F.lit(None).cast(f"struct<{_SEARCH_STATE_SCHEMA}>"))
    )
    finished = pending.limit(0)
    for _ in range(_MAX_STEPS):
        if pending.isEmpty():
            break
        derivatives_df = (
            lookup(blocks, pending, model_keys, spread_by="block")
            .withColumn(
                "part", array_to_vector(block_derivatives("rows", "search.trial"))
            )
            .groupBy(*model_keys)
            .agg(
                F.first("search").alias("search"),
                Summarizer.sum(F.col("part")).alias("sum"),
            )
        )
        next_state = advance_solvers("search", vector_to_array(F.col("sum"))).alias(
            "search"
        )
        state_df = checkpoint_dataframe(derivatives_df.select(*model_keys, next_state))
        finished = finished.unionByName(state_df.filter(is_done))
        pending = state_df.filter(~is_done)
    return finished.filter(~F.isnan(F.col("search.trial")[0]))
