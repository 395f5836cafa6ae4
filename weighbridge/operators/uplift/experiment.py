"""Prepare experiment data for modelling: features, arms, class weights and the train/test split."""

import math
from collections.abc import Collection, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.columns import all_finite, all_non_missing, named

# Maps each arm name to its code in the treatment column.
ARMS = {"treated": 1, "untreated": 0}

WEIGHT = "class_weight"
ROW_KEY = "_row_key"

# Validation statuses returned by ``status``.
OK = "ok"
BAD_CODE = "bad_code"
BAD_FEATURE = "bad_feature"

_HASH_VALUES = 2**53

# Training runs hundreds of short jobs, so each task needs enough rows to offset its startup cost.
# Beyond ``_SMALL_TASK_COUNT``, tasks are added only to limit memory use per task.
_FEWEST_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 2_000_000
_SMALL_TASK_COUNT = 32


def is_binary(name: str) -> Column:
    """Return whether the column's value is 0 or 1."""
    return named(name).isin(0, 1)


def arm_name(treatment_col: str = "treatment") -> Column:
    """Map the treatment code to its arm name, or null for an unknown code."""
    return F.coalesce(
        *[F.when(named(treatment_col) == code, name) for name, code in ARMS.items()]
    )


def feature_names(subjects: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return all column names in schema order, except treatment, label and those in ``exclude``."""
    return [
        name
        for name in subjects.columns
        if name not in {"treatment", "label", *exclude}
    ]


def filter_trainable_subjects(
    subjects: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Keep subjects with a binary treatment, a binary label and finite values for all features."""
    return subjects.filter(
        is_binary("treatment") & is_binary("label") & all_finite(features)
    )


def status(features: Sequence[str]) -> Column:
    """Return ``OK`` if trainable, else ``BAD_CODE`` or, if the codes are valid, ``BAD_FEATURE``."""
    feature_status = F.when(all_finite(features), OK).otherwise(BAD_FEATURE)
    return F.when(
        is_binary("treatment") & is_binary("label"), feature_status
    ).otherwise(BAD_CODE)


def with_feature_vector(subjects: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the ``features`` vector column, dropping subjects with missing features."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(subjects.filter(all_non_missing(features)))


def missing_features(subjects: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the subjects that ``with_feature_vector`` drops, with their missing feature names."""
    missing_names = F.array_compact(
        F.array(*[F.when(~all_non_missing([name]), name) for name in features])
    )
    return subjects.filter(~all_non_missing(features)).withColumn(
        "missing_features", missing_names
    )


def with_class_weights(
    df: DataFrame, label_col: str = "label", weight_col: str = WEIGHT
) -> DataFrame:
    """Add a class weight for labels 0 and 1: the total row count divided by the class count."""
    total_count, *class_counts = df.agg(
        F.count("*"), *[F.count_if(named(label_col) == value) for value in (0, 1)]
    ).first()
    return df.withColumn(weight_col, class_weight(total_count, class_counts, label_col))


def class_weight(
    total_count: int, class_counts: Sequence[int], label_col: str = "label"
) -> Column:
    """Build the weight expression used by ``with_class_weights`` from precomputed counts."""
    weights = [total_count / max(count, 1) for count in class_counts]
    return F.coalesce(
        *[F.when(named(label_col) == value, w) for value, w in enumerate(weights)]
    )


def repartition_for_training(
    df: DataFrame, n_rows: int, n_concurrent_fits: int = 1
) -> DataFrame:
    """Repartition about ``n_rows`` rows for training and give each row its own ``ROW_KEY``.

    Partitioning, sort order and keys depend only on the data, not on the cluster, so anything
    seeded by them is reproducible. Duplicate rows are numbered and distributed round-robin.
    Concurrent fits share the cores, so the more there are, the fewer partitions each gets.
    """
    target_partitions = min(
        _SMALL_TASK_COUNT, n_rows / (_FEWEST_ROWS_PER_TASK * n_concurrent_fits)
    )
    n_partitions = math.ceil(max(1, target_partitions, n_rows / _MAX_ROWS_PER_TASK))
    columns = list(map(named, df.columns))
    row_hash = F.xxhash64(*columns)
    offset = F.col("_turn")
    return (
        df.groupBy(*columns)
        .agg((F.count("*") - 1).alias("_last"))
        .withColumn(
            "_turn",
            F.explode(F.sequence(F.lit(0), F.least("_last", F.lit(n_partitions - 1)))),
        )
        .repartitionById(
            n_partitions,
            ((F.pmod(row_hash, F.lit(n_partitions)) + offset) % n_partitions).cast(
                "int"
            ),
        )
        .withColumn(
            "_copy", F.explode(F.sequence(offset, "_last", F.lit(n_partitions)))
        )
        .select(*columns, F.xxhash64(row_hash, "_copy").alias(ROW_KEY))
        .sortWithinPartitions(ROW_KEY)
    )


def uniform(key_columns: Sequence[str], seed: int) -> Column:
    """Hash the seed and key columns to a pseudo-random number in [0, 1).

    Unlike a random draw, the value is stable across repartitioning and task retries.
    """
    hashed = F.xxhash64(F.lit(seed), *map(named, key_columns))
    return F.pmod(hashed, F.lit(_HASH_VALUES)) / _HASH_VALUES


def with_test_flag(
    df: DataFrame,
    key_columns: Sequence[str],
    test_fraction: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Flag a reproducible random sample as ``is_test``. Rows with equal keys get the same flag."""
    if not 0 <= test_fraction <= 1:
        raise ValueError("The test share must be from 0 to 1.")
    return df.withColumn("is_test", uniform(key_columns, seed) < test_fraction)


def summarise_arms(subjects_with_arm: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the size and response rate of each ``arm`` within each group."""
    counts = subjects_with_arm.groupBy(*by, "arm").agg(
        F.count("*").alias("n_subjects"),
        F.count_if(is_binary("label")).alias("n_labelled"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
    )
    return counts.withColumn("response_rate", F.try_divide("n_positive", "n_labelled"))
