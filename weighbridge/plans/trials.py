"""Jobs that process an experiment's CSV files.

Files are read from ``csv_dir``. If it is not given, they are restored from the ``trial_lines``
table, which archives them as one row per line.
"""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from weighbridge.functions.columns import named
from weighbridge.operators.uplift import arm_models, experiment
from weighbridge.operators.uplift.classifier import PRESETS, validate_model_kinds
from weighbridge.operators.uplift.experiment import ARMS, OK, WEIGHT
from weighbridge.sources import csv_files
from weighbridge.sources.tables import read_table, create_small_dataframe, write_table
from weighbridge.sources.workspace import checkpoint_dataframe, new_folder

log = logging.getLogger(__name__)

TRIAL_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        *[StructField(f"feature{i}", DoubleType()) for i in range(1, 11)],
        StructField("treatment", IntegerType()),
        StructField("label", IntegerType()),
    ]
)
_BINARY_COLUMNS = ("treatment", "label")


def trial_csv_load(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load the files into the typed table ``output/trial``; malformed lines go to ``quarantine``.

    Returns one row per line, valid or malformed, with its parse status.
    """
    csv_dir = csv_dir or _restore_csv_files(spark, data_dir)
    output = output or new_folder(spark, "trial")
    header = _read_header(spark, csv_dir)
    lines_df = checkpoint_dataframe(
        csv_files.read_lines(spark, csv_dir, header, TRIAL_SCHEMA)
    )
    is_valid = F.col("status") == csv_files.STATUS_OK
    write_table(
        lines_df.filter(is_valid).select("file_name", "fields.*"), f"{output}/trial"
    )
    write_table(lines_df.filter(~is_valid).drop("fields"), f"{output}/quarantine")
    return lines_df.select("file_name", "status", "fields.*")


def trial_export_load(
    spark: SparkSession, data_dir: str, *, report: str | None = None
) -> DataFrame:
    """Build a class-weighted training table from the standard CSV files in ``data_dir``.

    Returns one row per record with its validation status, and writes the count per status to
    ``report``. All columns except id, treatment and label are used as features.
    """
    raw_df = csv_files.read_csv(spark, data_dir, text=["id"])
    feature_cols = experiment.feature_names(raw_df, exclude=["id"])
    numeric_casts = {
        name: named(name).try_cast("double")
        for name in [*feature_cols, *_BINARY_COLUMNS]
    }
    status = experiment.status(feature_cols)
    is_valid = F.col("status") == OK
    records_df = checkpoint_dataframe(
        raw_df.withColumns(numeric_casts).select(
            "id",
            *[
                F.when(F.col(c) % 1 == 0, F.col(c).try_cast("int")).alias(c)
                for c in _BINARY_COLUMNS
            ],
            status.alias("status"),
            F.when(status == OK, F.array(*map(named, feature_cols))).alias("features"),
        )
    )
    counts = _count_statuses_and_classes(records_df)
    _write_status_report(spark, counts["status"], report)
    weight = experiment.class_weight(
        counts["status"][OK], [counts["label"][x] for x in (0, 1)]
    )
    return records_df.withColumn(WEIGHT, F.when(is_valid, weight))


def trial_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each archived file to detect schema drift."""
    return csv_files.infer_types(
        read_table(spark, data_dir, "trial_lines"), TRIAL_SCHEMA.names
    )


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    models: Sequence[str] = tuple(PRESETS),
    test_share: float = 0.2,
    seed: int = 42,
    report: str | None = None,
) -> DataFrame:
    """Train each classifier on each arm of the CSV data and compare held-out ROC AUC.

    Only lines with a finite number in every field are used, although ids in ``csv_dir`` may be any
    string. The counts of used lines, and of rejected lines by reason, are written to ``report``.
    All header columns except id, treatment and label are used as features. Class weights are
    computed across both arms, and all models share the same train/test split.
    """
    validate_model_kinds(models)
    id_type = StringType() if csv_dir else DoubleType()
    csv_dir = csv_dir or _restore_csv_files(spark, data_dir, bundled=True)
    header = _read_header(spark, csv_dir)
    header_cols = csv_files.parse_column_names(header)
    schema = StructType(
        [StructField(c, id_type if c == "id" else DoubleType()) for c in header_cols]
    )
    numeric_cols = [field.name for field in schema if field.dataType == DoubleType()]
    lines_df = csv_files.read_lines(spark, csv_dir, header, schema)
    records_df = checkpoint_dataframe(
        lines_df.select(F.nullif("status", F.lit(OK)).alias("_damage"), "fields.*")
    )
    status = F.coalesce("_damage", experiment.status(numeric_cols))
    counts = _count_statuses_and_classes(
        records_df.select(status.alias("status"), *_BINARY_COLUMNS)
    )
    _write_status_report(spark, counts["status"], report)

    valid_df = experiment.filter_trainable_subjects(
        records_df.drop("_damage"), numeric_cols
    )
    feature_cols = experiment.feature_names(valid_df, exclude=["id"])
    weight = experiment.class_weight(
        counts["status"][OK], [counts["label"][x] for x in (0, 1)]
    )
    subjects_df = experiment.with_test_flag(
        valid_df.withColumn(WEIGHT, weight), header_cols, test_share, seed
    )
    fitted_models = arm_models.fit_arm_models(
        subjects_df.filter("NOT is_test"), feature_cols, models
    )
    arm_sizes = {
        f"n_{arm}": F.lit(counts["treatment"][code]).cast("long")
        for arm, code in ARMS.items()
    }
    auc_df = arm_models.held_out_auc(fitted_models, subjects_df.filter("is_test"))
    return auc_df.withColumns(arm_sizes).select(
        "model", *arm_sizes, *[f"{arm}_auc" for arm in ARMS]
    )


def _read_header(spark: SparkSession, csv_dir: str) -> str:
    return csv_files.read_header_line(spark, csv_dir) or ",".join(TRIAL_SCHEMA.names)


def _count_statuses_and_classes(df: DataFrame) -> dict[str, Counter]:
    """Count all rows by ``status``, and valid rows by treatment and by label, in one pass."""
    class_exprs = [
        F.when(F.col("status") == OK, F.col(name)).alias(name)
        for name in _BINARY_COLUMNS
    ]
    counts_by_column = {name: Counter() for name in ("status", *_BINARY_COLUMNS)}
    for row in df.groupBy("status", *class_exprs).count().collect():
        for name, counts in counts_by_column.items():
            counts[row[name]] += row["count"]
    return counts_by_column


def _write_status_report(
    spark: SparkSession, counts: Mapping[str, int], path: str | None
) -> None:
    log.info("Records by status: %s", dict(counts))
    report_df = create_small_dataframe(
        spark, counts.items(), "status string, n_records long"
    ).coalesce(1)
    write_table(report_df, path or new_folder(spark, "record-statuses"))


def _restore_csv_files(
    spark: SparkSession, data_dir: str, *, bundled: bool = False
) -> str:
    csv_dir = new_folder(spark, "trial-csv")
    csv_files.restore_files(
        read_table(spark, data_dir, "trial_lines"), csv_dir, bundled=bundled
    )
    return csv_dir
