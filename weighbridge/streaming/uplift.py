"""Score a stream of prospects and monitor the quality of logged predictions."""

from pyspark.sql import DataFrame

from weighbridge.functions.columns import month_start
from weighbridge.operators.uplift import evaluation, score_log
from weighbridge.operators.uplift.arm_models import UPLIFT_COLUMNS, ArmModels
from weighbridge.sources.batch_table import AppendOnlyTable, UpsertTable
from weighbridge.sources.workspace import checkpoint_dataframe
from weighbridge.streaming.job import (
    StreamJob,
    create_append_job,
    deduplicate_by_id,
    create_foreach_batch_job,
)


def scored_prospects(
    prospects: DataFrame, folder: str, model_dir: str, id_column: str
) -> StreamJob:
    """Append uplift scores, deduplicated by id, using the pair of models saved in ``model_dir``."""
    models = ArmModels.load(prospects.sparkSession, model_dir)
    # Score before deduplicating, so that three scores are shuffled instead of all the features.
    scores = models.with_uplift(prospects).select(id_column, *UPLIFT_COLUMNS)
    return create_append_job(deduplicate_by_id(scores, id_column), folder)


def monthly_auc(log: DataFrame, folder: str) -> StreamJob:
    """Upsert exact label counts and ROC AUC, accurate to within 0.002, per model and month.

    Each batch is stored as a small quantile sketch, so earlier scores are never read again.
    """
    spark = log.sparkSession
    keys = ["side", "month_start"]
    sketches = AppendOnlyTable(spark, f"{folder}/sketches", bucket_by="month_start")
    report = UpsertTable(spark, f"{folder}/table", keys)
    scores = (
        score_log.with_score(log)
        .filter(score_log.has_observed_outcome())
        .select(
            "score_id",
            "side",
            month_start("scored_at").alias("month_start"),
            "score",
            "label",
        )
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        sketch = checkpoint_dataframe(
            evaluation.approx_count_labels_by_score(batch, keys)
        )
        sketches.write(batch_id, sketch)
        affected_keys = checkpoint_dataframe(sketch.select(*keys).distinct())
        counts = evaluation.merge_score_counts(
            sketches.rows_of(affected_keys, spread_by="score"), keys
        )
        report.write(batch_id, evaluation.roc_auc_from_counts(counts, keys))

    return create_foreach_batch_job(
        deduplicate_by_id(scores, "score_id"), folder, process_batch, report.read
    )
