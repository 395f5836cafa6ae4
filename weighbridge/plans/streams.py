"""Backfills for the streaming jobs, each replaying a stored table as ``deliveries`` micro-batches.

A job's inbox, checkpoint and tables are stored under ``folder``. Rerunning with the same folder
resumes from the checkpoint and ingests rows added to the source table since the last run. Each
backfill returns the job's output table after the final batch.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from weighbridge.operators.ahp.hierarchy import Hierarchy
from weighbridge.operators.records import require_string_arrays
from weighbridge.operators.uplift.arm_models import ArmModels
from weighbridge.plans.records import RECORD_FIELDS, HEADER_KEY, ID_COLUMNS, LIST_NAMES
from weighbridge.plans.uplift import train_arm_models
from weighbridge.sources.deliveries import split_into_batches, find_new_rows
from weighbridge.sources.schemas import STREAM_SCHEMAS
from weighbridge.sources.tables import read_table
from weighbridge.sources.workspace import new_folder
from weighbridge.streaming import ahp, discount, records, timeseries, uplift
from weighbridge.streaming.job import StreamJob, backfill, get_inbox_table

DEFAULT_NUM_BATCHES = 3

# Maps each table name to its (ID column, arrival order column).
_ID_AND_ARRIVAL_COLUMNS = {
    "offers": ("offer_id", "offer_id"),
    "doc_arrays": ("row_id", "row_id"),
    "prospects": ("prospect_id", "seen_at"),
    "score_log": ("score_id", "score_id"),
    "judgments": ("judgment_id", "submitted_at"),
    "readings": ("reading_id", "received_at"),
}


def stream_discount_pricing(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Quote base and boosted prices for offers as they arrive."""
    job = partial(discount.quotes, portfolios=read_table(spark, data_dir, "portfolios"))
    return _replay_table(spark, data_dir, "offers", job, folder, deliveries)


def stream_discount_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Monitor each portfolio's monthly discount spend against its cap as offers arrive."""
    job = partial(
        discount.monthly_spend, portfolios=read_table(spark, data_dir, "portfolios")
    )
    return _replay_table(spark, data_dir, "offers", job, folder, deliveries)


def stream_discount_first_come(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Boost offers in arrival order until their portfolio exceeds its value and count targets."""
    job = partial(
        discount.first_come, portfolios=read_table(spark, data_dir, "portfolios")
    )
    return _replay_table(spark, data_dir, "offers", job, folder, deliveries)


def stream_records_zip(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Zip and explode parallel arrays into records as they arrive."""
    require_string_arrays(read_table(spark, data_dir, "doc_arrays"), RECORD_FIELDS)
    job = partial(records.zipped_records, arrays=RECORD_FIELDS, keep=ID_COLUMNS)
    zipped = _replay_table(spark, data_dir, "doc_arrays", job, folder, deliveries)
    return zipped.select("row_id", "pos", HEADER_KEY, "list_name", *RECORD_FIELDS)


def stream_documents_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Upsert JSON documents into a table as new rows for their record lists arrive."""
    headers = read_table(spark, data_dir, "doc_headers")
    job = partial(
        records.current_documents,
        headers=headers,
        key=HEADER_KEY,
        lists=LIST_NAMES,
        arrays=RECORD_FIELDS,
    )
    return _replay_table(spark, data_dir, "doc_arrays", job, folder, deliveries)


def stream_uplift_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
    model_dir: str | None = None,
) -> DataFrame:
    """Score incoming prospects with saved treatment and control models.

    If ``model_dir`` is omitted, logistic regression models are trained on the subjects and saved
    under ``folder``, unless that folder already holds saved models.
    """
    folder = folder or new_folder(spark, "stream")
    if model_dir is None:
        model_dir = f"{folder}/models"
        if not ArmModels.are_saved(spark, model_dir):
            train_arm_models(spark, data_dir, "LogisticRegression").save(
                spark, model_dir
            )
    job = partial(uplift.scored_prospects, model_dir=model_dir, id_column="prospect_id")
    return _replay_table(spark, data_dir, "prospects", job, folder, deliveries)


def stream_auc_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Monitor each arm model's monthly ROC AUC as its predictions are logged."""
    return _replay_table(
        spark, data_dir, "score_log", uplift.monthly_auc, folder, deliveries
    )


def stream_ahp_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Update each buyer profile's leaf weights as new and revised judgments arrive."""
    hierarchy = Hierarchy.from_table(read_table(spark, data_dir, "criteria"))
    job = partial(ahp.current_leaf_weights, hierarchy=hierarchy)
    return _replay_table(spark, data_dir, "judgments", job, folder, deliveries)


def stream_granger_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Update the Granger causality test for each series as readings and corrections arrive."""
    return _replay_table(
        spark, data_dir, "readings", timeseries.current_granger, folder, deliveries
    )


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[[DataFrame, str], StreamJob],
    folder: str | None,
    deliveries: int,
) -> DataFrame:
    folder = folder or new_folder(spark, "stream")
    id_column, arrival_column = _ID_AND_ARRIVAL_COLUMNS[table]
    new_rows = find_new_rows(
        read_table(spark, data_dir, table),
        get_inbox_table(spark, folder).read(),
        id_column,
    )
    return backfill(
        split_into_batches(new_rows, arrival_column, deliveries),
        STREAM_SCHEMAS[table],
        job,
        folder,
    )
