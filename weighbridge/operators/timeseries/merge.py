"""Upsert batches of readings into a stored panel, handling duplicates and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.columns import month_start, null_if_nan
from weighbridge.operators.latest import get_latest_records
from weighbridge.operators.timeseries.monthly import MONTH
from weighbridge.operators.timeseries.panel import VARIABLES
from weighbridge.sources import workspace
from weighbridge.sources.batch_table import BATCH_COLUMN, UpsertTable

_PUBLISHED_MARKER_PREFIX = "_PUBLISHED-"


def open_panel_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table that keeps the highest ``reading_id`` per series and time across all batches.

    Points are bucketed by ``MONTH``, as a batch usually touches all series but only a few months.
    """
    return UpsertTable(spark, path, ("series_id", "ts"), "reading_id", bucket_by=MONTH)


def filter_unmerged_readings(panel: UpsertTable, readings: DataFrame) -> DataFrame:
    """Return the readings that would insert a new point or update one to a newer version."""
    stored_df = panel.read()
    if stored_df is None:
        return readings
    versions_df = stored_df.select(*panel.keys, F.col(panel.version).alias("_stored"))
    is_newer = F.col("_stored").isNull() | (F.col(panel.version) > F.col("_stored"))
    joined_df = readings.join(versions_df, list(panel.keys), "left")
    return workspace.checkpoint_dataframe(joined_df.filter(is_newer).drop("_stored"))


def merge_delivery(panel: UpsertTable, batch_id: int, readings: DataFrame) -> None:
    """Upsert one batch of readings. Replaying it with the same or a later batch ID is a no-op."""
    value_cols = [null_if_nan(name).alias(name) for name in VARIABLES]
    points_df = readings.select(*panel.keys, panel.version, "market_id", *value_cols)
    latest_df = get_latest_records(points_df, panel.keys, panel.version)
    panel.write(batch_id, latest_df.withColumn(MONTH, month_start("ts")))


def publish_panel(panel: UpsertTable, path: str) -> None:
    """Write the current points to ``path`` as plain Parquet, overwriting only changed months."""
    markers = workspace.glob_paths(
        panel.spark, f"{panel.path}/{_PUBLISHED_MARKER_PREFIX}*"
    )
    first_unpublished = max(
        (int(marker.rpartition("-")[2]) for marker in markers), default=0
    )
    months_df = (
        panel.history()
        .filter(F.col(BATCH_COLUMN) >= first_unpublished)
        .select(MONTH)
        .distinct()
    )
    changed_df = panel.rows_of(
        workspace.checkpoint_dataframe(months_df), spread_by=panel.version
    )
    writer = changed_df.hint("rebalance", MONTH).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").partitionBy(MONTH).parquet(path)
    workspace.touch(
        panel.spark, f"{panel.path}/{_PUBLISHED_MARKER_PREFIX}{panel.next_number()}"
    )
