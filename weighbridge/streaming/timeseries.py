"""Run Granger causality tests on a stream of readings and their corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.columns import month_start
from weighbridge.operators.timeseries import merge, monthly
from weighbridge.operators.timeseries.monthly import MONTH
from weighbridge.operators.timeseries.panel import VARIABLES, Panel
from weighbridge.sources.batch_table import UpsertTable
from weighbridge.sources.workspace import checkpoint_dataframe
from weighbridge.streaming.job import StreamJob, create_foreach_batch_job

SERIES_KEY = "series_id"


def current_granger(readings: DataFrame, folder: str, alpha: float = 0.05) -> StreamJob:
    """Incrementally update the lag-one Granger test for each series.

    A late point or a correction changes which points are adjacent, so the summaries of the months
    affected by a batch are recomputed from their stored points. All other summaries are reused.
    """
    spark = readings.sparkSession
    points = merge.open_panel_table(spark, f"{folder}/points")
    summaries = UpsertTable(
        spark, f"{folder}/months", keys=(SERIES_KEY, MONTH), bucket_by=SERIES_KEY
    )
    table = UpsertTable(spark, f"{folder}/table", keys=(SERIES_KEY,))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        merge.merge_delivery(points, batch_id, batch)
        affected_keys = checkpoint_dataframe(
            batch.select(SERIES_KEY, month_start("ts").alias(MONTH)).distinct()
        )
        latest_points = points.rows_of(affected_keys, spread_by=points.version).select(
            *points.keys, *VARIABLES
        )
        panel = Panel.of(checkpoint_dataframe(latest_points), [SERIES_KEY])
        summaries.write(batch_id, monthly.summarise_months(panel))

        series_summaries = summaries.rows_of(
            affected_keys.select(SERIES_KEY), spread_by=MONTH
        )
        test_results = monthly.run_granger_from_summaries(
            series_summaries, [SERIES_KEY]
        ).drop("p_var")
        table.write(batch_id, test_results.withColumn("causal", F.col("p_ssr") < alpha))

    return create_foreach_batch_job(readings, folder, process_batch, table.read)
