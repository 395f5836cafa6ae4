"""Streaming queries with their result tables, and the file source that feeds them."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from weighbridge.sources.batch_table import AppendOnlyTable


@dataclass(frozen=True)
class StreamJob:
    """A query that is ready to start with any trigger, and a reader for its current result."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.writer.trigger(availableNow=True).start().awaitTermination()


def create_append_job(df: DataFrame, folder: str) -> StreamJob:
    """Create a job that appends to ``folder/table`` through Spark's exactly-once Parquet sink."""
    table_path = f"{folder}/table"
    writer = df.writeStream.format("parquet").option("path", table_path)
    return StreamJob(
        writer.option("checkpointLocation", f"{folder}/checkpoint"),
        lambda: df.sparkSession.read.schema(df.schema).parquet(table_path),
    )


def create_foreach_batch_job(
    df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    read_result: Callable[[], DataFrame],
    mode: str = "append",
) -> StreamJob:
    """Create a job that calls ``process_batch`` with each micro-batch and its id.

    ``process_batch`` must be idempotent, because the last batch may be replayed.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        # Materializing the whole batch commits the state of upstream stateful operators, even when
        # the handler has nothing left to do.
        try:
            batch.persist().count()
            process_batch(batch, batch_id)
        finally:
            batch.unpersist()

    writer = df.writeStream.outputMode(mode).foreachBatch(run_batch)
    return StreamJob(
        writer.option("checkpointLocation", f"{folder}/checkpoint"), read_result
    )


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row for each id, however late its duplicates arrive.

    Spark sends all rows with the same id to one task, so each Arrow batch is deduplicated before
    the shuffle to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[id_column]
            yield batch.take(pc.index_in(ids.unique(), ids))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([id_column])


def get_inbox_table(spark: SparkSession, folder: str) -> AppendOnlyTable:
    """Return the table of input batches that ``backfill`` has written for the job in ``folder``."""
    return AppendOnlyTable(spark, f"{folder}/inbox", snapshot_every=None)


def read_inbox(
    spark: SparkSession, inbox_path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Stream Parquet files from the batch directories that appear in ``inbox_path``.

    ``options`` are passed to Spark's file source, for example ``maxBytesPerTrigger``.
    """
    return spark.readStream.schema(schema).options(**options).parquet(f"{inbox_path}/*")


def backfill(
    deliveries: Sequence[DataFrame],
    schema: StructType | str,
    build_job: Callable[[DataFrame, str], StreamJob],
    folder: str,
) -> DataFrame:
    """Write ``deliveries`` to the inbox in order, run the job after each, and return its result.

    Each DataFrame is one micro-batch, and the query restarts from its checkpoint each time. Batch
    ids continue from previous runs. The first batch overwrites any partial write left by an
    interrupted run.
    """
    spark = deliveries[0].sparkSession
    inbox = get_inbox_table(spark, folder)
    job = build_job(read_inbox(spark, inbox.path, schema), folder)
    for batch_id, batch in enumerate(deliveries, inbox.next_number()):
        inbox.write(batch_id, batch)
        job.catch_up()
    return job.result()
