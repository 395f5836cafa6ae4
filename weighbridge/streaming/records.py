"""Build records and documents from a stream of parallel arrays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.operators import documents, records
from weighbridge.sources.batch_table import AppendOnlyTable, UpsertTable
from weighbridge.sources.workspace import checkpoint_dataframe
from weighbridge.streaming.job import (
    StreamJob,
    create_append_job,
    create_foreach_batch_job,
)


def zipped_records(
    rows: DataFrame, folder: str, arrays: Sequence[str], keep: Sequence[str]
) -> StreamJob:
    """Append one record per array position. Column types are validated before the query starts."""
    return create_append_job(records.zip_records(rows, arrays, keep), folder)


def current_documents(
    rows: DataFrame,
    folder: str,
    headers: DataFrame,
    key: str,
    lists: Sequence[str],
    arrays: Sequence[str],
) -> StreamJob:
    """Upsert the document of each header that has received a row. Rows may arrive out of order.

    Rows are serialized to JSON once and stored. Each batch rebuilds only the affected documents.
    """
    spark = rows.sparkSession
    fragments_table = AppendOnlyTable(spark, f"{folder}/fragments", bucket_by=key)
    table = UpsertTable(spark, f"{folder}/table", keys=(key,))
    fragments = documents.build_array_fragments(rows, key, arrays)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        fragments_table.write(batch_id, batch)
        affected_keys = checkpoint_dataframe(batch.select(key).distinct())
        stored_fragments = fragments_table.rows_of(affected_keys, spread_by="sequence")
        affected_headers = headers.join(affected_keys, key, "semi").select(
            *headers.columns
        )
        table.write(
            batch_id,
            documents.nest_documents(affected_headers, stored_fragments, key, lists),
        )

    return create_foreach_batch_job(
        fragments.filter(F.col("list_name").isin(*lists)),
        folder,
        process_batch,
        table.read,
    )
