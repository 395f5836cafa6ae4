"""Split a stored table into batches by arrival order, to backfill an incremental job."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.columns import named
from weighbridge.sources.workspace import checkpoint_dataframe


def split_into_batches(
    df: DataFrame, arrival_column: str, n_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``n_batches`` equal-width ranges of ``arrival_column``.

    The column must be a non-null number, date or timestamp. An empty table yields one empty batch.
    """
    if n_batches < 1:
        raise ValueError("There must be at least one delivery.")
    arrival = F.col(arrival_column)
    if dict(df.dtypes)[arrival_column].startswith(("timestamp", "date")):
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        arrival = F.timestamp_diff("MICROSECOND", epoch, arrival.cast("timestamp_ntz"))
    first, last = df.agg(F.min(arrival), F.max(arrival)).first()
    if first is None:
        return [df]
    boundaries = [
        first + (last + 1 - first) * index // n_batches
        for index in range(n_batches + 1)
    ]
    return [
        df.filter((arrival >= start) & (arrival < end))
        for start, end in pairwise(boundaries)
    ]


def find_new_rows(
    df: DataFrame, ingested: DataFrame | None, id_column: str
) -> DataFrame:
    """Return the rows of ``df`` that are not yet in ``ingested``, regardless of their order.

    Ingestion is append-only, so raise ``ValueError`` if an ingested row was modified or deleted.
    """
    if ingested is None:
        return df
    row_hash = F.xxhash64(F.to_json(F.struct(*map(named, df.columns)))).alias("_digest")
    previous, current = (table.select(id_column, row_hash) for table in (ingested, df))
    if unmatched := previous.join(current, previous.columns, "anti").take(1):
        raise ValueError(
            f"The row with {id_column} {unmatched[0][0]} has changed or gone since it was delivered."
            " Start again in a new folder."
        )
    return checkpoint_dataframe(
        df.join(ingested, id_column, "anti").select(*map(named, df.columns))
    )
