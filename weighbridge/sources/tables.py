"""Read and write Parquet tables, the input format of every job and the output format of most."""

import logging
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weighbridge.functions.columns import named
from weighbridge.sources.workspace import replacing

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``frame`` to ``path``, which must not exist yet, and return the written table."""
    frame.write.partitionBy(*partition_by).parquet(path)
    return _read_back(frame, path)


def replace_table(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` to ``path``, overwriting a previous call's output but no other data."""
    with replacing(frame.sparkSession, path):
        frame.write.mode("overwrite").parquet(path)
    return _read_back(frame, path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame of parameters or report rows. Arrow avoids starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _read_back(frame: DataFrame, path: str) -> DataFrame:
    log.info("Wrote %s", path)
    written = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return written.select(*map(named, frame.columns))
