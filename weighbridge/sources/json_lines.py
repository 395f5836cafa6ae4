"""Read and write directories of JSON Lines documents."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from weighbridge.sources.workspace import replacing

log = logging.getLogger(__name__)


def write_documents(documents: DataFrame, path: str) -> None:
    """Write the ``document`` column to ``path``, overwriting previous output but no other data."""
    with replacing(documents.sparkSession, path):
        documents.select("document").write.mode("overwrite").text(path)
    log.info("Wrote %s", path)


def build_document_schema(
    header_schema: StructType, lists: Sequence[str], field_names: Sequence[str]
) -> StructType:
    """Build a schema of the header fields plus an array of all-string structs per list name."""
    list_type = ArrayType(
        StructType([StructField(name, StringType()) for name in field_names])
    )
    header_fields = [field for field in header_schema if field.name not in lists]
    return StructType(header_fields + [StructField(name, list_type) for name in lists])


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON documents, failing fast on any that doesn't match the schema."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")
