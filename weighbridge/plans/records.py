"""Jobs that reshape the parallel arrays in ``doc_arrays`` and nest them under ``doc_headers``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.operators import documents, records
from weighbridge.operators.lookup import lookup
from weighbridge.sources import json_lines
from weighbridge.sources.tables import read_table
from weighbridge.sources.workspace import checkpoint_dataframe, new_folder

HEADER_KEY = "header_id"
RECORD_FIELDS = ("code", "descr", "qty")
LIST_NAMES = ("remarks", "goods", "fees")
ID_COLUMNS = ("row_id", HEADER_KEY, "list_name")


def records_zip(
    spark: SparkSession, data_dir: str, *, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Zip and explode each row's parallel arrays into one record per position."""
    zipped = records.zip_records(
        read_table(spark, data_dir, "doc_arrays"), fields, keep=ID_COLUMNS
    )
    return zipped.select("row_id", "pos", HEADER_KEY, "list_name", *fields)


def records_as_maps(
    spark: SparkSession, data_dir: str, *, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Return each record as a map from column name to value, for schemaless consumers."""
    return records.records_as_maps(
        read_table(spark, data_dir, "doc_arrays"), fields, ["row_id"]
    )


def records_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per list, the padding and silent data loss caused by ragged or null arrays."""
    return records.audit_shapes(
        read_table(spark, data_dir, "doc_arrays"), RECORD_FIELDS, ["list_name"]
    )


def records_code_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum goods quantities by branch and article code, and count null or unparseable quantities."""
    goods = read_table(spark, data_dir, "doc_arrays").filter(
        F.col("list_name") == "goods"
    )
    branches = read_table(spark, data_dir, "doc_headers").select(
        HEADER_KEY, "branch_no"
    )
    goods_with_branch = lookup(goods, branches, [HEADER_KEY], spread_by="row_id")
    header_totals = (
        records.zip_records(
            goods_with_branch, RECORD_FIELDS, keep=["branch_no", HEADER_KEY]
        )
        .withColumn("qty", records.parse_quantity(F.col("qty")))
        .groupBy("branch_no", "code", HEADER_KEY)
        .agg(
            F.count("*").alias("n"),
            F.count("qty").alias("n_good"),
            F.sum("qty").alias("qty"),
        )
    )
    return header_totals.groupBy("branch_no", "code").agg(
        F.sum("n").alias("n_records"),
        F.count("*").alias("n_headers"),
        F.sum(F.col("n") - F.col("n_good")).alias("n_bad_qty"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("decimal(28,3)").alias("total_qty"),
    )


def records_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    lists: Sequence[str] = LIST_NAMES,
    fields: Sequence[str] = RECORD_FIELDS,
    output: str | None = None,
) -> DataFrame:
    """Nest the named record lists under each header and write them to ``output`` as JSON Lines."""
    fragments = documents.build_array_fragments(
        read_table(spark, data_dir, "doc_arrays"), HEADER_KEY, fields
    )
    headers = read_table(spark, data_dir, "doc_headers")
    nested = checkpoint_dataframe(
        documents.nest_documents(headers, fragments, HEADER_KEY, lists)
    )
    json_lines.write_documents(nested, output or new_folder(spark, "documents"))
    return nested


def records_table_documents(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Nest orders and events under each customer and write them to ``output`` as JSON Lines."""
    key = "c_custkey"
    event_columns = ("event_id", "event_type", "props")
    customers = read_table(spark, data_dir, "customer").select(
        key, "c_name", "c_mktsegment"
    )
    child_tables = {
        "orders": read_table(spark, data_dir, "orders").select(
            F.col("o_custkey").alias(key),
            F.col("o_orderkey").alias("sequence"),
            "o_orderkey",
            F.col("o_orderdate").cast("date"),
            "o_orderstatus",
            "o_orderpriority",
        ),
        "events": read_table(spark, data_dir, "events").select(
            F.col("user_id").alias(key),
            F.struct("ts", *event_columns).alias("sequence"),
            *event_columns,
        ),
    }
    nested = checkpoint_dataframe(
        documents.nest_tables(customers, child_tables, key, "sequence", counts=True)
    )
    json_lines.write_documents(
        nested, output or new_folder(spark, "customer-histories")
    )
    return nested


def records_document_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    page_size: int = 100,
    output: str | None = None,
) -> DataFrame:
    """Write paginated documents, for headers with too many records to fit on one JSON line."""
    doc_arrays = read_table(spark, data_dir, "doc_arrays")
    headers = read_table(spark, data_dir, "doc_headers")
    pages = checkpoint_dataframe(
        documents.nest_pages(
            headers, doc_arrays, HEADER_KEY, LIST_NAMES, RECORD_FIELDS, page_size
        )
    )
    json_lines.write_documents(pages, output or new_folder(spark, "document-pages"))
    return pages


def records_documents_readback(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the documents and read them back as parallel arrays to show a lossless round trip."""
    output = output or new_folder(spark, "documents")
    records_documents(spark, data_dir, output=output)
    header_schema = read_table(spark, data_dir, "doc_headers").schema
    document_schema = json_lines.build_document_schema(
        header_schema, LIST_NAMES, RECORD_FIELDS
    )
    parsed = json_lines.read_documents(spark, output, document_schema)
    return documents.unnest_documents(parsed, HEADER_KEY, LIST_NAMES, RECORD_FIELDS)
