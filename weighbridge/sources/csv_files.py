"""Read well-formed CSV files, and parse malformed ones with a validation status per line.

Spark's own number parsing accepts spaces, a plus sign, ``NaN`` and more, and its CSV parser fails
on a very wide line. Malformed files are therefore read as text. Each line is split once, and its
fields are cast only if they all strictly match the format of their type.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

STATUS_OK = "ok"
STATUS_FIELD_COUNT = "field_count"
STATUS_BAD_VALUE = "bad_value"

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"

# Matches a field and its trailing comma. In a quoted field, commas are literal and quotes doubled.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_QUOTED_FIELD_PATTERN = r'(?s)\A"(.*)"\z'

_LINES_PER_PART = 1_000_000
_FEWEST_SHELVES = 48
_RESTORED_COLUMN = "restored"
_BUNDLE_COLUMN = "bundle"
_BYTE_ORDER_MARK = "\ufeff"

# Stops partition type inference from parsing a restored file's name as a number or a date.
_FILE_NAME_PREFIX = "file-"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    text: Sequence[str] = (),
) -> DataFrame:
    """Read well-formed CSV files that share a header.

    Without a schema, an extra pass infers the types, but the columns in ``text`` remain strings.
    """
    reader = spark.read.options(header=True, escape='"', enforceSchema=False)
    if schema is None:
        inferred = reader.csv(path, inferSchema=True).schema
        fields = [
            StructField(f.name, StringType()) if f.name in text else f for f in inferred
        ]
        schema = StructType(fields)
    return reader.csv(path, schema=schema)


def read_header_line(spark: SparkSession, folder: str) -> str | None:
    """Return the header line of the files in ``folder``, if any. Raise if their headers differ."""
    first_blocks = spark.read.text(folder).filter("_metadata.file_block_start = 0")
    numbered = first_blocks.select(
        "_metadata.file_path", "value", F.monotonically_increasing_id()
    )
    by_file = (
        numbered.toDF("file", "line", "place")
        .groupBy("file")
        .agg(F.min_by("line", "place"))
    )
    headers = [line for (line,) in by_file.drop("file").distinct().take(2)]
    if len(headers) > 1:
        raise ValueError(f"One header does not conform to another: {headers}")
    return headers[0] if headers else None


def parse_column_names(header: str) -> list[str]:
    """Parse a header line into column names, which may be quoted."""
    return next(csv.reader([header]))


def read_lines(
    spark: SparkSession, folder: str, header: str, schema: StructType
) -> DataFrame:
    """Parse each non-empty, non-header line into ``file_name``, ``status`` and ``fields``.

    ``fields`` is a struct of ``schema``, with null for an empty field. If the status isn't
    ``STATUS_OK``, ``fields`` is null and ``line_text`` holds the raw line.
    """
    if parse_column_names(header) != schema.names:
        raise ValueError(f"The header does not conform to the schema: {header}")
    lines = spark.read.text(folder)
    line = F.col("value")
    quoted_fields = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN)),
        lambda field: F.replace(
            F.regexp_replace(field, _QUOTED_FIELD_PATTERN, "$1"),
            F.lit('""'),
            F.lit('"'),
        ),
    )
    fields = F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))
    field_exprs = [f"get(fields, {index})" for index in range(len(schema))]
    status = F.when(F.size("fields") != len(schema), STATUS_FIELD_COUNT).when(
        _all_fields_match_schema(field_exprs, schema), STATUS_OK
    )
    typed_fields = [
        F.get("fields", i).try_cast(f.dataType).alias(f.name)
        for i, f in enumerate(schema)
    ]
    is_ok = F.col("status") == STATUS_OK
    return (
        lines.filter(~line.isin("", header))
        .select(_file_name_column(lines), line, fields.alias("fields"))
        .withColumn("status", status.otherwise(STATUS_BAD_VALUE))
        .select(
            "file_name",
            "status",
            F.when(is_ok, F.struct(*typed_fields)).alias("fields"),
            F.when(~is_ok, line).alias("line_text"),
        )
    )


def infer_types(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per ``file_name`` and column.

    Headers and lines with the wrong number of fields are ignored.
    """
    field = F.col("field")
    widening_order = ["empty", "integer", "double", "string"]
    type_rank = (
        F.when(field == "", 0)
        .when(field.rlike(_INTEGER_PATTERN), 1)
        .when(field.rlike(_DECIMAL_PATTERN), 2)
    )
    return (
        lines.filter(F.col("line_text") != ",".join(names))
        .select("file_name", _split_fields("line_text"))
        .filter(F.size("fields") == len(names))
        .select("file_name", F.posexplode("fields").alias("index", "field"))
        .groupBy("file_name", "index")
        .agg(
            F.max(type_rank.otherwise(3)).alias("width"),
            F.count_if(field != "").alias("n_values"),
            F.count_if(field == "").alias("n_empty"),
        )
        .select(
            "file_name",
            F.get(F.lit(list(names)), "index").alias("column_name"),
            F.get(F.lit(widening_order), "width").alias("inferred_type"),
            "n_values",
            "n_empty",
        )
    )


def restore_files(lines: DataFrame, folder: str, *, bundled: bool = False) -> None:
    """Write an archive of ``file_name``, ``line_no`` and ``line_text`` out as CSV files.

    Each file becomes a partition directory. A large file is written in parts by multiple tasks, and
    every part starts with the file's header.

    Many small files cost more to create, list and open than to read. If ``bundled``, files with the
    same header are concatenated instead, which preserves all their lines but not their names.
    """
    lines = lines.select("file_name", "line_no", "line_text")
    data_lines = lines.filter(F.col("line_no") > 1).withColumn(
        "part", F.floor(F.col("line_no") / _LINES_PER_PART)
    )
    headers = lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line_text"))).alias("line_text"),
        F.floor(F.max("line_no") / _LINES_PER_PART).alias("last"),
    )
    parts = F.explode(F.sequence(F.lit(0), "last")).alias("part")
    part_headers = headers.select(
        "file_name", F.lit(1).alias("line_no"), "line_text", parts
    )
    # Spark lists a large directory with one task per entry, so hash files into buckets ("shelf").
    n_buckets = max(_FEWEST_SHELVES, lines.sparkSession.sparkContext.defaultParallelism)
    bucketed = (
        data_lines.unionByName(part_headers)
        .withColumn("shelf", F.pmod(F.xxhash64("file_name"), F.lit(n_buckets)))
        .repartition("shelf", "part")
    )
    partition_column = _RESTORED_COLUMN
    partition_value = F.concat(F.lit(_FILE_NAME_PREFIX), "file_name")
    if bundled:
        part_window = Window.partitionBy("shelf", "part", "file_name").orderBy(
            "line_no"
        )
        header = F.first("line_text").over(part_window)
        # Readers strip a byte order mark only at the start of a file, so don't bundle such files.
        bom_file_name = F.when(header.startswith(_BYTE_ORDER_MARK), F.col("file_name"))
        partition_column = _BUNDLE_COLUMN
        partition_value = F.xxhash64(header, bom_file_name)
    (
        bucketed.withColumn(partition_column, partition_value)
        .sortWithinPartitions("shelf", partition_column, "file_name", "part", "line_no")
        .select("shelf", partition_column, "line_text")
        .write.partitionBy("shelf", partition_column)
        .text(folder)
    )


def _split_fields(line_column: str) -> Column:
    """Split a line into ``fields``. The ``explode`` stops filters from re-evaluating the split."""
    return F.explode(F.array(F.split(line_column, ","))).alias("fields")


def _all_fields_match_schema(field_exprs: Sequence[str], schema: StructType) -> Column:
    def build_type_check(expr: str, field: StructField) -> str:
        if isinstance(field.dataType, StringType):
            return "true"
        if not isinstance(field.dataType, IntegralType):
            return f"{expr} RLIKE r'{_DECIMAL_PATTERN}'"
        in_range = f"try_cast({expr} AS {field.dataType.simpleString()}) IS NOT NULL"
        return f"{expr} RLIKE r'{_INTEGER_PATTERN}' AND {in_range}"

    checks = [
        f"(nvl({e}, '') = '' OR {build_type_check(e, f)})"
        for e, f in zip(field_exprs, schema, strict=True)
    ]
    return F.expr(" AND ".join(checks))


def _file_name_column(df: DataFrame) -> Column:
    """Return the file name from the partition column if restored, otherwise from file metadata."""
    if _RESTORED_COLUMN in df.columns:
        return F.substr(_RESTORED_COLUMN, F.lit(len(_FILE_NAME_PREFIX) + 1)).alias(
            "file_name"
        )
    return F.col("_metadata.file_name")
