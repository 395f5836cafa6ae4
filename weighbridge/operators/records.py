"""Zip parallel arrays into records, where the elements at index ``i`` form one record.

Shorter arrays are null-padded to the longest length. A row with a null array produces no records.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from weighbridge.functions.columns import all_of, named, sum_where

_QUANTITY_PATTERN = r"\A-?[0-9]{1,9}(\.[0-9]{1,3})?\z"


def require_string_arrays(df: DataFrame, arrays: Sequence[str]) -> None:
    """Raise ``ValueError``, from the schema alone, unless each column is an array of strings."""
    if not arrays:
        raise ValueError("Choose at least one array column.")
    for name in arrays:
        data_type = df.schema[name].dataType if name in df.columns else None
        if not (
            isinstance(data_type, ArrayType)
            and isinstance(data_type.elementType, StringType)
        ):
            actual_type = data_type.simpleString() if data_type else "missing"
            raise ValueError(
                f"Column {name!r} must be an array of strings, but it is {actual_type}."
            )


def zip_arrays(df: DataFrame, arrays: Sequence[str]) -> Column:
    """Zip the string ``arrays`` into an array of structs, with one field per input column."""
    require_string_arrays(df, arrays)
    return F.arrays_zip(*[named(name).alias(name) for name in arrays])


def zip_records(
    df: DataFrame,
    arrays: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    position_col: str = "pos",
) -> DataFrame:
    """Explode parallel arrays into one row per record.

    Each row has the ``keep`` columns, the record's zero-based position and one column per array.
    ``arrays`` defaults to all columns except ``keep``. Requires no shuffle and supports streaming
    DataFrames.
    """
    if arrays is None:
        arrays = [name for name in df.columns if name not in keep]
    if position_col in (*arrays, *keep):
        raise ValueError(
            f"Column {position_col!r} exists already; choose another name for positions."
        )
    records = F.posexplode(zip_arrays(df, arrays)).alias(position_col, "_record")
    fields = [F.col("_record")[name].alias(name) for name in arrays]
    return df.select(*map(named, keep), records).select(
        *map(named, [*keep, position_col]), *fields
    )


def records_as_maps(
    df: DataFrame,
    arrays: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    position_col: str = "pos",
) -> DataFrame:
    """Like ``zip_records``, but return the fields in a ``record`` map keyed by column name."""
    records = zip_records(df, arrays, keep, position_col)
    id_columns = records.columns[: len(keep) + 1]
    fields = records.columns[len(keep) + 1 :]
    map_args = [arg for name in fields for arg in (F.lit(name), named(name))]
    return records.select(
        *map(named, id_columns), F.create_map(*map_args).alias("record")
    )


def audit_shapes(df: DataFrame, arrays: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Count, per group, the records that zipping produces and the elements it pads or drops."""
    require_string_arrays(df, arrays)
    sizes = [
        F.coalesce(F.array_size(named(name)), F.lit(0)).cast("long") for name in arrays
    ]
    shapes = df.select(
        *by,
        all_of(named(name).isNotNull() for name in arrays).alias("is_kept"),
        reduce(operator.add, sizes).alias("elements"),
        F.array_max(F.array(*sizes)).alias("longest"),
    )
    is_kept = F.col("is_kept")
    padding = F.col("longest") * len(arrays) - F.col("elements")
    return shapes.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~is_kept).alias("n_dropped"),
        sum_where(~is_kept, "elements").alias("n_lost"),
        F.count_if(is_kept & (F.col("longest") == 0)).alias("n_empty"),
        F.count_if(is_kept & (padding > 0)).alias("n_ragged"),
        sum_where(is_kept, "longest").alias("n_records"),
        sum_where(is_kept, padding).alias("n_padded"),
    )


def parse_quantity(text: Column) -> Column:
    """Parse a number with up to nine integer digits and three decimals; return null if invalid."""
    return F.when(text.rlike(_QUANTITY_PATTERN), text.try_cast("decimal(18,3)"))
