"""General-purpose column expressions."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Spark's JSON functions truncate timestamps to milliseconds by default.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that Spark treats dots and spaces in it literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quote_identifier(name))


def null_if_nan(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_non_missing(names: Iterable[str]) -> Column:
    """Return whether none of the numeric columns is null or NaN."""
    return all_of(named(name).isNotNull() & ~F.isnan(named(name)) for name in names)


def all_finite(names: Iterable[str]) -> Column:
    """Return whether none of the numeric columns is null, NaN or infinite."""
    return all_of(
        named(n).isNotNull() & (F.abs(named(n).cast("double")) < math.inf)
        for n in names
    )


def sum_non_null(terms: Iterable[Column]) -> Column:
    """Sum the terms row-wise, treating nulls as 0."""
    return reduce(operator.add, (F.coalesce(term, F.lit(0.0)) for term in terms))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, or return 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def month_start(time_col: str) -> Column:
    """Truncate a timestamp to the first day of its calendar month."""
    return F.trunc(F.col(time_col).cast("date"), "month")


def with_count_below(
    df: DataFrame, name: str, items: Column, size: int, predicate: str
) -> DataFrame:
    """Add a column counting the items of a sorted literal array that match ``predicate``.

    ``predicate`` is a SQL comparison such as ``"<= score"``. The count uses an unrolled binary
    search with one projection per step. Spark compiles those into straight-line code, which is
    far faster than a loop written with a higher-order function.
    """
    df = df.withColumns({"_items": items, name: F.lit(0)})
    for bit in reversed(range(max(size, 1).bit_length())):
        stride = 1 << bit
        count_col = quote_identifier(name)
        probe = f"get(_items, {count_col} + {stride - 1})"
        df = df.withColumn(
            name, F.expr(f"{count_col} + IF({probe} {predicate}, {stride}, 0)")
        )
    return df.drop("_items")


def encode_literal(value: Column) -> Column:
    """Serialise a struct or array to JSON that ``decode_literal`` restores losslessly."""
    return F.to_json(value, _LOSSLESS_JSON_OPTIONS)


def decode_literal(json_str: str, data_type: DataType) -> Column:
    """Parse JSON into a struct or array literal. Spark parses it once, during query planning."""
    return F.from_json(F.lit(json_str), data_type, _LOSSLESS_JSON_OPTIONS)


def collect_as_literals(summary_df: DataFrame) -> dict[str, Column]:
    """Collect a single-row DataFrame and return its columns as literals usable in any query."""
    (json_str,) = summary_df.select(encode_literal(F.struct("*"))).first()
    row = decode_literal(json_str, summary_df.schema)
    return {name: row[name] for name in summary_df.columns}


def collect_as_array_literal(params_df: DataFrame) -> Column:
    """Collect a table of job parameters, such as scenarios, into a literal array of structs."""
    return collect_as_literals(params_df.selectExpr("collect_list(struct(*)) AS rows"))[
        "rows"
    ]
