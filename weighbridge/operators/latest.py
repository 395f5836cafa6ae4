"""Deduplicate a versioned table, keeping the latest record for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key.

    Rows with the same key and version must be exact duplicates. Unlike a window function, the
    aggregation reduces skewed keys map-side, before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_values = [F.max_by(name, version_col).alias(name) for name in value_columns]
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)
