"""Helpers for comparing job results with independent reference implementations."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from weighbridge.session import (
    BLOCK_ROWS,
    BROADCAST_ROWS,
    MIN_RANGE_ROWS,
    STORE_BUCKETS,
)


class Tables:
    """A directory of Parquet tables, each registered as a view in an in-process DuckDB."""

    def __init__(self, folder: Path) -> None:
        self.path = str(folder)
        self.db = duckdb.connect()
        for file in folder.glob("*.parquet"):
            self.db.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")

    def frame(self, sql: str) -> pd.DataFrame:
        return self.db.sql(sql).to_arrow_table().to_pandas()

    def assert_states(self, actual_df: DataFrame, sql: str) -> None:
        """Assert that the DataFrame matches the SQL query's column names, types and rows."""
        expected = self.db.sql(sql)
        expected_schema = from_arrow_schema(
            expected.limit(0).to_arrow_table().schema, True
        )
        assert actual_df.schema.simpleString() == expected_schema.simpleString()
        assert_same_rows(actual_df.collect(), expected.fetchall())


@contextmanager
def tiny_limits(spark: SparkSession) -> Iterator[None]:
    """Temporarily split groups and blocks after a few rows and disable lookup broadcasts."""
    limits = {MIN_RANGE_ROWS: 12, BLOCK_ROWS: 24, BROADCAST_ROWS: 0, STORE_BUCKETS: 3}
    for setting, value in limits.items():
        spark.conf.set(setting.key, value)
    try:
        yield
    finally:
        for setting in limits:
            spark.conf.unset(setting.key)


def assert_same_rows(
    actual: Sequence[Sequence],
    expected: Sequence[Sequence],
    relative: float = 1e-9,
    absolute: float = 1e-14,
) -> None:
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""

    def sort_key(row: Sequence) -> list:
        return [
            f"{value + 0.0:.5e}" if isinstance(value, float) else str(value)
            for value in row
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=relative, abs_tol=absolute
            )
        return left == right

    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    mismatches = [
        (tuple(left), tuple(right))
        for left, right in zip(
            sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
        )
        if len(left) != len(right) or not all(map(values_match, left, right))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ, such as {str(mismatches[:2])[:1500]}"


def build_parametrize_args(sql_by_job: dict) -> dict:
    """Build ``parametrize`` arguments for (job, SQL) pairs, using job names as test IDs."""
    return {
        "argnames": ("job", "sql"),
        "argvalues": list(sql_by_job.items()),
        "ids": [job.__name__ for job in sql_by_job],
    }


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float | None:
    """Compute ROC AUC directly from all positive-negative pairs."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    return float((signs.mean() + 1) / 2) if signs.size else None


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
