"""Parquet tables written incrementally in numbered batches, for merges and streaming sinks.

Each batch has its own directory and becomes visible once its commit marker exists. Writes are
idempotent, so a job can be interrupted at any point and safely rerun. Write cost scales with the
size of the batch rather than the size of the table.
"""

import re
from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.operators.latest import get_latest_records
from weighbridge.operators.lookup import lookup
from weighbridge.session import STORE_BUCKETS
from weighbridge.sources import workspace

BATCH_COLUMN = "batch_no"

_COMMIT_MARKER = "_COMMITTED"
_BUCKET_COUNT_PREFIX = "_BUCKETS-"
_COMMIT_PATH_PATTERN = re.compile(rf"/(batch|snapshot)-(\d+)/{_COMMIT_MARKER}$")


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table that is the union of its batches, which must be written in ascending order.

    With ``bucket_by``, each batch is hash-partitioned on that column so that ``rows_of`` can prune
    buckets. Every ``snapshot_every`` batches, the table is compacted into a snapshot so that reads
    don't slow down as files accumulate. Directories older than the latest snapshot are no longer
    read; deleting them is left to the table owner's retention policy.
    """

    spark: SparkSession
    path: str
    _: KW_ONLY
    bucket_by: str | None = None
    snapshot_every: int | None = 32

    def next_number(self) -> int:
        """Return the batch number that follows the last committed batch."""
        return max(self._numbers()["batch"], default=-1) + 1

    def write(self, batch_no: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed."""
        if not workspace.exists(
            self.spark, f"{self.path}/batch-{batch_no}/{_COMMIT_MARKER}"
        ):
            self._commit(
                f"batch-{batch_no}",
                df.withColumn(BATCH_COLUMN, F.lit(batch_no).cast("long")),
            )
        if (
            self.snapshot_every
            and len(self._live_folders(batch_no + 1)) > self.snapshot_every
        ):
            self._commit(
                f"snapshot-{batch_no}", self._current(self.history(batch_no + 1))
            )

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the current table, or its state before a given batch.

        Returns ``None`` if no batch had been committed by that point.
        """
        history_df = self.history(before)
        return (
            None if history_df is None else self._current(history_df).drop(BATCH_COLUMN)
        )

    def rows_of(self, keys_df: DataFrame, spread_by: str) -> DataFrame:
        """Return rows matching ``keys_df``, a checkpointed DataFrame that has ``bucket_by``."""
        buckets = [
            bucket_id
            for (bucket_id,) in keys_df.select(self._bucket()).distinct().collect()
        ]
        history_df = self.history(buckets=buckets)
        matched_df = lookup(
            history_df, keys_df, keys_df.columns, spread_by, "semi"
        ).select(*history_df.columns)
        return self._current(matched_df).drop(BATCH_COLUMN)

    def history(
        self, before: int | None = None, buckets: Sequence[int] | None = None
    ) -> DataFrame | None:
        """Return the stored rows, each with the number of the batch that wrote it."""
        paths = self._live_folders(before)
        if paths and self.bucket_by:
            bucket_paths = [
                p
                for path in paths
                for p in workspace.glob_paths(self.spark, f"{path}/*=*")
            ]
            selected_paths = [
                p
                for p in bucket_paths
                if buckets is None or int(p.rpartition("=")[2]) in buckets
            ]
            paths = [f"{self.path}/schema", *selected_paths]
        return (
            self.spark.read.parquet(*paths, recursiveFileLookup=True) if paths else None
        )

    def _current(self, history_df: DataFrame) -> DataFrame:
        return history_df

    def _commit(self, dir_name: str, df: DataFrame) -> None:
        writer = df.write
        if self.bucket_by:
            if not workspace.glob_paths(
                self.spark, f"{self.path}/{_BUCKET_COUNT_PREFIX}*"
            ):
                # An empty batch writes no bucket files to infer a schema from, so store it here.
                df.limit(0).write.mode("overwrite").parquet(f"{self.path}/schema")
                n_buckets = STORE_BUCKETS.read(self.spark)
                workspace.touch(
                    self.spark, f"{self.path}/{_BUCKET_COUNT_PREFIX}{n_buckets}"
                )
            bucketed_df = df.withColumn("bucket", self._bucket()).hint(
                "rebalance", "bucket"
            )
            writer = bucketed_df.write.partitionBy("bucket")
        writer.mode("overwrite").parquet(f"{self.path}/{dir_name}")
        workspace.touch(self.spark, f"{self.path}/{dir_name}/{_COMMIT_MARKER}")

    def _bucket(self) -> Column:
        (marker_path,) = workspace.glob_paths(
            self.spark, f"{self.path}/{_BUCKET_COUNT_PREFIX}*"
        )
        return F.pmod(
            F.xxhash64(self.bucket_by), F.lit(int(marker_path.rpartition("-")[2]))
        )

    def _numbers(self, before: int | None = None) -> dict[str, list[int]]:
        committed = {"batch": [], "snapshot": []}
        for marker_path in workspace.glob_paths(
            self.spark, f"{self.path}/*/{_COMMIT_MARKER}"
        ):
            match = _COMMIT_PATH_PATTERN.search(marker_path)
            if match and (before is None or int(match[2]) < before):
                committed[match[1]].append(int(match[2]))
        return committed

    def _live_folders(self, before: int | None) -> list[str]:
        """Return the paths of the latest snapshot, if any, and all subsequent batches."""
        committed = self._numbers(before)
        latest_snapshot = max(committed["snapshot"], default=-1)
        dir_names = [f"snapshot-{latest_snapshot}"] if committed["snapshot"] else []
        dir_names += [
            f"batch-{batch_no}"
            for batch_no in sorted(committed["batch"])
            if batch_no > latest_snapshot
        ]
        return [f"{self.path}/{dir_name}" for dir_name in dir_names]


@dataclass(frozen=True)
class UpsertTable(AppendOnlyTable):
    """A table that keeps the row with the highest ``version`` (default: batch number) per key."""

    keys: Sequence[str]
    version: str = BATCH_COLUMN

    def _current(self, history_df: DataFrame) -> DataFrame:
        return get_latest_records(history_df, self.keys, self.version)
