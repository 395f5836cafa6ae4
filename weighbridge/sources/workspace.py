"""Manage the shared directory for checkpoints and for job outputs that have no explicit path."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_REPLACEABLE = "_REPLACEABLE"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it in Spark if needed.

    On a cluster, ``spark.checkpoint.dir`` must be configured. In local mode it may be left unset,
    in which case a temporary directory is used.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="weighbridge-")
        )
    return configured_dir or context.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory, without creating it."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, so that it survives executor loss."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists, on any file system that Spark can read."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that it resolves the same on any machine."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it doesn't already exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.createNewFile(hadoop_path)


def check_no_unexpected_files(spark: SparkSession, path: str, *patterns: str) -> None:
    """Raise ``FileExistsError`` if ``path`` is a file or has an entry that matches no pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return
    if not file_system.getFileStatus(hadoop_path).isDirectory():
        raise FileExistsError(f"{path} is a file. Choose another path for the output.")
    for status in file_system.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not any(fnmatchcase(name, pattern) for pattern in patterns):
            raise FileExistsError(
                f"{path} holds {name}, which is no earlier result to replace."
            )


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[None]:
    """Guard an overwrite of ``path``, so that a mistyped path can't destroy other data.

    The directory may contain only files from a previous guarded write, complete or partial.
    """
    has_marker = exists(spark, f"{path}/{_REPLACEABLE}")
    output_patterns = [_REPLACEABLE, "_SUCCESS", "part-*"] if has_marker else []
    check_no_unexpected_files(spark, path, "_temporary", *output_patterns)
    yield
    touch(spark, f"{path}/{_REPLACEABLE}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
