"""Intermediate tables in the cluster's shared checkpoint directory.

A result that is read more than once is written there as Parquet. Unlike a cache, it survives executor
loss, and its readers get column pruning, filter pushdown and accurate size statistics for join planning.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lotledger.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Write options for wide tables, which compress much better with zstd than with Spark's default codec.
ZSTD_OPTIONS = {"compression": "zstd"}

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def new_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary directory on shared storage, deleted when its `scope` or the application exits."""
    path = f"{_get_scratch_root(spark)}/lotledger-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    created_paths = _scoped_paths.get()
    if created_paths is not None:
        created_paths.append(path)
    return path


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write a DataFrame to temporary Parquet and read it back in ``spark``, or in its own session by default."""
    spark = spark or df.sparkSession
    path = f"{new_folder(spark, label)}/rows"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories `new_folder` created in this block, so streams don't accumulate them."""
    created_paths: list[str] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in created_paths:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    # Local mode runs in one process, so all tasks share the local file system.
    return f"file:{tempfile.gettempdir()}"
