"""Scratch space on shared storage, for intermediate tables and jobs run without an output path."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from eventwarden.sources.filesystem import join_path, resolve_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Paths allocated in the innermost scratch scope. Each thread, and so each stream, has its own list.
_scope: ContextVar[list[str]] = ContextVar("scratch_scope")


@cache
def _local_folder() -> str:
    """Return a temp directory for local mode, where the driver and executors share one machine."""
    return tempfile.mkdtemp(prefix="eventwarden-")


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    return _local_folder()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the cluster's shared directory."""
    path = join_path(_shared_folder(spark), f"eventwarden-{uuid.uuid4().hex}")
    _scope.get([]).append(path)
    return path


def resolve_output_path(
    spark: SparkSession, output: str | None, table_name: str
) -> str:
    """Return the table's path under ``output``, falling back to a new scratch directory."""
    return join_path(output or new_scratch_path(spark), table_name)


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This lets multiple consumers share one scan of the event log. Unlike a cache, the table survives
    executor loss, truncates the lineage and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in this context on exit. Consume results before then."""
    scratch_paths: list[str] = []
    token = _scope.set(scratch_paths)
    try:
        yield
    finally:
        _scope.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = resolve_path(spark, path)
            fs.delete(hadoop_path, True)
