"""Streaming file sources for the input tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from eventwarden.sources.filesystem import (
    get_file_version,
    is_folder,
    join_path,
    list_partition_values,
)
from eventwarden.sources.sinks import StagedWrite
from eventwarden.sources.tables import Table

MAX_FILES_PER_BATCH = 2000
REPLAY_PARTS = 24


class SourceChangedError(RuntimeError):
    """Raised when a file has changed since ingestion, so its new rows cannot be identified."""


def _split_file(spark: SparkSession, source: str, table: Table, job_dir: str) -> str:
    """Split a single-file table into part files on the first call and return their directory."""
    parts_dir = join_path(job_dir, "arrivals", table.name)
    version = get_file_version(spark, table.path(source))
    ingested_versions = list_partition_values(spark, parts_dir, "version")
    if not ingested_versions:
        df = table.read_checked(spark, source)
        rows_per_part = math.ceil(df.count() / REPLAY_PARTS)
        StagedWrite(df, parts_dir, maxRecordsPerFile=rows_per_part).publish_as(
            f"version={version}"
        )
    elif version not in ingested_versions:
        raise SourceChangedError(
            f"{table.path(source)} has changed since the stream took it in. Start over with a new "
            "output, and deliver a growing table as a folder of files."
        )
    return join_path(parts_dir, f"version={version}")


def open_stream(
    spark: SparkSession,
    source: str,
    table: Table,
    job_dir: str,
    min_batches: int | None = None,
) -> DataFrame:
    """Read a table as a stream of bounded micro-batches.

    A table stored as a directory is monitored in place for new files. A single file cannot span
    micro-batches, so it is first split into part files under ``job_dir`` and is rejected if it
    changes afterwards. ``min_batches`` spreads even a small backlog over that many batches,
    provided there are enough files.
    """
    path = table.path(source)
    if is_folder(spark, path):
        table.read_checked(spark, source)
    else:
        path = _split_file(spark, source, table, job_dir)
    files_per_batch = MAX_FILES_PER_BATCH
    if min_batches:
        file_count = len(spark.read.schema(table.schema).parquet(path).inputFiles())
        files_per_batch = min(files_per_batch, math.ceil(file_count / min_batches) or 1)
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)
