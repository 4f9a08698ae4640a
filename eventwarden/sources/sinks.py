"""Idempotent writers for result tables. Reruns never duplicate rows.

Nothing is written in place. New data is staged next to its table and swapped in only after the
write commits, so a failed run leaves the table unchanged. Replaced data is kept under
``_versions`` so it can be restored.

Data that retains its input partitioning from the daily shards is written without a shuffle. Data
shuffled across many partitions should go through :func:`rebalance_partitions` first.

By default, Spark sorts each task's rows by output partition before writing. This module enables
concurrent output writers, so a task falls back to sorting only when it reaches the open file limit,
which is cheap for a small split. A split is never smaller than a row group, though, so data read
directly from an export should go through :func:`rebalance_if_mixed`.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventwarden.sizing import bounded_tasks, session_settings, get_rows_per_task
from eventwarden.sources.filesystem import (
    is_complete,
    join_path,
    make_folder,
    move_folder,
    list_partition_values,
)
from eventwarden.sources.tables import empty_table

MAX_OPEN_FILES = 16
CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_FILES
}

# Splits up to this multiple of the target rows per task are sorted locally to avoid a shuffle.
SPLIT_TOLERANCE_FACTOR = 2

# Up to this many partitions, Spark by default writes shuffle output without buffering it in memory.
STREAMED_PARTITIONS = 200


class StagedWrite:
    """A write that is committed to a staging directory but not yet published to its table."""

    def __init__(
        self,
        rows: DataFrame,
        table: str,
        partition_by: Sequence[str] = (),
        **options: int | str,
    ) -> None:
        self._spark = rows.sparkSession
        self._table = table
        parent_dir, table_name = posixpath.split(join_path(table))
        version_prefix = posixpath.join(
            parent_dir, "_versions", table_name, uuid.uuid4().hex
        )
        self._staged = f"{version_prefix}-staged"
        self._replaced = f"{version_prefix}-replaced"
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer = writer.options(**options)
        if partition_by:
            with bounded_tasks(self._spark), session_settings(
                self._spark, CONCURRENT_WRITER_SETTINGS
            ):
                writer.partitionBy(*partition_by).parquet(self._staged)
        else:
            writer.parquet(self._staged)

    def publish_as(self, *subpath: str) -> None:
        """Replace a table subdirectory, or by default the whole table, with the staged data."""
        self._switch(self._staged, subpath)

    def publish_folders(self, partition_dirs: Sequence[str]) -> None:
        """Replace the given partitions one at a time, removing those with no staged rows."""
        make_folder(self._spark, self._table)
        for partition_dir in partition_dirs:
            self._switch(join_path(self._staged, partition_dir), [partition_dir])

    def publish_partitions(self, column: str) -> None:
        """Replace the top-level partitions that have staged rows."""
        values = list_partition_values(self._spark, self._staged, column)
        self.publish_folders([f"{column}={value}" for value in values])

    def _switch(self, staged_path: str, subpath: Sequence[str]) -> None:
        target_path = join_path(self._table, *subpath)
        backup_path = join_path(self._replaced, *subpath)
        move_folder(self._spark, target_path, backup_path)
        try:
            move_folder(self._spark, staged_path, target_path)
        except BaseException:
            move_folder(self._spark, backup_path, target_path)
            raise


def rebalance_partitions(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance by the partition columns to avoid small files while splitting skewed partitions."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def collect_partition_stats(
    rows: DataFrame, partition_by: str, *group_by: str
) -> list[Row]:
    """Collect each output partition's row count (``rows``) and ``is_mixed`` flag.

    ``is_mixed`` is true if any of the partition's rows are in a large input split that spans enough
    output partitions to make its writer sort.
    Each ``group_by`` group is counted separately, as if it were its own table.
    """
    split_keys_df = rows.select(
        F.spark_partition_id().alias("_split"), *group_by, partition_by
    )
    split_window = Window.partitionBy("_split", *group_by)
    is_large = F.sum("count").over(
        split_window
    ) > SPLIT_TOLERANCE_FACTOR * get_rows_per_task(rows.sparkSession)
    stats_df = (
        split_keys_df.groupBy(*split_keys_df.columns)
        .count()
        .withColumn(
            "is_mixed", is_large & (F.count("*").over(split_window) >= MAX_OPEN_FILES)
        )
        .groupBy(*group_by, partition_by)
        .agg(F.sum("count").alias("rows"), F.bool_or("is_mixed").alias("is_mixed"))
        .drop(partition_by)
    )
    with bounded_tasks(rows.sparkSession):
        return stats_df.collect()


def rebalance_if_mixed(
    rows: DataFrame, partition_by: str, partition_stats: Sequence[Row] | None = None
) -> DataFrame:
    """Rebalance if a large input split spans enough output partitions to make its writer sort.

    Unless ``partition_stats`` from :func:`collect_partition_stats` is provided, this scans the
    partition column, so ``rows`` should be cheap to compute.
    """
    if partition_stats is None:
        partition_stats = collect_partition_stats(rows, partition_by)
    if not any(partition.is_mixed for partition in partition_stats):
        return rows
    return rows.hint("rebalance", STREAMED_PARTITIONS, partition_by)


def read_with_schema_of(rows: DataFrame, path: str) -> DataFrame:
    """Read a Parquet table using the schema and column order of ``rows``."""
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def replace_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the entire table with ``rows`` and read it back."""
    StagedWrite(rows, path, partition_by).publish_as()
    return read_with_schema_of(rows, path)


def replace_partitions(rows: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` and return the full table."""
    StagedWrite(rows, path, [partition_by]).publish_partitions(partition_by)
    return read_with_schema_of(rows, path)


@dataclass(frozen=True)
class RunHistory:
    """The results of a daily job, stored as a Parquet table partitioned by ``run_date``.

    Each run is written separately to its own partition, so an empty run still overwrites earlier
    results for that date. Partitions without a commit marker are ignored.
    """

    spark: SparkSession
    path: str
    schema: StructType | str

    def run_dates(self) -> list[date]:
        """Return the dates of committed runs, oldest first."""
        listed_dates = map(
            date.fromisoformat, list_partition_values(self.spark, self.path, "run_date")
        )
        return sorted(
            day for day in listed_dates if is_complete(self.spark, self._folder(day))
        )

    def write(self, rows: DataFrame, run_date: date) -> None:
        """Write a run's results, overwriting any previous attempt for that date."""
        staged = StagedWrite(rows.drop("run_date").hint("rebalance"), self.path)
        staged.publish_as(f"run_date={run_date.isoformat()}")

    def read_run(self, run_date: date) -> DataFrame:
        """Read the results of a single run."""
        return self.spark.read.schema(self.schema).parquet(self._folder(run_date))

    def read(self) -> DataFrame:
        """Read all committed runs, with ``run_date`` as the first column."""
        data_schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        schema = StructType([*StructType.fromDDL("run_date date"), *data_schema])
        paths = [self._folder(run_date) for run_date in self.run_dates()]
        if not paths:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    def _folder(self, run_date: date) -> str:
        return join_path(self.path, f"run_date={run_date.isoformat()}")


def publish_report(report: DataFrame, path: str, run_date: date) -> DataFrame:
    """Write a report to its ``run_date`` partition in a dashboard table and read it back."""
    history = RunHistory(report.sparkSession, path, report.schema)
    history.write(report, run_date)
    return history.read_run(run_date)
