"""Partition sizing helpers that bound the work per task regardless of input size.

Spark sizes tasks by compressed bytes. Events compress so well that one task can hold millions of
rows and need gigabytes to sort them, so steps that sort or group events size their own partitions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

# Session config key for the target number of narrow rows per shuffle task.
TASK_ROWS_SETTING = "eventwarden.taskRows"
DEFAULT_TASK_ROWS = 500_000

TASK_BYTES = 16 << 20


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of narrow rows for one task to sort or group."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def _task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the number of tasks to use for ``row_count`` rows, or ``None`` if one is enough."""
    num_tasks = -(-row_count // get_rows_per_task(spark))
    return (
        max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else None
    )


def repartition_by_row_count(
    df: DataFrame, row_count: int, *keys: Column | str, by_range: bool = False
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for about ``row_count`` rows.

    When more than one task is needed, the count is explicit so that AQE does not coalesce them.
    """
    repartition = df.repartitionByRange if by_range else df.repartition
    num_tasks = _task_count(df.sparkSession, row_count)
    return repartition(num_tasks, *keys) if num_tasks else repartition(*keys)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, int]
) -> Iterator[None]:
    """Override session settings within the context and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _cap_at_task_bytes(spark: SparkSession, conf_key: str) -> dict[str, int]:
    size, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(conf_key).lower()
    ).groups()
    return {conf_key: min(int(size) * 1024 ** "bkmgtp".index(unit or "b"), TASK_BYTES)}


def bounded_tasks(
    spark: SparkSession, shuffle_row_count: int = 0
) -> AbstractContextManager[None]:
    """Return a context that caps input splits and sizes shuffles for ``shuffle_row_count`` rows.

    Unlike :func:`repartition_by_row_count`, this allows partial aggregation of hot keys before
    the shuffle.
    """
    settings = _cap_at_task_bytes(spark, "spark.sql.files.maxPartitionBytes")
    if num_tasks := _task_count(spark, shuffle_row_count):
        num_partitions = max(
            num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = (
            num_partitions
        )
        settings |= _cap_at_task_bytes(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        )
    return session_settings(spark, settings)
