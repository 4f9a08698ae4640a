"""Read and copy the event export as daily shards.

A shard holds the events that arrived on one day. Lookbacks filter on ``shard_date``, which prunes
partitions in a partitioned export and row groups in an unpartitioned one.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventwarden.sources.filesystem import list_partition_values, is_same_path
from eventwarden.sources.sinks import rebalance_partitions, replace_partitions
from eventwarden.sources.tables import APP_EVENTS

PLATFORM_SETTING = "eventwarden.platformColumn"


@dataclass(frozen=True)
class Shards:
    """An inclusive range of shard dates. ``None`` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def before(cls, run_date: date, days: int | None = None) -> Shards:
        """Return the range of the last ``days`` closed shards before ``run_date`` (default all)."""
        first = None if days is None else run_date - timedelta(days=days)
        return cls(first, run_date - timedelta(days=1))

    @classmethod
    def parse(cls, text: str) -> Shards:
        """Parse ``DATE``, ``FIRST..LAST``, ``..LAST`` or ``FIRST..``."""
        bounds = text.split("..") if ".." in text else (text, text)
        first, last = (date.fromisoformat(bound) if bound else None for bound in bounds)
        return cls(first, last)

    def __str__(self) -> str:
        return f"{self.first or ''}..{self.last or ''}"

    def __contains__(self, shard: date) -> bool:
        return (self.first or shard) <= shard <= (self.last or shard)

    def of(self, events: DataFrame) -> DataFrame:
        """Filter events to this range of shard dates."""
        if self.first is not None:
            events = events.filter(F.col("shard_date") >= self.first)
        if self.last is not None:
            events = events.filter(F.col("shard_date") <= self.last)
        return events


ALL_SHARDS = Shards()


def _read_shards(spark: SparkSession, source: str, shards: Shards) -> DataFrame:
    """Read the given shards and validate the schema.

    In a partitioned export, the latest selected partition is validated, since that is where schema
    changes appear.
    """
    first = str(shards.first or date.min)
    last = str(shards.last or date.max)
    shard_dates = sorted(
        list_partition_values(spark, APP_EVENTS.path(source), "shard_date")
    )
    latest_partition = [
        f"shard_date={day}" for day in shard_dates if first <= day <= last
    ][-1:]
    return shards.of(APP_EVENTS.read_checked(spark, source, *latest_partition))


def scan_events(
    spark: SparkSession,
    source: str,
    shards: Shards = ALL_SHARDS,
    platform_column: str | None = None,
) -> DataFrame:
    """Read the given shards of the export (default all), failing if its schema lacks a field.

    If the export leaves ``platform`` empty, read it from ``device.operating_system`` by passing
    ``platform_column``, or set ``eventwarden.platformColumn`` in the session to cover all jobs.
    """
    return with_platform(_read_shards(spark, source, shards), platform_column)


def with_platform(events: DataFrame, platform_column: str | None = None) -> DataFrame:
    """Set ``platform`` from the given column or the session default. Supports streaming input."""
    source_column = platform_column or events.sparkSession.conf.get(
        PLATFORM_SETTING, "platform"
    )
    return events.withColumn("platform", F.col(source_column))


def copy_shards(
    spark: SparkSession, source: str, target: str, shards: Shards = ALL_SHARDS
) -> None:
    """Copy raw export shards to ``target``, one partition each, overwriting only those partitions.

    ``target`` can then serve as the source of any job. Files are sorted by event name, so a job
    that filters on a few names skips most Parquet pages of the wide parameter column.
    """
    if is_same_path(spark, source, target):
        raise ValueError(
            "The shards must be landed outside the folder of the raw export."
        )
    events = _read_shards(spark, source, shards)
    sorted_events = rebalance_partitions(events, "shard_date").sortWithinPartitions(
        "shard_date", "event_name"
    )
    replace_partitions(sorted_events, APP_EVENTS.path(target), "shard_date")
