"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventwarden.sources.filesystem import join_path
from eventwarden.sources.shards import with_platform
from eventwarden.sources.tables import APP_EVENTS, Table
from eventwarden.streaming.arrivals import open_stream

# Split a backlog into at least this many batches so an interruption does not lose all progress.
BACKLOG_BATCHES = 3


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under ``folder``.

    Its inputs are the ``streamed`` tables followed by the ``static`` ones. ``settings`` holds Spark
    config defaults for the query, applied only to keys that are not set on the session.
    """

    streamed: tuple[Table, ...] = (APP_EVENTS,)
    static: tuple[Table, ...] = ()
    settings: Mapping[str, str] = MappingProxyType({})

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        """Return the path of one of the job's tables."""
        return join_path(self.folder, name)

    @abstractmethod
    def writer(self, *inputs: DataFrame) -> DataStreamWriter:
        """Build the query and configure its sink without starting it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current stored result. Safe to call while the query is running."""

    def start(self, *inputs: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on any streams matching the input schemas, e.g. ones parsed from Kafka.

        The query processes the available data and stops, unless a trigger ``interval`` is given.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(*inputs).option(
            "checkpointLocation", self.path("checkpoint")
        )
        # A query copies the session config on start, so the config can be restored immediately.
        conf = self.spark.conf
        unset_keys = [key for key in self.settings if conf.get(key, None) is None]
        try:
            for key in unset_keys:
                conf.set(key, self.settings[key])
            return writer.trigger(**trigger).start()
        finally:
            for key in unset_keys:
                conf.unset(key)

    def run(self, source: str, interval: str | None = None) -> None:
        """Run the query on the files in a source directory and block until it terminates."""
        min_batches = None if interval else BACKLOG_BATCHES
        inputs = [
            open_stream(self.spark, source, table, self.folder, min_batches)
            for table in self.streamed
        ]
        inputs = [
            with_platform(df) if "platform" in df.columns else df for df in inputs
        ]
        inputs += [table.read(self.spark, source) for table in self.static]
        query = self.start(*inputs, interval=interval)
        try:
            query.awaitTermination()
        finally:
            query.stop()
