"""Streaming aggregations that maintain a table of counts.

The state store holds the running totals, one small row per key, and each micro-batch upserts the
totals that changed. Storing totals rather than increments makes replays idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from eventwarden.operators.conformance import payload_qa
from eventwarden.operators.volume import platform_pivot
from eventwarden.sources.incremental import UpsertTable
from eventwarden.sources.tables import EVENT_CATALOG, PARAM_DICTIONARY
from eventwarden.streaming.job import StreamJob


class CountingStream(StreamJob):
    """A streaming aggregation whose result is stored in the ``counts`` table."""

    schema: str
    keys: tuple[str, ...]

    def keep_current(self, counts: DataFrame) -> DataStreamWriter:
        """Upsert the changed rows of a streaming aggregation after every micro-batch."""
        return counts.writeStream.outputMode("update").foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> UpsertTable:
        return UpsertTable(self.spark, self.path("counts"), self.schema, self.keys)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._table()
        if batch_id >= table.next_batch():
            table.upsert(batch_df, batch_id)
        else:
            # A replayed batch is already written, but must still run for its state to commit.
            batch_df.write.format("noop").mode("append").save()


class PlatformVolumeStream(CountingStream):
    """Maintains daily counts per event and platform for parity and volume alerts."""

    schema = """
        event_date date, event_name string, ios bigint, android bigint, other_platforms bigint
    """
    keys = ("event_date", "event_name")

    def writer(self, events: DataFrame) -> DataStreamWriter:
        return self.keep_current(platform_pivot(events))


class PayloadQaStream(CountingStream):
    """Counts payload QA check failures per 30-minute window."""

    static = (EVENT_CATALOG, PARAM_DICTIONARY)
    schema = """
        window_start_micros bigint, events bigint, unapproved bigint, not_snake_case bigint,
        deprecated bigint, missing_required bigint, bad_enum bigint
    """
    keys = ("window_start_micros",)

    def writer(
        self, events: DataFrame, catalog: DataFrame, param_dictionary: DataFrame
    ) -> DataStreamWriter:
        return self.keep_current(payload_qa(events, catalog, param_dictionary))
