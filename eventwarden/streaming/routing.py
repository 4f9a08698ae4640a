"""Streams that accept or quarantine each row. Routing decisions are never revised.

Both routes are partitions of one file sink, so a micro-batch commits to them atomically.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from eventwarden.functions.events import business_key
from eventwarden.functions.text import is_not_blank
from eventwarden.operators.conversions import CONVERSION_KEY
from eventwarden.operators.events import filter_events
from eventwarden.operators.gates import ACCEPTED, QUARANTINE, validate_calls, with_route
from eventwarden.sources.tables import APP_EVENTS, TRACKER_CALLS
from eventwarden.streaming.job import StreamJob
from eventwarden.vocabulary import CONVERSIONS

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _deduplicate_map_side(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate each Arrow batch by key, as streaming ``dropDuplicates`` has no map-side step."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", [range(len(batch))]
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)


class RoutingStream(StreamJob):
    """A stream whose rows end up under ``rows/route=accepted`` or ``rows/route=quarantine``."""

    schema: str

    def route(self, df: DataFrame, is_valid: Column) -> DataStreamWriter:
        """Build a writer that accepts rows matching ``is_valid`` and quarantines the rest."""
        routed = with_route(df.select(*StructType.fromDDL(self.schema).names), is_valid)
        writer = routed.writeStream.format("parquet").partitionBy("route")
        return writer.option("path", self.path("rows"))

    def result(self) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, route string").parquet(
            self.path("rows")
        )

    def accepted(self) -> DataFrame:
        """Return the accepted rows."""
        return self.result().filter(F.col("route") == ACCEPTED).drop("route")

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows."""
        return self.result().filter(F.col("route") == QUARANTINE).drop("route")


class AdmissionStream(RoutingStream):
    """Validates tracker calls as they arrive."""

    streamed = (TRACKER_CALLS,)
    schema = """
        call_id bigint, event string, business_key string, environment string, page_name string,
        called_micros bigint, user_pseudo_id string, user_id string, claim_id string,
        claim_type string, has_documents string, transaction_id string, amount double,
        currency string, payment_method string, accepted boolean, reject_reason string,
        missing_params string
    """

    def writer(self, calls: DataFrame) -> DataStreamWriter:
        return self.route(validate_calls(calls), F.col("accepted"))


class DedupeStream(RoutingStream):
    """Deduplicates conversions, keeping the first arrival, and quarantines those without a key.

    The state store holds one entry per key with no expiry, because a retry can arrive at any time.
    RocksDB keeps the state on disk.
    """

    schema = f"{APP_EVENTS.schema}, business_key string"
    settings = ROCKSDB_STATE_SETTINGS

    def writer(self, events: DataFrame) -> DataStreamWriter:
        has_key = is_not_blank("business_key")
        # Without a business key, deduplicate on the event ID so only redeliveries are dropped.
        dedup_keys = [*CONVERSION_KEY, "keyless_id"]
        conversions = (
            filter_events(events, CONVERSIONS)
            .select("*", business_key())
            .withColumn("keyless_id", F.when(~has_key, F.col("event_id")))
        )
        return self.route(
            _deduplicate_map_side(conversions, dedup_keys).dropDuplicates(dedup_keys),
            has_key,
        )
