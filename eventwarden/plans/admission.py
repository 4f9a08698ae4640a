"""Batch validation of stored tracker calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventwarden.operators import delivery, gates
from eventwarden.plans.common import read_outcomes
from eventwarden.sources.scratch import resolve_output_path
from eventwarden.sources.shards import scan_events
from eventwarden.sources.sinks import replace_table
from eventwarden.sources.tables import EVENT_CATALOG, TRACKER_CALLS


def _write_routed_calls(calls: DataFrame, path: str) -> DataFrame:
    return replace_table(
        gates.with_route(calls, F.col("accepted")), path, "route"
    ).drop("route")


def admit_claims(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write the payloads of complete, consented claim calls; quarantine the rest with a reason."""
    calls = gates.validate_claims(TRACKER_CALLS.read(spark, source))
    return _write_routed_calls(calls, resolve_output_path(spark, output, "claim_calls"))


def admit_payments(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write the payloads of valid, consented payment calls; quarantine the rest with a reason."""
    calls = gates.validate_payments(TRACKER_CALLS.read(spark, source))
    return _write_routed_calls(
        calls, resolve_output_path(spark, output, "payment_calls")
    )


def tracker_delivery(spark: SparkSession, source: str) -> DataFrame:
    """Find conversions lost in transit, sent despite being blocked, or bypassing the tracker."""
    return delivery.tracker_delivery(
        TRACKER_CALLS.read(spark, source),
        scan_events(spark, source),
        EVENT_CATALOG.read(spark, source),
        read_outcomes(spark, source),
    )
