"""Streaming jobs that read files from a source directory.

By default, a job processes all available data and returns its stored result. Rerunning it with the
same ``output`` processes only new data. With a trigger ``interval`` such as ``1 minute``, it keeps
running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventwarden.operators.gates import VERDICT_COLUMNS
from eventwarden.sources.scratch import resolve_output_path
from eventwarden.streaming.counts import PayloadQaStream, PlatformVolumeStream
from eventwarden.streaming.routing import AdmissionStream, DedupeStream
from eventwarden.streaming.verdicts import (
    ConsentGateStream,
    OrphanStream,
    PaymentConfirmationStream,
)


def stream_admit(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate incoming tracker calls and return both accepted and quarantined records."""
    job = AdmissionStream(spark, resolve_output_path(spark, output, "stream_admit"))
    job.run(source, interval)
    payload_columns = ("call_id", "event", "business_key", "environment", "page_name")
    return job.result().select(*payload_columns, *VERDICT_COLUMNS)


def stream_dedupe(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate conversions across repeated taps, retries and redeliveries, with no time limit."""
    job = DedupeStream(spark, resolve_output_path(spark, output, "stream_dedupe"))
    job.run(source, interval)
    return job.accepted().select(
        "event_name", "business_key", "event_id", "event_timestamp", "user_pseudo_id"
    )


def stream_consent_gate(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Allow or block custom events by device consent, re-evaluating on late-arriving choices."""
    job = ConsentGateStream(
        spark, resolve_output_path(spark, output, "stream_consent_gate")
    )
    job.run(source, interval)
    return job.result()


def stream_orphan_events(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track conversions that have no flow start event for the same device and day."""
    job = OrphanStream(
        spark, resolve_output_path(spark, output, "stream_orphan_events")
    )
    job.run(source, interval)
    return job.result()


def stream_payment_confirmation(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Match the payment event and confirmation streams, flagging early and unmatched records."""
    path = resolve_output_path(spark, output, "stream_payment_confirmation")
    job = PaymentConfirmationStream(spark, path)
    job.run(source, interval)
    return job.result()


def stream_platform_volume(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update daily iOS and Android counts per event."""
    job = PlatformVolumeStream(
        spark, resolve_output_path(spark, output, "stream_platform_volume")
    )
    job.run(source, interval)
    return job.result()


def stream_payload_qa(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Run QA checks on incoming events and update failure counts per 30-minute window."""
    job = PayloadQaStream(
        spark, resolve_output_path(spark, output, "stream_payload_qa")
    )
    job.run(source, interval)
    return job.result()
