"""Deduplicated conversion fact tables and their downstream reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventwarden.operators import conversions
from eventwarden.plans.common import DEFAULT_LOADS
from eventwarden.sources.incremental import UpsertTable
from eventwarden.sources.scratch import resolve_output_path
from eventwarden.sources.shards import Shards, scan_events
from eventwarden.sources.sinks import replace_table


def claim_facts(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild the claim fact table with one submission per claim."""
    facts = conversions.claim_facts(scan_events(spark, source))
    return replace_table(facts, resolve_output_path(spark, output, "claim_facts"))


def payment_facts(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild the payment fact table for revenue reporting, with one payment per transaction."""
    facts = conversions.payment_facts(scan_events(spark, source))
    return replace_table(facts, resolve_output_path(spark, output, "payment_facts"))


def conversion_facts_upsert(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    loads: Sequence[Shards] = DEFAULT_LOADS,
) -> DataFrame:
    """Upsert shards into the deduplicated conversion table, one load at a time.

    Each merge reads only its own shards and the target table. Loads may repeat, overlap or arrive
    out of order; the result always matches a single load of all shards merged so far.
    """
    path = resolve_output_path(spark, output, "conversion_facts")
    table = UpsertTable(spark, path, conversions.FACT_SCHEMA, conversions.FACT_KEY)
    for shards in loads:
        incoming_facts = conversions.shard_facts(scan_events(spark, source, shards))
        table.merge(incoming_facts, conversions.conversion_fact_changes)
    return table.read().drop("shard_firings")


def link_payments_to_claims(spark: SparkSession, source: str) -> DataFrame:
    """Join each payment to its submitted claim, with a reason for any unmatched payment."""
    return conversions.link_payments_to_claims(scan_events(spark, source))


def revenue_report(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily revenue per platform and currency from deduplicated payments and refunds."""
    return conversions.revenue_report(scan_events(spark, source))


def conversion_inflation(spark: SparkSession, source: str) -> DataFrame:
    """Measure how much duplicate events inflate the claim conversion rate on each platform."""
    return conversions.conversion_inflation(scan_events(spark, source))


def duplicate_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Classify duplicate conversions by likely cause: callback race, double tap or retry."""
    return conversions.duplicate_gaps(scan_events(spark, source))


def conflicting_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Find transactions that the app reported as both completed and failed."""
    return conversions.conflicting_outcomes(scan_events(spark, source))
