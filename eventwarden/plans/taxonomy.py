"""Audit the event log against the event catalog and the parameter dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventwarden.operators import catalog, conformance, profiling
from eventwarden.sources.shards import ALL_SHARDS, Shards, scan_events
from eventwarden.sources.tables import EVENT_CATALOG, PARAM_DICTIONARY


def unapproved_events(
    spark: SparkSession, source: str, *, shards: Shards = ALL_SHARDS
) -> DataFrame:
    """Report events that are missing from the catalog or not approved for their platform."""
    events = scan_events(spark, source, shards)
    return catalog.unapproved_events(events, EVENT_CATALOG.read(spark, source))


def missing_required_params(
    spark: SparkSession, source: str, *, shards: Shards = ALL_SHARDS
) -> DataFrame:
    """Report how often events are missing a required event-specific or universal parameter."""
    events = scan_events(spark, source, shards)
    return conformance.missing_required_params(
        events, PARAM_DICTIONARY.read(spark, source)
    )


def param_type_violations(
    spark: SparkSession, source: str, *, shards: Shards = ALL_SHARDS
) -> DataFrame:
    """Report parameter values sent in a value field of the wrong type."""
    events = scan_events(spark, source, shards)
    return conformance.param_type_violations(
        events, PARAM_DICTIONARY.read(spark, source)
    )


def param_value_violations(
    spark: SparkSession, source: str, *, shards: Shards = ALL_SHARDS
) -> DataFrame:
    """Report parameter values outside the allowed list or range for their event."""
    events = scan_events(spark, source, shards)
    return conformance.param_value_violations(
        events, PARAM_DICTIONARY.read(spark, source)
    )


def param_name_violations(
    spark: SparkSession, source: str, *, shards: Shards = ALL_SHARDS
) -> DataFrame:
    """Report malformed, deprecated or undocumented parameter keys."""
    events = scan_events(spark, source, shards)
    return conformance.param_name_violations(
        events, PARAM_DICTIONARY.read(spark, source)
    )


def param_platform_parity(
    spark: SparkSession, source: str, *, shards: Shards = ALL_SHARDS
) -> DataFrame:
    """Report each event's parameter keys and enum values seen on iOS or Android but not both."""
    events = scan_events(spark, source, shards)
    return conformance.param_platform_parity(
        events, PARAM_DICTIONARY.read(spark, source)
    )


def non_production_events(
    spark: SparkSession, source: str, *, shards: Shards = ALL_SHARDS
) -> DataFrame:
    """Report debug and staging events that leaked into the production export."""
    return conformance.non_production_events(scan_events(spark, source, shards))


def envelope_consistency(
    spark: SparkSession, source: str, *, shards: Shards = ALL_SHARDS
) -> DataFrame:
    """Check that each event's platform and version match its parameters and device fields."""
    return conformance.envelope_consistency(scan_events(spark, source, shards))


def approx_param_profile(
    spark: SparkSession, source: str, *, shards: Shards = ALL_SHARDS
) -> DataFrame:
    """Profile each event's parameters: value types, string cardinality and numeric statistics."""
    return profiling.approx_param_profile(scan_events(spark, source, shards))


def frequent_param_values(
    spark: SparkSession, source: str, *, shards: Shards = ALL_SHARDS
) -> DataFrame:
    """Report each parameter's most frequent values to detect enum drift and placeholder IDs."""
    return profiling.frequent_param_values(scan_events(spark, source, shards))
