"""Consent records, privacy audits and PII scans."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventwarden.operators import consent, free_text, pii, privacy
from eventwarden.plans.common import DEFAULT_LOADS, DEFAULT_RUN_DATE
from eventwarden.sources.incremental import UpsertTable
from eventwarden.sources.scratch import resolve_output_path
from eventwarden.sources.shards import Shards, scan_events
from eventwarden.sources.sinks import (
    rebalance_partitions,
    replace_partitions,
    replace_table,
)
from eventwarden.sources.tables import CRM_CONTACTS, HELP_EVENTS, SEARCH_LOG


def consent_audit(
    spark: SparkSession, source: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count the previous day's installs that sent custom events with no prior consent choice."""
    return privacy.consent_audit(
        scan_events(spark, source, Shards.before(run_date, days=1))
    )


def first_open_milestones(
    spark: SparkSession, source: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the per-install timestamps that the consent audit compares."""
    previous_day_events = scan_events(spark, source, Shards.before(run_date, days=1))
    return privacy.first_open_milestones(previous_day_events)


def privacy_rules(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Evaluate the four consent rules and overwrite the affected weekly result partitions."""
    results = rebalance_partitions(
        privacy.privacy_rules(scan_events(spark, source)), "week_start"
    )
    return replace_partitions(
        results, resolve_output_path(spark, output, "privacy_rules"), "week_start"
    )


def consent_state(spark: SparkSession, source: str) -> DataFrame:
    """Return the device's consent state as of each event."""
    return consent.consent_state(scan_events(spark, source))


def consent_history(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild the consent audit trail, with each choice's source and validity period."""
    history = consent.consent_history(scan_events(spark, source))
    return replace_table(history, resolve_output_path(spark, output, "consent_history"))


def consent_snapshot_upsert(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    loads: Sequence[Shards] = DEFAULT_LOADS,
) -> DataFrame:
    """Upsert shards into the device consent snapshot, which persists beyond any lookback window.

    Each merge reads only its own shards and the target table. Loads may repeat, overlap or arrive
    out of order; an older choice never overwrites a newer one.
    """
    path = resolve_output_path(spark, output, "consent_snapshot")
    table = UpsertTable(spark, path, consent.SNAPSHOT_SCHEMA, ["user_pseudo_id"])
    for shards in loads:
        choices = consent.consent_choices(scan_events(spark, source, shards))
        table.merge(consent.current_consent(choices), consent.consent_changes)
    return table.read()


def events_without_consent(spark: SparkSession, source: str) -> DataFrame:
    """Report events collected while consent was unknown or declined."""
    return privacy.events_without_consent(scan_events(spark, source))


def session_consent_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Compute the daily share of sessions with a consent choice as of their first custom event."""
    return privacy.session_consent_coverage(scan_events(spark, source))


def pre_auth_user_id(spark: SparkSession, source: str) -> DataFrame:
    """Find builds that attach an account ID to events sent before sign-in."""
    return privacy.pre_auth_user_id(scan_events(spark, source))


def pii_in_params(spark: SparkSession, source: str) -> DataFrame:
    """Count email addresses, phone numbers and known PII keys in event parameters."""
    return pii.pii_in_params(scan_events(spark, source))


def pii_in_free_text(spark: SparkSession, source: str) -> DataFrame:
    """Count names, postal addresses and search text found under non-PII parameter keys."""
    return free_text.pii_in_free_text(scan_events(spark, source))


def help_centre_pii(spark: SparkSession, source: str) -> DataFrame:
    """Count free-text PII in help centre events, using CRM contacts and search logs as lookups."""
    contacts = CRM_CONTACTS.read(spark, source)
    searches = SEARCH_LOG.read(spark, source)
    events = HELP_EVENTS.read_checked(spark, source)
    return free_text.pii_in_free_text(events, free_text.known_texts(contacts, searches))
