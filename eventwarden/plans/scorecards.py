"""Tracking quality scorecards."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from eventwarden.operators import scorecards
from eventwarden.sources.shards import ALL_SHARDS, Shards, scan_events
from eventwarden.sources.tables import AUDIT_FINDINGS, CRM_USERS, EVENT_CATALOG


def before_after_scorecard(
    spark: SparkSession,
    source: str,
    *,
    before_start: date = date(2026, 2, 1),
    after_start: date = date(2026, 3, 2),
    days: int = 14,
) -> DataFrame:
    """Compare null rates, duplicate claims and invalid names before and after tracking fixes."""
    end_offset = timedelta(days=days - 1)
    before, after = (
        (start, start + end_offset) for start in (before_start, after_start)
    )
    return scorecards.before_after_scorecard(scan_events(spark, source), before, after)


def audit_exposure(
    spark: SparkSession, source: str, *, shards: Shards = ALL_SHARDS
) -> DataFrame:
    """Measure traffic from pre-fix and post-fix builds for each audit finding."""
    events = scan_events(spark, source, shards)
    return scorecards.audit_exposure(events, AUDIT_FINDINGS.read(spark, source))


def event_parity_coverage(
    spark: SparkSession, source: str, *, shards: Shards = ALL_SHARDS
) -> DataFrame:
    """Report the share of high-priority events received from both platforms, and any gaps."""
    events = scan_events(spark, source, shards)
    return scorecards.event_parity_coverage(events, EVENT_CATALOG.read(spark, source))


def upload_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of claims with documents that have an upload event, per build."""
    return scorecards.upload_coverage(scan_events(spark, source))


def crm_match_rate(
    spark: SparkSession, source: str, *, shards: Shards = ALL_SHARDS
) -> DataFrame:
    """Compute the daily share of logins whose account ID exists in the CRM."""
    events = scan_events(spark, source, shards)
    return scorecards.crm_match_rate(events, CRM_USERS.read(spark, source))
