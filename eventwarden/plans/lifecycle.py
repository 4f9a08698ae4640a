"""CRM jobs: identity stitching, attribution, abandonment scoring and audiences."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from eventwarden.operators import abandonment, audiences, identity, sessions
from eventwarden.plans.common import DEFAULT_RUN_DATE
from eventwarden.sources.scratch import resolve_output_path
from eventwarden.sources.shards import scan_events
from eventwarden.sources.sinks import publish_report
from eventwarden.sources.tables import CRM_USERS


def identity_stitching(spark: SparkSession, source: str) -> DataFrame:
    """Group devices linked by shared sign-ins for cross-device tracking."""
    return identity.identity_stitching(
        scan_events(spark, source), CRM_USERS.read(spark, source)
    )


def push_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each conversion to the last push campaign opened before it in the same session."""
    return sessions.push_attribution(scan_events(spark, source))


def claim_abandonment_model(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = 14,
) -> DataFrame:
    """Train an abandonment model on older claims; score those started in the last ``days`` days."""
    scoring_start_date = run_date - timedelta(days=days)
    return abandonment.score_abandonment(scan_events(spark, source), scoring_start_date)


def reengagement_audience(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish the consenting CRM accounts that match a re-engagement or onboarding trigger.

    Also reads the run date's open shard so that same-day consent withdrawals are honoured.
    """
    events = scan_events(spark, source)
    accounts = CRM_USERS.read(spark, source)
    audience = audiences.reengagement_audience(events, accounts, run_date)
    return publish_report(
        audience, resolve_output_path(spark, output, "reengagement_audience"), run_date
    )
