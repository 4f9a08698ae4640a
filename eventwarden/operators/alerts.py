"""The alert schema shared by checks and rules, plus alert ranking, triage and SLA tracking."""

from __future__ import annotations

from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.dates import streak_id
from eventwarden.functions.logic import first_match, label_sort_key, translate
from eventwarden.vocabulary import CLAIM, PAYMENT, PRIORITIES, STATUSES

ALERT_COLUMNS = {
    "check_id": "string",
    "event_date": "date",
    "platform": "string",
    "event_name": "string",
    "app_version": "string",
    "priority": "string",
    "total": "bigint",
    "anomaly_count": "bigint",
    "anomaly_rate_pct": "double",
    "alert_status": "string",
}
ALERT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ALERT_COLUMNS.items()
)

# Platform value for alerts that compare the two platforms.
BOTH_PLATFORMS = "IOS+ANDROID"

# Event names used to report conversions that have no start event.
ORPHAN_LABELS = {
    PAYMENT: "payment_completed_no_initiation",
    CLAIM: "claim_submitted_no_start",
}

# Keys that group alerts into an incident, and the resolution SLA in days for each priority.
INCIDENT_KEYS = ("check_id", "event_name", "platform", "priority")
SLA_DAYS = {"P0": 1, "P1": 7}


def as_alerts(findings: DataFrame, *leading_cols: str, **overrides: Any) -> DataFrame:
    """Project findings onto the alert schema, preceded by any ``leading_cols``.

    Each alert column comes from ``overrides``, falling back to the ``findings`` column of the same
    name and then to null.
    """
    columns = {**{name: F.col(name) for name in findings.columns}, **overrides}
    return findings.select(
        *leading_cols,
        *(
            F.lit(columns.get(name)).cast(dtype).alias(name)
            for name, dtype in ALERT_COLUMNS.items()
        ),
    )


def rank_alerts(alerts: DataFrame) -> DataFrame:
    """Sort alerts for on-call review: by status, then priority, then newest first."""
    return alerts.orderBy(
        label_sort_key("alert_status", STATUSES),
        label_sort_key("priority", PRIORITIES),
        F.desc("event_date"),
    )


def triage_alerts(
    alerts: DataFrame, catalog: DataFrame, findings: DataFrame
) -> DataFrame:
    """Aggregate alerts into one incident per check, event, platform and priority.

    Each incident includes the team that owns the event and the number of existing audit findings
    for that event and platform, so that a known issue is not investigated twice.
    """
    any_critical = F.bool_or(F.col("alert_status") == "CRITICAL")
    incidents = alerts.groupBy(*INCIDENT_KEYS).agg(
        first_match({"CRITICAL": any_critical}, "WARNING").alias("alert_status"),
        F.count("*").alias("alerts"),
        F.sum("anomaly_count").alias("anomaly_count"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    source_event = translate(
        "event_name", {label: name for name, label in ORPHAN_LABELS.items()}
    )
    owners = catalog.select(F.col("event_name").alias("subject"), "owner_team")
    finding_counts = findings.groupBy(
        F.col("event_name").alias("found_on"), F.col("platform").alias("found_for")
    ).count()
    join_condition = (F.col("found_on") == F.col("subject")) & (
        (F.col("found_for") == "both")
        | (F.col("platform") == BOTH_PLATFORMS)
        | (F.upper("found_for") == F.upper("platform"))
    )
    return (
        incidents.withColumn("subject", F.coalesce(source_event, "event_name"))
        .join(owners, "subject", "left")
        .join(finding_counts, join_condition, "left")
        .groupBy(*incidents.columns, "owner_team")
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("known_findings"))
    )


def incident_durations(alerts: DataFrame, run_date: date) -> DataFrame:
    """Return each incident's streaks of consecutive alert dates and whether they breach the SLA.

    Dates repeated by overlapping lookback windows are deduplicated, so ``alerts`` may span any
    number of runs. An incident is open if it extends to the last complete day.
    """
    duration_days = F.count("*")
    return (
        alerts.select(*INCIDENT_KEYS, "event_date")
        .filter(F.col("event_date") <= run_date)
        .distinct()
        .withColumn("streak", streak_id("event_date", INCIDENT_KEYS))
        .groupBy(*INCIDENT_KEYS, "streak")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            duration_days.alias("days"),
            (F.max("event_date") >= run_date - timedelta(days=1)).alias("is_open"),
            (duration_days > translate("priority", SLA_DAYS)).alias("is_overdue"),
        )
        .drop("streak")
    )
