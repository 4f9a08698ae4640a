"""Normalization of monitor results to a common schema for the findings feed."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.logic import first_match

URGENT_PRIORITIES = ("P0", "P1")

FINDING_COLUMNS = {
    "subject": "string",
    "event_date": "date",
    "platform": "string",
    "event_name": "string",
    "app_version": "string",
    "priority": "string",
    "alert_status": "string",
    "message": "string",
}


def _to_findings(results: DataFrame, **values: Any) -> DataFrame:
    """Convert urgent, non-OK results to the findings schema. ``values`` overrides input columns."""
    sources = {**{name: F.col(name) for name in results.columns}, **values}
    is_p0 = F.lit(sources["priority"]) == "P0"
    sources.setdefault("alert_status", first_match({"CRITICAL": is_p0}, "WARNING"))
    findings = results.select(
        *(
            F.lit(sources.get(name)).cast(dtype).alias(name)
            for name, dtype in FINDING_COLUMNS.items()
        )
    )
    return findings.filter(
        findings.priority.isin(*URGENT_PRIORITIES) & (findings.alert_status != "OK")
    )


def _format_message(template: str, *args: Column | str) -> Column:
    columns = (F.col(arg) if isinstance(arg, str) else arg for arg in args)
    return F.format_string(template, *(column.cast("string") for column in columns))


def from_alerts(alerts: DataFrame) -> DataFrame:
    """Build findings from daily check or rule catalog alerts."""
    message = _format_message("%s anomalies in %s events", "anomaly_count", "total")
    return _to_findings(alerts, subject=F.col("check_id"), message=message)


def from_volume_alerts(alerts: DataFrame) -> DataFrame:
    """Build findings from event volumes that deviate from their baseline."""
    message = _format_message(
        "%s events, %s expected (z=%s)", "daily_count", "rolling_avg_7d", "z_score"
    )
    return _to_findings(alerts, priority=F.col("event_priority"), message=message)


def from_privacy_rules(results: DataFrame) -> DataFrame:
    """Build findings from weekly privacy rule results, dated by the start of the week."""
    message = _format_message(
        "%s violations in %s examined that week", "violations", "total"
    )
    week_start = F.col("week_start")
    return _to_findings(
        results, subject=F.col("rule_id"), event_date=week_start, message=message
    )


def from_reconciliation(checks: DataFrame) -> DataFrame:
    """Build findings from failed backend reconciliation checks."""
    message = _format_message(
        "%s in the log, %s in the backend", "analytics_count", "backend_count"
    )
    return _to_findings(
        checks.filter(~F.col("passed")), subject=F.col("signal"), message=message
    )


def from_volume_drops(daily_volumes: DataFrame) -> DataFrame:
    """Build findings from days when payment volume dropped enough to require a P0 review."""
    message = _format_message(
        "%s payments, usually %s", "daily_count", F.round("baseline_avg", 1)
    )
    return _to_findings(
        daily_volumes.filter("p0_review"), priority="P0", message=message
    )


def from_revenue_streaks(streaks: DataFrame) -> DataFrame:
    """Build findings from sustained revenue discrepancies, dated by the start of the streak."""
    message = _format_message("revenue is off by %s over %s days", "gap_amount", "days")
    overrides = {"subject": F.col("currency"), "event_date": F.col("start_date")}
    return _to_findings(streaks, **overrides, priority="P0", message=message)


def from_test_traffic(traffic: DataFrame) -> DataFrame:
    """Build findings from debug and staging events in production."""
    message = _format_message("%s events from %s devices", "events", "devices")
    return _to_findings(
        traffic, subject=F.col("environment"), priority="P1", message=message
    )


def from_funnel(report: DataFrame) -> DataFrame:
    """Build findings from flagged segments of the claim funnel."""
    message = _format_message(
        "%s; %s of %s claims submitted", "alert_flag", "submitted", "started"
    )
    priority = F.substring("alert_flag", 1, 2)
    return _to_findings(
        report, subject=F.col("claim_type"), priority=priority, message=message
    )
