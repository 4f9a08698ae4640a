"""Daily monitoring and tracking audit jobs, which combine checks from the other jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventwarden.functions.dates import midnight_micros
from eventwarden.functions.events import has_event_name
from eventwarden.functions.params import filter_params
from eventwarden.operators import (
    audit,
    checks,
    claim_funnel,
    conformance,
    findings,
    privacy,
    reconciliation,
    rules,
    volume,
)
from eventwarden.operators.alerts import rank_alerts
from eventwarden.operators.backend import backend_outcomes
from eventwarden.operators.fences import with_shuffle_reuse
from eventwarden.operators.keyed import union_by_name
from eventwarden.operators.trust import is_non_production
from eventwarden.plans.common import DEFAULT_RUN_DATE, read_outcomes
from eventwarden.plans.funnels import LOOKBACK_DAYS as FUNNEL_DAYS
from eventwarden.plans.volume import LOOKBACK_DAYS as VOLUME_DAYS
from eventwarden.sizing import bounded_tasks
from eventwarden.sources.scratch import materialize, resolve_output_path
from eventwarden.sources.shards import Shards, scan_events
from eventwarden.sources.sinks import publish_report, replace_table
from eventwarden.sources.tables import (
    APP_RELEASES,
    BACKEND_CLAIMS,
    BACKEND_PAYMENTS,
    EVENT_CATALOG,
    PARAM_DICTIONARY,
)
from eventwarden.vocabulary import (
    BUSINESS_KEYS,
    CONSENT_EVENTS,
    CONVERSIONS,
    OPENING_EVENTS,
)

# Must list every parameter that monitors read from the extract; unlisted ones read as null.
EXTRACT_PARAMS = (
    *BUSINESS_KEYS.values(),
    "amount",
    "currency",
    "step_index",
    "consent_source",
    "environment",
)


def _extract_monitored_events(
    events: DataFrame, unique_rules: Sequence[rules.UniqueRule], run_date: date
) -> DataFrame:
    """Filter the event log to the subset needed by monitors that check only a few event types."""
    event_names = {
        *CONVERSIONS,
        *CONSENT_EVENTS,
        *(rule.event for rule in unique_rules),
    }
    is_recent = (
        F.col("shard_date") >= Shards.before(run_date, checks.SEQUENCE_DAYS).first
    )
    is_flow_start = has_event_name(*OPENING_EVENTS.values()) & is_recent
    filtered = events.filter(
        has_event_name(*sorted(event_names)) | is_flow_start | is_non_production()
    )
    return filtered.withColumn("event_params", filter_params(*EXTRACT_PARAMS)).drop(
        "device"
    )


def _all_findings(
    events: DataFrame, payments: DataFrame, claims: DataFrame, run_date: date
) -> DataFrame:
    """Union all monitor findings. Most share two event log scans: volume counts and an extract."""
    catalog = rules.rule_catalog()
    row_rules = [rule for rule in catalog if isinstance(rule, rules.RowRule)]
    unique_rules = [rule for rule in catalog if isinstance(rule, rules.UniqueRule)]
    volumes = with_shuffle_reuse(checks.shard_volumes(events))
    extract = materialize(_extract_monitored_events(events, unique_rules, run_date))

    alerts = checks.run_checks(events, [run_date], volumes=volumes, flows=extract)
    rule_results = [
        rules.evaluate_rules(events, row_rules),
        rules.evaluate_rules(extract, unique_rules),
    ]
    privacy_results = privacy.privacy_rules(events, consent_events=extract)
    recent_volumes = Shards.before(run_date, VOLUME_DAYS).of(volumes)
    daily_volumes = volume.daily_volume(
        recent_volumes, exclude=volume.UNMONITORED_EVENTS, counted=True
    )
    zscores = volume.volume_zscores(daily_volumes, run_date)
    volume_drops = volume.volume_drop(
        volumes, Shards.before(run_date).last, counted=True
    )
    reconciled = reconciliation.reconciliation_checks(
        extract, backend_outcomes(payments, claims)
    )
    revenue_gaps = reconciliation.revenue_gap(extract, payments, ["day"])
    gap_streaks = reconciliation.revenue_gap_streaks(revenue_gaps)
    test_traffic = conformance.non_production_events(extract)
    attempts = claim_funnel.funnel_attempts(
        Shards.before(run_date, FUNNEL_DAYS).of(events)
    )
    by_monitor = {
        "validation_suite": findings.from_alerts(alerts),
        "rule_catalog_run": findings.from_alerts(union_by_name(rule_results)),
        "volume_alerts": findings.from_volume_alerts(zscores),
        "privacy_rules": findings.from_privacy_rules(privacy_results),
        "reconciliation_checks": findings.from_reconciliation(reconciled),
        "payment_volume_drop": findings.from_volume_drops(volume_drops),
        "revenue_gap_streaks": findings.from_revenue_streaks(gap_streaks),
        "non_production_events": findings.from_test_traffic(test_traffic),
        "funnel_report": findings.from_funnel(claim_funnel.funnel_report(attempts)),
    }
    labelled_dfs = (
        df.select(F.lit(name).alias("monitor"), "*") for name, df in by_monitor.items()
    )
    return union_by_name(labelled_dfs)


def daily_monitoring_run(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    platform_column: str | None = None,
) -> DataFrame:
    """Run all monitors, publish P0 and P1 findings as one feed and return it most urgent first.

    Only data available before ``run_date`` is used, so reruns produce the same feed. A separate
    feed is also published for each priority, for on-call responders who are paged only for P0
    findings.
    """
    events = scan_events(spark, source, Shards.before(run_date), platform_column)
    confirmed_at = F.col("confirmed_micros")
    as_of_filter = confirmed_at.isNull() | (confirmed_at < midnight_micros(run_date))
    payments = BACKEND_PAYMENTS.read(spark, source).filter(as_of_filter)
    claims = BACKEND_CLAIMS.read(spark, source).filter(as_of_filter)

    with bounded_tasks(spark):
        findings_df = _all_findings(events, payments, claims, run_date)
        feed = publish_report(
            findings_df, resolve_output_path(spark, output, "monitoring_feed"), run_date
        )
    for priority in findings.URGENT_PRIORITIES:
        path = resolve_output_path(spark, output, f"monitoring_feed_{priority.lower()}")
        publish_report(feed.filter(F.col("priority") == priority), path, run_date)
    return rank_alerts(feed.select(F.lit(run_date).alias("run_date"), "*"))


def tracking_audit(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    affected_above_pct: float = 1,
) -> DataFrame:
    """Rebuild the audit log of issues per event and platform, with severity, owner and fix."""
    audit_log = audit.tracking_audit(
        scan_events(spark, source),
        EVENT_CATALOG.read(spark, source),
        PARAM_DICTIONARY.read(spark, source),
        read_outcomes(spark, source),
        APP_RELEASES.read(spark, source),
        affected_above_pct,
    )
    return replace_table(
        audit_log, resolve_output_path(spark, output, "tracking_audit")
    )
