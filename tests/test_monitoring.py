"""Tests for the daily monitoring run and the tracking audit."""

from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest

from eventwarden.functions.dates import midnight_micros
from eventwarden.plans import funnels, monitoring, rules, validation
from eventwarden.plans.sql import build_query
from eventwarden.sources.shards import PLATFORM_SETTING
from tests.building import (
    RUN_DATE,
    backend_claim,
    days_ago,
    param_entry,
    event,
    catalog_entry,
    required,
    write_tables,
)
from tests.comparing import row_multiset, column, run_sql

# For each monitor: its findings' subject, date, platform, event, version, priority and status.
ALERT_COLUMNS = (
    "check_id, event_date, platform, event_name, app_version, priority, alert_status"
)
FINDINGS = {
    "validation_suite": ALERT_COLUMNS,
    "rule_catalog_run": ALERT_COLUMNS,
    "volume_alerts": "NULL, event_date, platform, event_name, NULL, event_priority, alert_status",
    "privacy_rules": "rule_id, week_start, NULL, NULL, NULL, priority, alert_status",
    "reconciliation_checks": "signal, event_date, NULL, NULL, NULL, priority, NULL",
    "payment_volume_drop": "NULL, event_date, NULL, NULL, NULL, if(p0_review, 'P0', NULL), NULL",
    "revenue_gap_streaks": "currency, start_date, NULL, NULL, NULL, 'P0', NULL",
    "non_production_events": "environment, event_date, platform, NULL, app_version, 'P1', NULL",
    "funnel_report": "claim_type, NULL, platform, NULL, NULL, left(alert_flag, 2), NULL",
}
DEFAULT_STATUS = {"P0": "CRITICAL", "P1": "WARNING"}


def test_feed_contains_high_priority_findings_from_all_monitors_as_of_run_date(
    spark, unruly, tmp_path, output
):
    def read_rows(table):
        return pq.read_table(f"{unruly}/{table}.parquet").to_pylist()

    def read_rows_before_cutoff(table):
        cutoff_micros = midnight_micros(RUN_DATE)
        return [
            row
            for row in read_rows(table)
            if (row["confirmed_micros"] or 0) < cutoff_micros
        ]

    snapshot_source = write_tables(
        tmp_path,
        app_events=[
            row for row in read_rows("app_events") if row["shard_date"] < RUN_DATE
        ],
        backend_payments=read_rows_before_cutoff("backend_payments"),
        backend_claims=read_rows_before_cutoff("backend_claims"),
    )
    expected = Counter(
        (RUN_DATE, monitor, *dimensions, priority, status or DEFAULT_STATUS[priority])
        for monitor, columns in FINDINGS.items()
        for *dimensions, priority, status in run_sql(
            snapshot_source, f"SELECT {columns} FROM ({build_query(monitor)})"
        )[1]
        if priority in DEFAULT_STATUS and status != "OK"
    )
    feed = monitoring.daily_monitoring_run(spark, unruly, output=output)
    assert (
        row_multiset(feed.filter("message RLIKE '[0-9]'").drop("message")) == expected
    )
    assert {finding[1] for finding in expected} == set(FINDINGS)
    for priority in DEFAULT_STATUS:
        priority_feed = spark.read.parquet(
            f"{output}/monitoring_feed_{priority.lower()}"
        )
        assert row_multiset(priority_feed, *feed.columns) == row_multiset(
            feed.filter(feed.priority == priority)
        )


def test_monitors_share_event_log_scans(run, rows_read):
    names = [
        "payment_completed",
        "claim_started",
        "consent_granted",
        *["screen_view"] * 97,
    ]
    rows = [event(name, offset, user_id="u") for offset, name in enumerate(names * 20)]
    assert run(monitoring.daily_monitoring_run, rows).collect()
    assert len(rows) < rows_read() < 7 * len(rows)


def test_feed_counts_duplicates_and_nulls_and_uses_first_param_entry(run):
    null_fields = dict.fromkeys(("user_pseudo_id", "platform", "app_info"))
    rows = [
        event(None, day=days_ago(90), environment="debug") | null_fields,
        event(
            "x", entries=[None, param_entry("environment", None)], environment="debug"
        ),
        event("claim_submitted") | null_fields | {"event_params": None},
        event("consent_updated", device=""),
        event("onboarding_step_completed", day=days_ago(90), step_index=1),
    ]
    findings = row_multiset(
        run(monitoring.daily_monitoring_run, rows * 2), "subject", "message"
    )
    expected = {
        ("debug", "2 events from 0 devices"): 1,
        ("CHECK_02_DUPLICATE_CONVERSIONS", "2 anomalies in 2 events"): 1,
        ("CHECK_05_SEQUENCE_INTEGRITY", "2 anomalies in 2 events"): 1,
        ("P-04", "2 violations in 2 examined that week"): 1,
        ("U-03", "1 anomalies in 2 events"): 1,
    }
    subjects = {subject for subject, _ in expected}
    assert {
        key: count for key, count in findings.items() if key[0] in subjects
    } == expected


def test_empty_log_produces_empty_feed(run):
    assert run(monitoring.daily_monitoring_run, []).isEmpty()


def test_rerun_overwrites_only_its_run_date_using_requested_platform_column(
    spark, tmp_path, output
):
    rows = [
        event("step_done", day=days_ago(5), environment="debug") | {"platform": "?"}
    ]
    source = write_tables(tmp_path, app_events=rows)
    run_monitoring = partial(monitoring.daily_monitoring_run, spark, source)
    run_monitoring(output=output, run_date=days_ago(1))
    run_monitoring(output=output)
    run_monitoring(output=output, platform_column="device.operating_system")
    stored = spark.read.parquet(f"{output}/monitoring_feed").dropna(subset="platform")
    assert row_multiset(stored, "run_date", "platform") == {
        (days_ago(1), "?"): 3,
        (RUN_DATE, "IOS"): 3,
    }


@pytest.mark.parametrize("job", [validation.alert_feed, validation.incident_durations])
def test_reports_populate_alert_history_using_requested_platform_column(
    spark, run, output, job
):
    rows = [event("login_success") | {"platform": None}]
    run(partial(job, output=output, platform_column="device.operating_system"), rows)
    assert column(spark.read.parquet(f"{output}/alert_history"), "platform") == ["IOS"]


@pytest.mark.parametrize(
    "job",
    [
        validation.check_null_identifiers,
        funnels.funnel_attempts,
        rules.conformity_rules,
    ],
)
def test_platform_setting_applies_across_jobs(run, configure, job):
    configure({PLATFORM_SETTING: "device.operating_system"})
    rows = [event("claim_started", user_id="") | {"platform": None}]
    assert set(column(run(job, rows), "platform")) == {"IOS"}


def test_audit_reports_each_issue_and_its_fix_version(run):
    def make_claim_event(
        claim_id, version, offset=10, name="claim_submitted", **overrides
    ):
        return event(
            name,
            offset,
            version=version,
            **{"claim_id": claim_id, "user_id": "u", **overrides},
        )

    rows = [
        event("consent_granted", -60),
        make_claim_event("old", "4.9", name="submit_claim"),
    ]
    rows += [
        make_claim_event("twice", "4.9"),
        make_claim_event("twice", "4.10", 11),
        make_claim_event("early", "unreleased", -1),
    ]
    rows += [
        make_claim_event("unasked", "4.12", device="d2"),
        make_claim_event("anonymous", "4.11", user_id=""),
    ]
    rows += [make_claim_event(f"sound {i}", "4.11") for i in range(99)]
    audit_log = run(
        monitoring.tracking_audit,
        rows * 2,
        event_catalog=[
            catalog_entry("claim_submitted", owner_team="claims"),
            catalog_entry(
                "submit_claim", deprecated=True, replaced_by="claim_submitted"
            ),
            catalog_entry("consent_granted", platforms="iOS"),
        ],
        param_dictionary=[required("claim_submitted", "user_id")],
        backend_claims=[backend_claim("early", 0)],
        app_releases=[
            {"app_version": f"4.{n}", "rollout_micros": n} for n in range(9, 14)
        ],
    )
    assert set(
        row_multiset(
            audit_log.filter("owner_team = 'claims'").drop("event_name", "owner_team")
        )
    ) == {
        ("IOS", "naming_inconsistency", "P1", 105, 1, "4.9", "4.10"),
        ("IOS", "event_duplication", "P1", 105, 1, "4.10", "4.11"),
        ("IOS", "missing_parameter", "P1", 105, 1, None, None),
        ("IOS", "trigger_timing", "P1", 105, 1, None, None),
        ("IOS", "pre_consent_tracking", "P0", 105, 1, "4.12", None),
        ("ANDROID", "missing_implementation", "P1", 0, 0, None, None),
    }
    assert row_multiset(
        audit_log.filter("owner_team = 'app'"), "issue_type", "severity"
    ) == {("approved", "P2"): 1}
