"""Tests for scorecards and audits against hand-calculated expected results."""

from datetime import date
from functools import partial

from eventwarden.plans import (
    live,
    privacy,
    releases,
    rules,
    scorecards,
    taxonomy,
    validation,
    volume,
)
from eventwarden.sources.shards import Shards
from tests.building import (
    YESTERDAY,
    days_ago,
    event,
    catalog_entry,
    micros_after_noon,
    required,
)
from tests.comparing import row_multiset, column, collect_by_key


def audit_finding(finding_id, event_name, platform, fix_version=None):
    return {
        "finding_id": finding_id,
        "event_name": event_name,
        "platform": platform,
        "fix_version": fix_version,
    }


def test_release_event_rates_show_doubled_and_dropped_events(run):
    events_by_version = {
        "4.9": ["logout", "x"],
        "4.10": ["logout", "logout"],
        "4.11": ["x"],
    }
    rows = [
        event(name, version=version, session_id=f"s{i}")
        for version, names in events_by_version.items()
        for i, name in enumerate(names)
    ]
    rollouts = [
        {"app_version": version, "rollout_micros": i}
        for i, version in enumerate(events_by_version)
    ]
    tables = {"event_catalog": [catalog_entry("logout")], "app_releases": rollouts}
    rates = run(releases.release_event_rates, rows, **tables)
    assert collect_by_key(rates, "app_version", *rates.columns[3:]) == {
        "4.9": (2, 1, 50.0, None, None),
        "4.10": (2, 2, 100.0, "4.9", 2.0),
        "4.11": (1, 0, 0.0, "4.10", 0.0),
    }


def test_scorecard_computes_metrics_per_period(run):
    before = date(2026, 2, 14)
    between = date(2026, 2, 15)
    rows = [
        event("payment_completed", day=before, transaction_id=key) for key in ("", "t")
    ]
    rows += [
        event("claim_submitted", day=before, claim_id=key, user_id="u")
        for key in "aaaaab"
    ]
    rows += [
        event("step_done", day=before),
        event("Bad", day=before),
        event("Worse", day=between),
    ]
    rows += [event("claim_submitted", claim_id="a", user_id="u")]
    scorecard = run(scorecards.before_after_scorecard, rows)
    assert collect_by_key(scorecard, "metric", "before_value", "after_value") == {
        "transaction_id_null_pct": (50.0, None),
        "user_id_null_pct": (25.0, 0.0),
        "claim_duplicate_pct": (400 / 6, 0.0),
        "noncompliant_names": (2.0, 0.0),
    }


def test_exposure_compares_versions_numerically(run):
    rows = [
        event("x", version=version, device=version)
        for version in ("4.9.1", "4.12.0", "4.x")
    ]
    rows += [event("x", on="ANDROID", version="3.99", device="")]
    findings = [
        audit_finding(1, "x", "iOS", "v4.12"),
        audit_finding(2, "x", "both", "TBD"),
    ]
    findings += [audit_finding(3, "y", "iOS")]
    assert set(
        row_multiset(run(scorecards.audit_exposure, rows, audit_findings=findings))
    ) == {
        (1, "x", 1, 1, 1, 1),
        (2, "x", 3, 0, 1, 2),
        (3, "y", 0, 0, 0, 0),
    }


def test_parity_coverage_counts_high_priority_cross_platform_events(run):
    catalog = [catalog_entry(name) for name in "abcd"] + [
        catalog_entry("g", deprecated=True)
    ]
    catalog += [catalog_entry("e", priority="P2"), catalog_entry("f", platforms="iOS")]
    rows = [event(name) for name in "abef"] + [
        event(name, on="android") for name in "aac"
    ]
    coverage = run(scorecards.event_parity_coverage, rows, event_catalog=catalog)
    assert collect_by_key(coverage, "event_name", *coverage.columns[2:]) == {
        "a": (1, 2, "both", 25.0),
        "b": (1, 0, "ios_only", 25.0),
        "c": (0, 1, "android_only", 25.0),
        "d": (0, 0, "neither", 25.0),
    }


def test_upload_coverage_counts_deprecated_event_name_separately(run):
    rows = [
        event("claim_submitted", claim_id=key, has_documents="true") for key in "aabcd"
    ]
    rows += [event("claim_submitted", claim_id="e", has_documents="false")]
    rows += [event("document_uploaded", claim_id=key) for key in "ae"]
    rows += [event("documentUploaded", claim_id=key) for key in "ab"]
    assert row_multiset(run(scorecards.upload_coverage, rows)) == {
        ("IOS", "4.13.0", 4, 1, 1, 25.0): 1
    }


def test_crm_match_rate_uses_exact_match_without_join_fanout(run):
    rows = [event("login_success", user_id=user) for user in ("u", "u", "U", "", None)]
    rates = run(
        scorecards.crm_match_rate, rows, crm_users=[{"user_id": user} for user in "uu"]
    )
    assert row_multiset(rates) == {(YESTERDAY, "IOS", 5, 3, 2, 40.0): 1}


def test_session_is_covered_by_any_consent_event_at_or_before_first_custom_event(run):
    sessions = (("early", 9), ("early", 11), ("tied", 10), ("", 0))
    rows = [event("logout", offset, session_id=session) for session, offset in sessions]
    rows += [
        event("consent_declined", 10),
        event("screen_view", session_id="automatic only"),
    ]
    assert row_multiset(run(privacy.session_consent_coverage, rows)) == {
        (YESTERDAY, "IOS", 2, 1, 50.0): 1
    }


def test_empty_user_id_counts_as_pre_auth_leak(run):
    rows = [event("login_started", user_id=user) for user in ("u", "", None)]
    rows += [
        event("login_started", uid="u"),
        event("signup_started"),
        event("logout", user_id="u"),
    ]
    leaks = run(privacy.pre_auth_user_id, rows)
    assert row_multiset(leaks) == {("login_started", "IOS", "4.13.0", 4, 2, 50.0): 1}


def test_consent_upsert_ignores_late_arriving_older_event(run):
    rows = [
        event("consent_granted", day=days_ago(2), consent_marketing="granted"),
        event("consent_declined", day=days_ago(9), shard=YESTERDAY),
        event("consent_granted", day=days_ago(2), device="tied"),
        event("consent_declined", day=days_ago(2), shard=YESTERDAY, device="tied"),
    ]
    loads = [Shards(day, day) for day in (days_ago(2), YESTERDAY)]
    assert set(
        row_multiset(run(partial(privacy.consent_snapshot_upsert, loads=loads), rows))
    ) == {
        ("d1", True, True, False, micros_after_noon(day=days_ago(2))),
        ("tied", False, False, False, micros_after_noon(day=days_ago(2))),
    }


def test_unapproved_events_are_flagged_by_name_or_platform(run):
    rows = [event("a", on="ios"), event("a", on="ANDROID"), event("os_update")]
    rows += [event("b", day=days_ago(3)), event("b", device="")]
    findings = run(
        taxonomy.unapproved_events,
        rows,
        event_catalog=[catalog_entry("a", platforms="iOS")],
    )
    assert set(row_multiset(findings)) == {
        ("a", "ANDROID", "wrong_platform", 1, 1, YESTERDAY, YESTERDAY),
        ("b", "IOS", "not_in_catalog", 2, 1, days_ago(3), YESTERDAY),
    }


def test_flags_malformed_deprecated_and_undocumented_param_names(run):
    rows = [event("x", userId="u", uid="u", extra=1, shared="s")] * 2
    rows += [event("app_open", shared="s")]
    violations = run(
        taxonomy.param_name_violations,
        rows,
        param_dictionary=[required(None, "shared")],
    )
    assert set(row_multiset(violations)) == {
        ("x", "userId", "not_snake_case", None, 2),
        ("x", "uid", "deprecated", "user_id", 2),
        ("x", "extra", "undocumented", None, 2),
        ("app_open", "shared", "undocumented", None, 1),
    }


def test_only_debug_and_staging_count_as_non_production(run):
    rows = [
        event("x", environment=name)
        for name in ("debug", "staging", "Debug", "production")
    ]
    rows += [event("claim_submitted", device="d2", environment="debug")]
    findings = run(taxonomy.non_production_events, rows)
    assert collect_by_key(findings, *findings.columns[3:]) == {
        "debug": (2, 2, 1),
        "staging": (1, 1, 0),
    }


def inconsistent_events():
    return [
        event("x", platform="ios", app_version="4.13.0"),
        event("x", platform="android", app_version=""),
        event("x", app_version="4.13") | {"device": {"operating_system": "Android"}},
        event("x") | {"device": None},
    ]


def test_envelope_consistency_ignores_nulls_but_flags_empty_strings(run):
    results = run(taxonomy.envelope_consistency, inconsistent_events())
    assert row_multiset(results) == {("IOS", "4.13.0", 4, 1, 1, 2): 1}


def test_timeliness_and_consistency_statuses_follow_thresholds(run):
    lags = [1] * 93 + [2, 400, -1]
    rows = [event("x", day=days_ago(1 + lag), shard=YESTERDAY) for lag in lags]
    results = run(rules.timeliness_consistency_rules, rows + inconsistent_events())
    assert collect_by_key(
        results, "check_id", "total", "anomaly_count", "alert_status"
    ) == {
        "T-01": (100, 2, "WARNING"),
        "T-02": (100, 1, "OK"),
        "CS-01": (2, 1, "CRITICAL"),
        "CS-02": (99, 1, "WARNING"),
        "CS-03": (3, 2, "CRITICAL"),
    }


def test_rapid_repeats_are_detected_by_time_gap_within_series(run):
    rows = [
        event("screen_view", offset, screen_name="home")
        for offset in (0, 0, 1, 31, 61.000001)
    ]
    rows += [
        event("screen_view", 2, screen_name="help"),
        event("screen_view", device="d2"),
    ]
    rows += [
        event("screen_view", device=""),
        event("claim_submitted"),
        event("claim_submitted"),
    ]
    rows += [event("screen_view", 0.5, device="d2", version="5.0")]
    assert set(row_multiset(run(volume.rapid_repeats, rows * 2))) == {
        ("screen_view", "IOS", "4.13.0", 7, 1, 2, 300 / 7, 1),
        ("screen_view", "IOS", "5.0", 1, 1, 0, 100.0, 1),
    }


def test_alerts_are_grouped_into_incidents_with_owner_and_known_findings(run):
    rows = [event("step_done", day=days_ago(age)) for age in (1, 1, 4)]
    rows += [event("claim_submitted", claim_id="c", user_id="u")]
    platforms = enumerate(["iOS", "both", "Android"])
    findings = [
        audit_finding(i, "claim_submitted", platform) for i, platform in platforms
    ]
    tables = {
        "event_catalog": [catalog_entry("claim_submitted")],
        "audit_findings": findings,
    }
    incidents = run(validation.alert_triage, rows, **tables)
    assert collect_by_key(incidents, "event_name", *incidents.columns[3:]) == {
        "step_done": ("P1", "WARNING", 2, 3, days_ago(4), YESTERDAY, None, 0),
        "claim_submitted_no_start": (
            "P0",
            "CRITICAL",
            1,
            1,
            YESTERDAY,
            YESTERDAY,
            "app",
            2,
        ),
    }


def test_pass_rate_weights_evaluations_equally(run):
    # Three rules apply to every event name. A fourth applies to logout, which fails it without a user_id.
    rows = [event("logout")] + [event("step_done")] * 50
    assert row_multiset(run(rules.rule_pass_rate, rows)) == {
        (YESTERDAY, 7, 5, 1, 1, 500 / 7, 2): 1
    }
    assert column(run(rules.rule_failures, rows), "check_id") == ["C-01", "CF-02"]
    assert column(
        run(partial(rules.rule_failures, rule_ids=["CF-02"]), rows), "total"
    ) == [50]


def test_streaming_qa_counts_failures_per_30_minute_window(run):
    rows = [event("x", kind="a"), event("x", 1799, kind="z"), event("x", 1800)]
    rows += [event("Old", 1800, kind="a"), event(None), event("os_update", kind="a")]
    counts = run(
        live.stream_payload_qa,
        rows,
        event_catalog=[catalog_entry("x"), catalog_entry("Old", deprecated=True)],
        param_dictionary=[required(None, "kind", allowed=["a"])],
    )
    assert set(row_multiset(counts)) == {
        (micros_after_noon(0), 4, 1, 0, 0, 0, 1),
        (micros_after_noon(1800), 2, 0, 1, 1, 1, 0),
    }
