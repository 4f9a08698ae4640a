from pyspark.sql import functions as F

from eventwarden.functions.params import param
from eventwarden.operators import claim_funnel, funnels
from eventwarden.operators.events import exclude_versions
from eventwarden.operators.funnels import Stage
from eventwarden.plans import funnels as jobs
from tests.building import event, create_df
from tests.comparing import row_multiset, column, collect_by_key


def claim_events(claim_id, steps=(1, 2, 3, 4), upload=True, minutes=10, **event_kwargs):
    """Build the events for one claim, submitted after ``minutes`` (never, if None)."""
    event_kwargs = {"claim_id": claim_id, "user_id": "u", **event_kwargs}
    rows = [event("claim_started", **event_kwargs)]
    rows += [
        event("claim_step_completed", step, step_index=step, **event_kwargs)
        for step in steps
    ]
    if upload:
        rows.append(event("document_uploaded", 5, **event_kwargs))
    if minutes is not None:
        rows.append(event("claim_submitted", minutes * 60, **event_kwargs))
    return rows


def build_funnel_attempts(spark, *claims):
    return claim_funnel.funnel_attempts(
        create_df(spark, [row for rows in claims for row in rows])
    )


def test_exclude_versions_keeps_only_known_good_builds(spark):
    included = {
        ("ANDROID", "3.9"),
        ("ANDROID", "4.12"),
        ("ANDROID", "x.12"),
        ("IOS", None),
    }
    excluded = {("android", "4.11"), ("ANDROID", "4"), ("ANDROID", None), (None, "4.9")}
    rows = [
        event("x", on=platform, version=version)
        for platform, version in included | excluded
    ]
    assert (
        set(
            row_multiset(
                exclude_versions(create_df(spark, rows)), "platform", "app_info.version"
            )
        )
        == included
    )


def test_start_without_claim_id_is_not_matched_to_submission(spark):
    rows = [
        event("claim_started", user_id=""),
        event("claim_submitted", 60, user_id="u", claim_id="c"),
        event("claim_started", device="signed out"),
    ]
    report = claim_funnel.funnel_report(build_funnel_attempts(spark, rows))
    assert row_multiset(
        report, "claim_type", "started", "submitted", "p50_minutes", "alert_flag"
    ) == {
        ("unknown", 1, 0, None, "P0 — overall conversion below 55% (baseline 64%)"): 1
    }


def test_unordered_stages_can_convert_above_100_percent(spark):
    rates = claim_funnel.funnel_rates(
        build_funnel_attempts(spark, claim_events("a", [1, 2]), claim_events("b", [2]))
    )
    assert row_multiset(rates, "cvr_s1_to_s2", "cvr_s2_to_s3", "cvr_s3_to_s4") == {
        (200.0, 0.0, None): 1
    }


def test_duration_percentiles_are_not_interpolated(spark):
    claims = [
        claim_events(f"c{minutes}", minutes=minutes)
        for minutes in [*range(1, 11), None]
    ]
    durations = claim_funnel.funnel_durations(
        build_funnel_attempts(spark, *claims), by=["app_version"]
    )
    assert row_multiset(durations) == {("4.13.0", 3.0, 5.0, 9.0): 1}


def test_first_breached_threshold_sets_alert_flag(spark):
    segments = {
        "no step 3": claim_events("a", [1, 2], minutes=99, claim_type="no step 3"),
        "no step 4": claim_events("b", [1, 2, 3], claim_type="no step 4"),
        "slow": claim_events("c", minutes=45.1, claim_type="slow"),
        "rounds to the limit": claim_events(
            "d", minutes=45.04, claim_type="rounds to the limit"
        ),
    }
    report = claim_funnel.funnel_report(
        build_funnel_attempts(spark, *segments.values())
    )
    assert collect_by_key(report, "claim_type", "alert_flag") == {
        "no step 3": "P1 — step 2→3 drop-off below 72% (baseline 82%)",
        "no step 4": "P1 — step 3→4 drop-off below 74% (baseline 84%)",
        "slow": "P2 — p90 time-to-submit above 45 min (baseline 28 min)",
        "rounds to the limit": None,
    }


def test_funnel_report_is_sorted_by_priority_and_segment(spark, samples):
    report = jobs.funnel_report(spark, str(samples / "sf0.01")).collect()
    sort_keys = [
        ((row.alert_flag or "P9")[:2], row.platform or "", row.claim_type)
        for row in report
    ]
    assert sort_keys == sorted(sort_keys)


def test_one_bad_platform_fails_platform_and_overall_sanity_checks(spark):
    claims = [
        claim_events("a"),
        claim_events("b"),
        claim_events("c", minutes=None),
        claim_events("d", minutes=None, on=None),
    ]
    sanity = claim_funnel.funnel_sanity(build_funnel_attempts(spark, *claims))
    assert set(
        row_multiset(
            sanity, "scope", "platform", "overall_cvr", "no_p0_alert", "passed"
        )
    ) == {
        ("platform", "IOS", 66.7, True, True),
        ("platform", None, 0.0, False, False),
        ("all", None, 50.0, False, False),
    }


def test_ordered_funnel_uses_earliest_event_strictly_after_previous_stage(spark):
    timelines = {
        "in order": [("a", 0), ("b", 10), ("c", 30)],
        "repeated after an early one": [
            ("b", -5),
            ("a", 0),
            ("b", 20),
            ("b", 90),
            ("c", 15),
        ],
        "simultaneous": [("a", 0), ("b", 0), ("c", 1)],
        "never entered": [("b", 1), ("c", 2)],
    }
    rows = [
        event(name, offset, key=key)
        for key, steps in timelines.items()
        for name, offset in steps
    ]
    stages = [Stage(name, name) for name in "abc"]
    funnel = funnels.ordered_funnel(create_df(spark, rows), stages, param("key"))
    assert collect_by_key(funnel, "stage", "reached", "avg_seconds") == {
        1: (3, None),
        2: (2, 15),
        3: (1, 20),
    }


def test_funnel_attributes_entity_to_entry_platform(spark):
    rows = [
        event("b", -9, on="WEB"),
        event("a", 0, on="android"),
        event("a", 1, on="IOS"),
    ]
    stages = [Stage(name, name) for name in "ab"]
    funnel = funnels.unordered_funnel(
        create_df(spark, rows), stages, F.col("user_pseudo_id")
    )
    assert column(funnel, "platform") == ["ANDROID", "ANDROID"]


def test_payment_recovery_requires_completion_after_failure(spark):
    completed_at = {"recovered": 1, "simultaneous": 0, "": 1}
    rows = [event("payment_failed", session_id=session) for session in completed_at]
    rows += [
        event("payment_completed", offset, session_id=s)
        for s, offset in completed_at.items()
    ]
    funnel = funnels.payment_funnel(create_df(spark, rows))
    assert row_multiset(funnel, "sessions", "recovered", "completed_uninitiated") == {
        (2, 1, 2): 1
    }
