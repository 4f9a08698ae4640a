from eventwarden.operators import checks
from eventwarden.operators.alerts import incident_durations
from eventwarden.plans import validation
from tests.building import RUN_DATE, days_ago, event, create_df, write_tables
from tests.comparing import row_multiset, column, collect_by_key

FINDING_COLUMNS = ("total", "anomaly_count", "anomaly_rate_pct", "alert_status")


def run(spark, check, rows):
    return check(create_df(spark, rows), [RUN_DATE])


def run_on_volumes(spark, check, rows):
    return check(checks.shard_volumes(create_df(spark, rows)), [RUN_DATE])


def test_valid_data_raises_no_alerts(spark):
    rows = [
        event("purchase_initiated", 0, user_id="u"),
        event("payment_completed", 1, user_id="u", transaction_id="t"),
    ]
    assert run(spark, checks.run_checks, rows).isEmpty()


def test_conversion_missing_both_identifiers_counts_as_two_anomalies(spark):
    alerts = run(
        spark, checks.check_null_identifiers, [event("payment_completed", user_id="")]
    )
    assert row_multiset(alerts, "priority", *FINDING_COLUMNS) == {
        ("P0", 1, 2, 200.0, "CRITICAL"): 1
    }


def test_p1_null_rate_is_critical_only_above_three_percent(spark):
    rows = [
        event("logout", version=version, user_id="u" if i >= null_count else None)
        for version, null_count in (("at", 3), ("above", 4))
        for i in range(100)
    ]
    alerts = run(spark, checks.check_null_identifiers, rows)
    assert collect_by_key(alerts, "app_version", "alert_status") == {
        "at": "WARNING",
        "above": "CRITICAL",
    }


def test_lookback_filters_by_shard_date_and_reports_event_date(spark):
    rows = [
        event("logout", day=days_ago(age + 100), shard=days_ago(age))
        for age in (0, 1, 14, 15)
    ]
    alerts = run(spark, checks.check_null_identifiers, rows)
    assert set(column(alerts, "event_date")) == {days_ago(101), days_ago(114)}


def test_null_keys_are_duplicates_but_repeats_on_another_day_are_not(spark):
    rows = [
        event("payment_completed", transaction_id=key) for key in ("a", "a", "", None)
    ]
    rows.append(event("payment_completed", day=days_ago(2), transaction_id="a"))
    alerts = run(spark, checks.check_duplicate_conversions, rows)
    assert row_multiset(alerts, *FINDING_COLUMNS) == {(4, 2, 50.0, "CRITICAL"): 1}


def test_flags_deprecated_and_malformed_event_names(spark):
    invalid_names = {"step_done", "Pay-Now", "déclaré", "logout\n"}
    rows = [event(name) for name in [*invalid_names, "9_lives", "", None]]
    assert (
        set(column(run_on_volumes(spark, checks.check_naming, rows), "event_name"))
        == invalid_names
    )


def test_platform_parity_thresholds_outages_and_minimum_volume(spark):
    # Event counts: (baseline iOS, baseline Android, recent iOS, recent Android).
    volumes = {
        "at_30": (300, 300, 65, 50),
        "at_40": (300, 300, 70, 50),
        "at_50": (300, 300, 75, 50),
        "at_60": (300, 300, 80, 50),
        "android_silent": (300, 300, 70, 0),
        "ios_silent": (300, 300, 0, 50),
        "both_silent": (300, 300, 0, 0),
        "too_rare": (100, 100, 80, 5),
        "never_on_android": (300, 0, 5, 80),
    }
    day_platform_pairs = [
        (days_ago(8), "IOS"),
        (days_ago(37), "android"),
        (days_ago(7), "iOS"),
    ]
    day_platform_pairs.append((days_ago(1), "ANDROID"))
    rows = [
        event(name, day=day, on=platform)
        for name, counts in volumes.items()
        for (day, platform), count in zip(day_platform_pairs, counts, strict=True)
        for _ in range(count)
    ]
    alerts = run_on_volumes(spark, checks.check_platform_parity, rows)
    assert collect_by_key(alerts, "event_name", *FINDING_COLUMNS) == {
        "at_40": (120, 20, 40.0, "WARNING"),
        "at_50": (125, 25, 50.0, "WARNING"),
        "at_60": (130, 30, 60.0, "CRITICAL"),
        "android_silent": (70, 70, None, "CRITICAL"),
        "ios_silent": (50, 50, 100.0, "CRITICAL"),
    }


def test_start_event_must_be_strictly_earlier_on_same_device_and_day(spark):
    start_offsets = {
        "just before": -1e-6,
        "simultaneous": 0,
        "day before": -13 * 3600,
        "": -1,
        None: -1,
    }
    rows = []
    for device, offset in start_offsets.items():
        rows.append(event("claim_started", offset, device=device))
        rows.append(event("claim_submitted", device=device, on=str(device)))
    alerts = run(spark, checks.check_sequence, rows)
    assert collect_by_key(alerts, "platform", "total") == {
        "simultaneous": 1,
        "day before": 1,
        "None": 1,
    }


def test_suite_sorts_alerts_by_status_priority_and_recency(spark, samples):
    alerts = validation.validation_suite(spark, str(samples / "sf0.01")).collect()
    sort_keys = [
        (row.alert_status, row.priority, RUN_DATE - row.event_date) for row in alerts
    ]
    assert sort_keys == sorted(sort_keys)
    assert len({row.check_id for row in alerts}) == 5


def test_incident_closes_after_alert_free_day_and_p0_is_overdue_on_second_day(spark):
    rows = [event("login_success", day=days_ago(age)) for age in (1, 3, 3, 4)]
    alerts = checks.check_null_identifiers(
        create_df(spark, rows), [days_ago(1), RUN_DATE]
    )
    durations = incident_durations(alerts, RUN_DATE)
    assert collect_by_key(durations, "first_date", "days", "is_open", "is_overdue") == {
        days_ago(4): (2, False, True),
        days_ago(1): (1, True, False),
    }


def test_suite_supports_device_os_as_platform_column(spark, tmp_path):
    row = {**event("step_done", on="Android"), "platform": None}
    source = write_tables(tmp_path, app_events=[row])
    alerts = validation.validation_suite(
        spark, source, platform_column="device.operating_system"
    )
    assert column(alerts, "platform") == ["Android"]
