from datetime import date, timedelta
from decimal import Decimal

from eventwarden.operators import backend, reconciliation, releases
from eventwarden.plans import (
    reconciliation as reconciliation_jobs,
    releases as release_jobs,
)
from tests.building import (
    backend_payment,
    days_ago,
    event,
    create_df,
    micros_after_noon,
    write_tables,
)
from tests.comparing import row_multiset, column, collect_by_key


def paid(transaction, at=0, **details):
    return event("payment_completed", at, transaction_id=transaction, **details)


def payments_df(spark, rows):
    return create_df(spark, rows, "backend_payments")


def test_distinguishes_early_unsuccessful_and_unknown_conversions(spark):
    records = [
        backend_payment("early", 1),
        backend_payment("on time", 0),
        backend_payment("on time", 9),
        backend_payment("undated", None),
        backend_payment("undated", 0, status="failed"),
        *(
            backend_payment("unsuccessful", 5, status=s)
            for s in ("pending", "SUCCEEDED", None)
        ),
    ]
    outcomes = backend.backend_outcomes(payments_df(spark, records))
    events = create_df(
        spark, map(paid, ["early", "on time", "undated", "unsuccessful", "new"])
    )
    early = backend.fired_before_confirmation(events, outcomes)
    unsuccessful = backend.fired_without_success(events, outcomes)
    assert collect_by_key(early, "business_key", "early_micros") == {"early": 1_000_000}
    assert column(unsuccessful, "backend_statuses") == ["SUCCEEDED,pending"]
    assert column(backend.unknown_business_ids(events, outcomes), "business_id") == [
        "new"
    ]


def test_minor_unit_amounts_are_99_to_101_times_first_successful_payment(spark):
    records = [
        backend_payment("t", 0, amount=Decimal(10)),
        backend_payment("t", 0),
        backend_payment("t", 1),
    ]
    events = create_df(
        spark, [paid("t", amount=amount) for amount in (989.99, 990, 1010.0, 1010.01)]
    )
    findings = backend.minor_unit_amounts(events, payments_df(spark, records))
    assert sorted(column(findings, "event_amount")) == [990, 1010]


def test_gap_equal_to_threshold_fails(spark):
    records = [backend_payment(f"t{i}", 0) for i in range(100)]
    rows = [paid(f"t{i}") for i in range(1, 101)] + [paid(""), paid("t1")]
    rows.append(paid("t1", day=days_ago(2)))
    outcomes = backend.backend_outcomes(payments_df(spark, records))
    results = reconciliation.reconciliation_checks(create_df(spark, rows), outcomes)
    assert set(
        row_multiset(results, "signal", "event_date", "value_pct", "priority")
    ) == {
        ("payment_count", days_ago(1), 2.0, "P0"),
        ("transaction_match", days_ago(1), 99.0, "P0"),
        ("payment_count", days_ago(2), None, "P0"),
        ("transaction_match", days_ago(2), 100.0, None),
    }


def test_gap_causes_account_for_entire_count_gap(spark, unruly):
    causes = reconciliation_jobs.count_gap_causes(spark, unruly)
    overcount_expr = "redelivered + missing_key + fired_again + unknown + unconfirmed + confirmed_other_day"
    reconciled_expr = (
        f"analytics_count - ({overcount_expr}) + logged_other_day + never_logged"
    )
    assert causes.filter(f"{reconciled_expr} <> backend_count").isEmpty()

    count_checks = reconciliation_jobs.reconciliation_checks(spark, unruly).filter(
        "signal LIKE '%count'"
    )
    columns = ("event_date", "analytics_count", "backend_count")
    assert row_multiset(causes, *columns) == row_multiset(count_checks, *columns)


def test_streak_requires_three_consecutive_days_strictly_above_two_percent(spark):
    logged_amounts = [103, 103, 102, 103, 97, 103, None, 103, 103]
    start_date = date(2026, 2, 24)
    daily_amounts = {
        start_date + timedelta(days=n): amount
        for n, amount in enumerate(logged_amounts)
        if amount
    }
    events = create_df(
        spark,
        [
            paid(str(day), day=day, amount=amount)
            for day, amount in daily_amounts.items()
        ],
    )
    records = [
        backend_payment(str(day), 0, day=day, amount=Decimal(100))
        for day in daily_amounts
    ]
    gaps = reconciliation.revenue_gap(events, payments_df(spark, records))
    assert row_multiset(reconciliation.revenue_gap_streaks(gaps)) == {
        (None, date(2026, 2, 27), date(2026, 3, 1), 3, Decimal(9)): 1
    }


def test_post_release_checks_cover_exactly_first_48_hours(spark):
    two_days, thirty_days = 48 * 3600, 720 * 3600
    rows = [
        event("x", offset, environment="debug")
        for offset in (-thirty_days - 1, 0, two_days)
    ]
    rows += [
        event("x", offset, on="ANDROID") for offset in (-thirty_days, two_days - 1e-6)
    ]
    rows.append(event("x", -1e-6, version="older"))
    app_releases = create_df(
        spark,
        [{"app_version": "4.13.0", "rollout_micros": micros_after_noon()}],
        "app_releases",
    )
    results = releases.post_release_checks(create_df(spark, rows), app_releases)
    results_by_check = collect_by_key(results, "check_name", "observed", "passed")
    assert results_by_check.pop("debug_events") == (1.0, False)
    assert list(results_by_check.values()) == [(0.0, True)] * 5


def test_conversion_events_are_signed_off_independently(spark, tmp_path):
    rows = [
        event("consent_granted", -60, on=platform) for platform in ("IOS", "ANDROID")
    ]
    rows += [
        paid("t", 9, user_id="u"),
        event("claim_submitted", 9, on="ANDROID", user_id="u"),
    ]
    source = write_tables(
        tmp_path,
        app_events=rows,
        backend_payments=[backend_payment("t", 8)],
        app_releases=[{"app_version": "4.13.0", "rollout_micros": micros_after_noon()}],
    )
    signoff = release_jobs.event_signoff(spark, source, versions=["4.13.0"])
    assert collect_by_key(
        signoff, "event_name", "consent_ok", "release_ok", "signed_off"
    ) == {
        "payment_completed": (True, True, True),
        "claim_submitted": (True, False, False),
    }
