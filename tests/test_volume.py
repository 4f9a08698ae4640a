import pytest

from eventwarden.operators import volume
from eventwarden.plans import volume as jobs
from tests.building import RUN_DATE, YESTERDAY, days_ago, event, create_df
from tests.comparing import collect_by_key

BASELINE_WEEK = [100, 110, 90, 100, 110, 90, 100]


def score_last_day(spark, daily_counts_by_event, **options):
    """Return volume z-scores for the last day of each event's daily counts."""
    rows = [
        (days_ago(len(counts) - index), "IOS", name, count)
        for name, counts in daily_counts_by_event.items()
        for index, count in enumerate(counts)
        if count
    ]
    schema = "event_date date, platform string, event_name string, daily_count bigint"
    return volume.volume_zscores(
        spark.createDataFrame(rows, schema), RUN_DATE, days=1, **options
    )


def test_z_scores_statuses_and_directions(spark):
    scores = score_last_day(
        spark,
        {
            "spike": [*BASELINE_WEEK, 130],
            "drop": [*BASELINE_WEEK, 80],
            "gap_skipped": [5000, *BASELINE_WEEK, 0, 0, 80],
            "exactly_two": [110, 90, 120],
            "flat": [10**11] * 7 + [1],
            "below_floor": [99, 98, 100, 5],
        },
    )
    assert collect_by_key(
        scores, "event_name", "z_score", "alert_status", "direction"
    ) == {
        "spike": (3.97, "CRITICAL", "SPIKE"),
        "drop": (-2.65, "WARNING", "DROP"),
        "gap_skipped": (-2.65, "WARNING", "DROP"),
        "exactly_two": (2.0, "OK", "SPIKE"),
        "flat": (None, "OK", "DROP"),
    }


def test_alert_messages_use_fixed_point_notation_at_any_magnitude(spark):
    large_counts = [count * 10**6 for count in [*BASELINE_WEEK, 80]]
    alerts = volume.volume_alerts(
        score_last_day(spark, {"logout": [*BASELINE_WEEK, 80], "huge": large_counts})
    )
    messages = collect_by_key(alerts, "event_name", "alert_message")
    assert messages["logout"] == (
        "[WARNING] logout on IOS — 80 events vs 100.0 expected (z=-2.65, DROP, 20.0% DoD)"
    )
    assert "80000000 events vs 100000000.0 expected" in messages["huge"]


def test_alerts_are_sorted_by_priority_status_and_z_score(spark, samples):
    alerts = jobs.volume_alerts(spark, str(samples / "sf0.01"), min_avg=5).collect()
    sort_keys = [
        (row.event_priority, row.alert_status, -abs(row.z_score)) for row in alerts
    ]
    assert sort_keys == sorted(sort_keys)
    assert len({priority for priority, _, _ in sort_keys}) == 3


@pytest.mark.parametrize(("payments", "review"), [(17, False), (16, True), (0, True)])
def test_volume_drop_over_15_percent_triggers_review(spark, payments, review):
    ages = [*range(2, 9)] * 20 + [1] * payments
    rows = [event("payment_completed", day=days_ago(age)) for age in ages]
    drops = volume.volume_drop(create_df(spark, rows), YESTERDAY)
    assert collect_by_key(
        drops, "event_date", "daily_count", "baseline_avg", "p0_review"
    ) == {YESTERDAY: (payments, 20.0, review)}


def test_volume_drop_is_empty_when_history_is_shorter_than_baseline(spark):
    events = create_df(spark, [event("payment_completed", day=days_ago(3))])
    assert volume.volume_drop(events, YESTERDAY).isEmpty()
