import numpy as np
import pytest

from eventwarden.operators.forecast import volume_forecast
from eventwarden.plans import volume
from tests.building import days_ago, event, create_df, micros_after_noon
from tests.comparing import row_multiset, column, collect_by_key, run_sql

FIRST_FORECAST_DATE = days_ago(7)


def baseline_count(age):
    """Return the event count `age` days ago on a linear upward trend, halved on weekends."""
    return round((300 - 4 * age) * (0.5 if days_ago(age).weekday() >= 5 else 1))


def events_from_counts(name, counts):
    return [
        event(name, day=days_ago(age))
        for age, count in counts.items()
        for _ in range(count)
    ]


def test_fits_trend_and_weekly_seasonality_despite_outage_in_training_data(spark):
    counts = {age: baseline_count(age) for age in range(1, 44)} | {
        12: 0,
        13: 0,
        20: 900,
        4: 0,
    }
    rows = events_from_counts("regular", counts) + events_from_counts(
        "sporadic", dict.fromkeys(range(1, 35), 5)
    )
    forecast = volume_forecast(create_df(spark, rows), FIRST_FORECAST_DATE)
    assert collect_by_key(
        forecast, "event_date", "actual_count", "expected_count", "is_anomaly"
    ) == {
        days_ago(age): (
            counts[age],
            pytest.approx(baseline_count(age), rel=0.06),
            age == 4,
        )
        for age in range(1, 8)
    }


def test_declining_forecast_is_non_negative_and_ignores_post_training_data(spark):
    training_rows = events_from_counts(
        "x", {age: 3 * (age - 8) for age in range(8, 44)}
    )
    columns = ("event_date", "lower_count", "expected_count", "upper_count")
    without_holdout, with_holdout = (
        row_multiset(
            volume_forecast(create_df(spark, rows), FIRST_FORECAST_DATE), *columns
        )
        for rows in (
            training_rows,
            training_rows + events_from_counts("x", {7: 500, 1: 3}),
        )
    )
    assert without_holdout == with_holdout
    assert len(without_holdout) == 7
    assert all(
        0 <= lower <= expected <= upper for _, lower, expected, upper in without_holdout
    )


@pytest.mark.parametrize(
    ("scale", "swing"), [(0.1, 0), (3, 0.1)], ids=["counts", "daily swings"]
)
def test_false_positive_rate_is_about_five_percent(spark, scale, swing):
    rng = np.random.default_rng(4)
    rows = [
        (f"series {i}", micros_after_noon(day=days_ago(age)), int(rng.poisson(mean)))
        for age in range(1, 44)
        for i, mean in enumerate(
            scale * baseline_count(age) * rng.normal(1, swing, 150)
        )
    ]
    counts = spark.createDataFrame(
        rows, "event_name string, event_timestamp bigint, rows int"
    )
    events = counts.selectExpr(
        "*", "'IOS' AS platform", "explode(array_repeat(0, rows))"
    )
    anomaly_flags = column(volume_forecast(events, FIRST_FORECAST_DATE), "is_anomaly")
    assert 0.02 < sum(anomaly_flags) / len(anomaly_flags) < 0.09


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_training_mean_on_held_out_week(spark, samples, scale):
    source = str(samples / scale)
    _, mean_rows = run_sql(
        source,
        """
        SELECT upper(platform), event_name, count(*) / 36 FROM app_events
        WHERE make_timestamp(event_timestamp)::DATE BETWEEN '2026-02-01' AND '2026-03-08'
        GROUP BY ALL
        """,
    )
    means = {(platform, name): mean for platform, name, mean in mean_rows}
    forecast = volume.volume_forecast(spark, source).collect()
    forecast_error = sum(abs(row.actual_count - row.expected_count) for row in forecast)
    baseline_error = sum(
        abs(row.actual_count - means[row.platform, row.event_name]) for row in forecast
    )
    assert forecast_error < 0.8 * baseline_error
    assert sum(row.is_anomaly for row in forecast) < 0.25 * len(forecast)
