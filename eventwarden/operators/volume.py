"""Daily event volumes and volume anomaly alerts.

The log is aggregated once by date and series. Every window below runs over those counts, so its
partitions hold one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventwarden.functions.events import (
    assign_priority,
    event_date,
    has_event_name,
    platform_counts,
)
from eventwarden.functions.logic import first_match, holds, label_sort_key
from eventwarden.functions.numbers import percent
from eventwarden.operators.events import filter_events
from eventwarden.vocabulary import CLAIM, PAYMENT, PRIORITIES, STATUSES

# Background events whose volume changes do not reflect tracking quality.
UNMONITORED_EVENTS = (
    "user_engagement",
    "screen_view",
    "session_start",
    "app_open",
    "os_update",
    "app_update",
)

# Volume alert priority by event. Unlisted events default to P2.
VOLUME_PRIORITIES = {
    "P0": (PAYMENT, CLAIM, "login_success", "signup_completed", "consent_granted"),
    "P1": (
        "purchase_initiated",
        "payment_failed",
        "onboarding_step_completed",
        "claim_started",
        "document_uploaded",
    ),
}


def _daily_counts(events: DataFrame, *group_keys: str, counted: bool) -> DataFrame:
    day, row_count = (
        (F.col("event_date"), F.sum("rows"))
        if counted
        else (event_date(), F.count("*"))
    )
    return events.groupBy(day, *group_keys).agg(row_count.alias("daily_count"))


def daily_volume(
    events: DataFrame, exclude: Sequence[str] = (), *, counted: bool = False
) -> DataFrame:
    """Count rows per UTC date, platform and named event. Days without events are omitted.

    Set ``counted`` when ``events`` is the pre-aggregated output of :func:`checks.shard_volumes`.
    """
    monitored = filter_events(events, exclude=exclude)
    return _daily_counts(monitored, "platform", "event_name", counted=counted)


def platform_pivot(events: DataFrame) -> DataFrame:
    """Count rows per UTC date and event, pivoted by platform. Also supports streaming input."""
    ios, android = platform_counts()
    others = (F.count("*") - ios - android).alias("other_platforms")
    return events.groupBy(event_date(), "event_name").agg(ios, android, others)


def _series_window() -> WindowSpec:
    return Window.partitionBy("platform", "event_name").orderBy("event_date")


def rolling_baseline(daily: DataFrame, window_size: int = 7) -> DataFrame:
    """Add the mean and population standard deviation of a series' preceding rows, and the z-score.

    The frame is row-based, so dates without events are skipped. Sums use exact decimal arithmetic,
    so a constant series has a standard deviation of 0 and a null z-score at any volume.
    """
    window = _series_window().rowsBetween(-window_size, -1)
    count = F.col("daily_count").cast("decimal(18,0)")
    size = F.count("*").over(window)
    total = F.sum(count).over(window)
    scaled_stddev = F.sqrt(size * F.sum(count * count).over(window) - total * total)
    return daily.withColumns(
        {
            "rolling_avg": F.try_divide(total.cast("double"), size),
            "rolling_stddev": F.try_divide(scaled_stddev, size),
            "z_score": F.try_divide(size * count - total, scaled_stddev),
        }
    )


def day_over_day(daily: DataFrame) -> DataFrame:
    """Add the count of the series' previous row and the percent change from it."""
    previous = F.lag("daily_count").over(_series_window())
    change = percent(F.col("daily_count") - previous, previous)
    return daily.withColumns({"previous_count": previous, "dod_change_pct": change})


def volume_zscores(
    daily: DataFrame,
    run_date: date,
    *,
    days: int = 7,
    min_avg: float = 100,
    warning_z: float = 2,
    critical_z: float = 3,
) -> DataFrame:
    """Score the last ``days`` days of each series whose daily baseline is at least ``min_avg``.

    Alert statuses are based on unrounded values; only the output metrics are rounded.
    """
    count = F.col("daily_count")
    mean = F.col("rolling_avg")
    abs_z = F.abs("z_score")
    statuses = {"CRITICAL": abs_z > critical_z, "WARNING": abs_z > warning_z}
    return (
        day_over_day(rolling_baseline(daily))
        .filter(
            (F.col("event_date") >= run_date - timedelta(days=days)) & (mean >= min_avg)
        )
        .select(
            "event_date",
            "platform",
            "event_name",
            assign_priority(VOLUME_PRIORITIES, "P2").alias("event_priority"),
            "daily_count",
            F.round(mean, 1).alias("rolling_avg_7d"),
            F.round("rolling_stddev", 1).alias("rolling_stddev_7d"),
            F.round("z_score", 2).alias("z_score"),
            F.round("dod_change_pct", 1).alias("dod_change_pct"),
            first_match(statuses, "OK").alias("alert_status"),
            first_match({"DROP": count < mean, "SPIKE": count > mean}, "STABLE").alias(
                "direction"
            ),
        )
    )


def _alert_message() -> Column:
    message = F.format_string(
        "[%s] %s on %s — %d events vs %.1f expected (z=%.2f, %s, %.1f%% DoD)",
        "alert_status",
        "event_name",
        "platform",
        "daily_count",
        "rolling_avg_7d",
        "z_score",
        "direction",
        F.abs("dod_change_pct"),
    )
    return F.when(F.col("platform").isNotNull(), message)


def volume_alerts(scores: DataFrame) -> DataFrame:
    """Return the non-OK rows of :func:`volume_zscores`, each with a one-line alert message."""
    return scores.filter(F.col("alert_status") != "OK").withColumn(
        "alert_message", _alert_message()
    )


def rank_volume_alerts(alerts: DataFrame) -> DataFrame:
    """Sort alerts by event priority, then status, then descending absolute z-score."""
    return alerts.orderBy(
        label_sort_key("event_priority", PRIORITIES),
        label_sort_key("alert_status", STATUSES),
        F.abs("z_score").desc(),
    )


def volume_drop(
    events: DataFrame,
    last_date: date,
    *,
    event_name: str = PAYMENT,
    days: int = 7,
    max_drop_pct: float = 15,
    counted: bool = False,
) -> DataFrame:
    """Compare one event's daily count with its mean over the preceding calendar days.

    Dates without events are zero-filled, so a full outage is detected. The calendar starts
    once the log has ``days`` days of history and ends at ``last_date``. See
    :func:`daily_volume` for ``counted``.
    """
    first_date = F.date_add(F.min("shard_date"), days)
    dates = F.when(first_date <= last_date, F.sequence(first_date, F.lit(last_date)))
    calendar = events.agg(dates.alias("dates")).select(
        F.explode("dates").alias("event_date")
    )

    # Explode each daily count to its own date and every later date whose baseline includes it.
    count = F.col("daily_count")
    offset = F.col("offset")
    totals = (
        _daily_counts(events.filter(has_event_name(event_name)), counted=counted)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(days))))
        .groupBy(F.date_add("event_date", offset).alias("event_date"))
        .agg(
            F.sum(F.when(offset == 0, count)).alias("daily_count"),
            F.sum(F.when(offset > 0, count)).alias("preceding"),
        )
    )
    drop_pct = percent(F.col("preceding") - F.col("daily_count") * days, "preceding")
    return (
        calendar.join(totals, "event_date", "left")
        .fillna(0)
        .select(
            "event_date",
            "daily_count",
            (F.col("preceding") / days).alias("baseline_avg"),
            drop_pct.alias("drop_pct"),
            holds(drop_pct > max_drop_pct).alias("p0_review"),
        )
    )
