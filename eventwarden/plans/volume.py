"""Daily event volume monitoring."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from eventwarden.operators import forecast, profiling, repeats, volume
from eventwarden.plans.common import DEFAULT_RUN_DATE
from eventwarden.sources.scratch import resolve_output_path
from eventwarden.sources.shards import Shards, scan_events
from eventwarden.sources.sinks import publish_report

LOOKBACK_DAYS = 37


def daily_volume(
    spark: SparkSession, source: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return daily counts per event and platform, with rolling baseline and day-over-day change."""
    daily = volume.daily_volume(
        scan_events(spark, source, Shards.before(run_date, LOOKBACK_DAYS))
    )
    return volume.day_over_day(volume.rolling_baseline(daily))


def platform_pivot(
    spark: SparkSession, source: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Pivot daily event counts by platform to show when iOS and Android diverged."""
    return volume.platform_pivot(
        scan_events(spark, source, Shards.before(run_date, LOOKBACK_DAYS))
    )


def volume_zscores(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    min_avg: float = 100,
    platform_column: str | None = None,
) -> DataFrame:
    """Return last week's z-scores and statuses for every monitored series, anomalous or not."""
    events = scan_events(
        spark, source, Shards.before(run_date, LOOKBACK_DAYS), platform_column
    )
    daily = volume.daily_volume(events, exclude=volume.UNMONITORED_EVENTS)
    return volume.volume_zscores(daily, run_date, min_avg=min_avg)


def volume_alerts(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    min_avg: float = 100,
    platform_column: str | None = None,
) -> DataFrame:
    """Publish alerts for daily volumes that deviate from baseline and return them by urgency."""
    zscores = volume_zscores(
        spark,
        source,
        run_date=run_date,
        min_avg=min_avg,
        platform_column=platform_column,
    )
    path = resolve_output_path(spark, output, "volume_alerts")
    return volume.rank_volume_alerts(
        publish_report(volume.volume_alerts(zscores), path, run_date)
    )


def payment_volume_drop(
    spark: SparkSession, source: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare daily payments with their 7-day average and flag drops over 15% for P0 review."""
    closed_shards = Shards.before(run_date)
    drops = volume.volume_drop(
        scan_events(spark, source, closed_shards), closed_shards.last
    )
    return drops.withColumnsRenamed(
        {"daily_count": "payments", "baseline_avg": "avg_7d"}
    )


def volume_forecast(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = 7,
) -> DataFrame:
    """Compare recent volumes with a forecast based on each event's trend and weekly seasonality."""
    forecast_start = run_date - timedelta(days=days)
    return forecast.volume_forecast(
        scan_events(spark, source), forecast_start, horizon_days=days
    )


def approx_event_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct devices per event by day and trailing week.

    This distinguishes widespread volume changes from a single device firing events in a loop.
    """
    return profiling.approx_event_reach(scan_events(spark, source))


def rapid_repeats(spark: SparkSession, source: str) -> DataFrame:
    """Report builds that duplicate or over-fire events with no business key, e.g. screen views."""
    return repeats.rapid_repeats(scan_events(spark, source))
