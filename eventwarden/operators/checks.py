"""The five daily data-quality checks.

Each check takes the event log, or just its :func:`shard_volumes`, and one or more run dates. It
returns alerts with a leading ``run_date`` column, or no rows if the check passes. Lookback windows
of consecutive run dates mostly overlap, so a backfill scans about as much data as a single run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.events import (
    app_version,
    assign_priority,
    business_key,
    event_date,
    has_invalid_name,
    has_event_name,
)
from eventwarden.functions.logic import first_match, translate
from eventwarden.functions.numbers import percent, abs_ratio_change_pct
from eventwarden.functions.params import param
from eventwarden.functions.text import is_blank
from eventwarden.operators.alerts import BOTH_PLATFORMS, ORPHAN_LABELS, as_alerts
from eventwarden.operators.events import filter_events
from eventwarden.operators.fences import with_shuffle_reuse
from eventwarden.operators.keyed import union_by_name
from eventwarden.operators.sequences import orphan_events
from eventwarden.sources.shards import Shards
from eventwarden.vocabulary import (
    CLAIM,
    CONVERSIONS,
    CORE_SIGNED_IN_EVENTS,
    DEPRECATED_EVENTS,
    MOBILE_PLATFORMS,
    PAYMENT,
    SYSTEM_EVENTS,
)

# Signed-in events for which a low rate of missing user ids is only a warning.
OTHER_SIGNED_IN_EVENTS = (
    "purchase_initiated",
    "payment_failed",
    "claim_started",
    "document_uploaded",
    "onboarding_completed",
    "logout",
)

# Events whose loss on one platform is a P0 incident.
PARITY_P0_EVENTS = (PAYMENT, CLAIM, "login_success", "signup_completed")

# The parity check compares the last week with the preceding month. No check has a longer lookback.
RECENT_DAYS = 7
BASELINE_DAYS = 30

SEQUENCE_DAYS = 7

RUN_SERIES = ("run_date", "event_date", "platform", "event_name")


def lookback(run_dates: Sequence[date], days: int) -> Shards:
    """Return the shard range covering the lookback windows of all run dates."""
    return Shards(
        Shards.before(min(run_dates), days).first, Shards.before(max(run_dates)).last
    )


def expand_by_run_date(
    events: DataFrame, run_dates: Sequence[date], days: int
) -> DataFrame:
    """Add ``run_date``, emitting each row once per run whose lookback window includes its shard."""
    unique_dates = sorted(set(run_dates))
    lookback_events = lookback(unique_dates, days).of(events)
    if len(unique_dates) == 1:
        return lookback_events.withColumn("run_date", F.lit(unique_dates[0]))
    exploded = lookback_events.withColumn("run_date", F.explode(F.lit(unique_dates)))
    return exploded.filter(F.datediff("run_date", "shard_date").between(1, days))


def shard_volumes(events: DataFrame) -> DataFrame:
    """Count rows per shard, date, platform and event name for the naming and parity checks."""
    grouped = events.groupBy("shard_date", event_date(), "platform", "event_name")
    return grouped.agg(F.count("*").alias("rows"))


def _anomaly_rate() -> Column:
    return percent("anomaly_count", "total")


def check_null_identifiers(
    events: DataFrame,
    run_dates: Sequence[date],
    *,
    days: int = 14,
    p0_events: Sequence[str] = CORE_SIGNED_IN_EVENTS,
    p1_events: Sequence[str] = OTHER_SIGNED_IN_EVENTS,
    p1_critical_pct: float = 3,
) -> DataFrame:
    """Alert on builds that send P0 or P1 events with a missing user, transaction or claim id.

    Each missing id is one anomaly, so a conversion that lacks both of its ids counts twice.
    """
    is_user_id_missing = is_blank(param("user_id"))
    is_key_missing = has_event_name(*CONVERSIONS) & is_blank(business_key())
    checked_events = filter_events(events, [*p0_events, *p1_events]).select(
        "shard_date",
        event_date(),
        "platform",
        "event_name",
        app_version(),
        (is_user_id_missing.cast("int") + is_key_missing.cast("int")).alias(
            "missing_ids"
        ),
    )
    anomalies = (
        expand_by_run_date(checked_events, run_dates, days)
        .groupBy(*RUN_SERIES, "app_version")
        .agg(F.count("*").alias("total"), F.sum("missing_ids").alias("anomaly_count"))
        .filter(F.col("anomaly_count") > 0)
    )
    is_critical = has_event_name(*p0_events) | (_anomaly_rate() > p1_critical_pct)
    return as_alerts(
        anomalies,
        "run_date",
        check_id="CHECK_01_NULL_IDENTIFIERS",
        priority=assign_priority({"P0": p0_events}, "P1"),
        anomaly_rate_pct=F.round(_anomaly_rate(), 2),
        alert_status=first_match({"CRITICAL": is_critical}, "WARNING"),
    )


def check_duplicate_conversions(
    events: DataFrame, run_dates: Sequence[date], *, days: int = 7
) -> DataFrame:
    """Alert on days and platforms with more conversion rows than distinct business keys.

    Null keys are indistinguishable from duplicates and are counted as such. Duplicates across days
    or platforms are handled by the uniqueness rules.
    """
    conversions = filter_events(events, CONVERSIONS).select(
        "shard_date", event_date(), "platform", "event_name", business_key()
    )
    duplicate_count = F.count("*") - F.count_distinct("business_key")
    anomalies = (
        expand_by_run_date(conversions, run_dates, days)
        .groupBy(*RUN_SERIES)
        .agg(F.count("*").alias("total"), duplicate_count.alias("anomaly_count"))
        .filter(F.col("anomaly_count") > 0)
    )
    return as_alerts(
        anomalies,
        "run_date",
        check_id="CHECK_02_DUPLICATE_CONVERSIONS",
        priority="P0",
        anomaly_rate_pct=F.round(_anomaly_rate(), 2),
        alert_status="CRITICAL",
    )


def check_naming(
    volumes: DataFrame,
    run_dates: Sequence[date],
    *,
    days: int = 30,
    deprecated: Sequence[str] = DEPRECATED_EVENTS,
) -> DataFrame:
    """Alert on event names that are deprecated or not snake case."""
    invalid_volumes = expand_by_run_date(
        volumes.filter(has_invalid_name(deprecated)), run_dates, days
    )
    return as_alerts(
        invalid_volumes.groupBy(*RUN_SERIES).agg(F.sum("rows").alias("total")),
        "run_date",
        check_id="CHECK_03_NAMING_COMPLIANCE",
        priority="P1",
        anomaly_count=F.col("total"),
        alert_status="WARNING",
    )


def parity_ratios(
    volumes: DataFrame,
    run_dates: Sequence[date],
    *,
    baseline_days: int = BASELINE_DAYS,
    recent_days: int = RECENT_DAYS,
    min_baseline: int = 200,
) -> DataFrame:
    """Compute each event's iOS-to-Android ratio for the recent period and the preceding baseline.

    Only events with recent traffic, a defined baseline ratio and more than ``min_baseline``
    baseline rows are included.
    """
    days = baseline_days + recent_days
    age_days = F.datediff("run_date", "event_date")
    periods = {
        "base": age_days.between(recent_days + 1, days),
        "recent": age_days <= recent_days,
    }

    def sum_volume(period: str, platform: str) -> Column:
        row_count = F.when(
            periods[period] & (F.upper("platform") == platform), F.col("rows")
        )
        return F.sum(row_count.otherwise(0)).alias(f"{period}_{platform.lower()}")

    baseline_columns = ("base_ios", "base_android")
    recent_columns = ("recent_ios", "recent_android")
    return (
        expand_by_run_date(
            filter_events(volumes, exclude=SYSTEM_EVENTS), run_dates, days
        )
        .groupBy("run_date", "event_name")
        .agg(
            *(
                sum_volume(period, platform)
                for period in periods
                for platform in MOBILE_PLATFORMS
            )
        )
        .filter(F.col("base_android") > 0)
        .filter(F.col("base_ios") + F.col("base_android") > min_baseline)
        .filter(F.col("recent_ios") + F.col("recent_android") > 0)
        .withColumns(
            {
                "base_ratio": F.try_divide(*baseline_columns),
                "recent_ratio": F.try_divide(*recent_columns),
                "deviation_pct": abs_ratio_change_pct(recent_columns, baseline_columns),
            }
        )
    )


def check_platform_parity(
    volumes: DataFrame,
    run_dates: Sequence[date],
    *,
    warning_pct: float = 30,
    critical_pct: float = 50,
    min_silenced: int = 100,
    p0_events: Sequence[str] = PARITY_P0_EVENTS,
) -> DataFrame:
    """Alert on events whose platform ratio deviates from its baseline.

    A platform with more than ``min_silenced`` baseline rows and no recent rows is critical
    regardless of the ratio.
    """
    ios_count = F.col("recent_ios")
    android_count = F.col("recent_android")
    deviation_pct = F.col("deviation_pct")
    has_ios_outage = (ios_count == 0) & (F.col("base_ios") > min_silenced)
    has_android_outage = (android_count == 0) & (F.col("base_android") > min_silenced)
    status = first_match(
        {
            "CRITICAL": has_ios_outage
            | has_android_outage
            | (deviation_pct > critical_pct),
            "WARNING": deviation_pct > warning_pct,
        }
    )
    return as_alerts(
        parity_ratios(volumes, run_dates).filter(status.isNotNull()),
        "run_date",
        check_id="CHECK_04_PLATFORM_PARITY",
        event_date=F.col("run_date"),
        platform=BOTH_PLATFORMS,
        priority=assign_priority({"P0": p0_events}, "P1"),
        total=ios_count + android_count,
        anomaly_count=F.abs(ios_count - android_count),
        anomaly_rate_pct=F.round(deviation_pct, 1),
        alert_status=status,
    )


def check_sequence(
    events: DataFrame, run_dates: Sequence[date], *, days: int = SEQUENCE_DAYS
) -> DataFrame:
    """Alert on conversions with no preceding start event on the same device and day."""
    orphans = orphan_events(
        expand_by_run_date(events, run_dates, days), within=["run_date"]
    )
    return as_alerts(
        orphans.groupBy(*RUN_SERIES).count(),
        "run_date",
        check_id="CHECK_05_SEQUENCE_INTEGRITY",
        event_name=translate("event_name", ORPHAN_LABELS),
        priority="P0",
        total=F.col("count"),
        anomaly_count=F.col("count"),
        alert_status="CRITICAL",
    )


def run_checks(
    events: DataFrame,
    run_dates: Sequence[date],
    *,
    volumes: DataFrame | None = None,
    flows: DataFrame | None = None,
) -> DataFrame:
    """Run all five checks and union their alerts.

    The naming and parity checks cover all events and share one aggregation. The others each read
    a few event names over a shorter lookback window.

    To avoid extra scans of the log, pass its precomputed :func:`shard_volumes` as ``volumes`` and
    a subset containing the lookback window's conversions and their start events as ``flows``.
    """
    if volumes is None:
        volumes = with_shuffle_reuse(
            shard_volumes(lookback(run_dates, BASELINE_DAYS + RECENT_DAYS).of(events))
        )
    flows = events if flows is None else flows
    return union_by_name(
        [
            check_null_identifiers(events, run_dates),
            check_duplicate_conversions(flows, run_dates),
            check_naming(volumes, run_dates),
            check_platform_parity(volumes, run_dates),
            check_sequence(flows, run_dates),
        ]
    )
