"""Audits of whether events were collected only with consent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.dates import utc_date, week_start
from eventwarden.functions.events import (
    EVENT_ORDER,
    SESSION_KEYS,
    app_version,
    count_devices,
    event_date,
    first_event_time,
    has_session_keys,
    is_custom_event,
    has_event_name,
    session_columns,
)
from eventwarden.functions.logic import (
    explode_structs,
    apply_to_columns,
    first_match,
    holds,
    make_struct,
    translate,
)
from eventwarden.functions.numbers import percent
from eventwarden.functions.params import param
from eventwarden.functions.text import is_not_blank
from eventwarden.operators.consent import attach_consent, consent_choices
from eventwarden.operators.events import filter_events
from eventwarden.operators.fences import select_with_barrier
from eventwarden.operators.keyed import first_per_key, lookup
from eventwarden.operators.rules import NEVER_TOLERATED, WARN_ON_ANY, Severity
from eventwarden.vocabulary import AUTOMATIC_EVENTS, CONSENT_EVENTS, PROMPT_ANSWERS

# Events that are sent before the user has signed in.
PRE_AUTH_EVENTS = ("signup_started", "login_started")

# Privacy rule IDs and their severity thresholds.
EVENT_BEFORE_CONSENT = "P-01"
USER_ID_BEFORE_CONSENT = "P-02"
FIRST_SESSION_CONSENT = "P-03"
CONSENT_SOURCE = "P-04"
PRIVACY_SEVERITIES = {
    EVENT_BEFORE_CONSENT: NEVER_TOLERATED,
    USER_ID_BEFORE_CONSENT: NEVER_TOLERATED,
    FIRST_SESSION_CONSENT: Severity("P0", warning_above=5),
    CONSENT_SOURCE: WARN_ON_ANY,
}


def first_open_milestones(events: DataFrame) -> DataFrame:
    """Return the time of each new install's first open, consent response and custom event."""
    milestones = {
        "opened_micros": has_event_name("first_open"),
        "answered_micros": has_event_name(*PROMPT_ANSWERS),
        "tracked_micros": is_custom_event(),
    }
    return (
        events.groupBy("user_pseudo_id")
        .agg(
            *(
                first_event_time(condition).alias(name)
                for name, condition in milestones.items()
            )
        )
        .dropna(subset="opened_micros")
    )


def consent_audit(events: DataFrame) -> DataFrame:
    """Return a one-row summary of new installs tracked before, or without, a consent response.

    Any response counts, including a refusal. Rule P-01 is stricter and requires a grant.
    """
    tracked_at = F.col("tracked_micros")
    answered_at = F.col("answered_micros")
    install_count = F.count("*")
    pre_consent_count = F.count_if(tracked_at < answered_at)
    return first_open_milestones(events).agg(
        install_count.alias("new_installs"),
        pre_consent_count.alias("pre_consent_custom_events"),
        F.count_if(tracked_at.isNotNull() & answered_at.isNull()).alias(
            "missing_consent_event"
        ),
        F.round(percent(pre_consent_count, install_count), 2).alias(
            "violation_rate_pct"
        ),
    )


def _evaluate_device_rules(events: DataFrame) -> DataFrame:
    """Evaluate P-01 to P-03, returning a timestamp and violation flag per device and rule."""
    sessions = (
        events.filter(is_not_blank("user_pseudo_id"))
        .select(
            *session_columns(),
            *EVENT_ORDER,
            is_custom_event().alias("tracked"),
            is_not_blank(param("user_id")).alias("identified"),
            has_event_name("consent_granted").alias("granted"),
            holds(has_event_name(*PROMPT_ANSWERS)).alias("answered"),
        )
        .groupBy(*SESSION_KEYS)
        .agg(
            *(
                first_event_time(F.col(name)).alias(name)
                for name in ("tracked", "identified", "granted")
            ),
            F.min(F.struct(*EVENT_ORDER)).alias("start"),
            F.bool_or("answered").alias("answered"),
        )
    )
    session = F.when(is_not_blank("session_id"), F.struct("start", "answered"))
    devices = sessions.groupBy("user_pseudo_id").agg(
        *apply_to_columns(F.min, ("tracked", "identified", "granted")),
        F.min(session).alias("first_session"),
    )

    def build_pre_consent_check(rule_id: str, timestamp: Column) -> Column:
        return make_struct(
            rule_id=rule_id,
            micros=timestamp,
            violated=~holds(timestamp >= F.col("granted")),
        )

    checks = [
        build_pre_consent_check(EVENT_BEFORE_CONSENT, F.col("tracked")),
        build_pre_consent_check(USER_ID_BEFORE_CONSENT, F.col("identified")),
        make_struct(
            rule_id=FIRST_SESSION_CONSENT,
            micros=F.col("first_session.start.event_timestamp"),
            violated=~F.col("first_session.answered"),
        ),
    ]
    return devices.select(explode_structs(checks)).dropna(subset="micros")


def privacy_rules(
    events: DataFrame, *, consent_events: DataFrame | None = None
) -> DataFrame:
    """Evaluate the four privacy rules and aggregate the results by week.

    P-01 and P-02: a device sends no custom event, and no user ID, before it grants consent.
    P-03: its first session includes a consent response. P-04: consent events specify their source.

    ``consent_events`` is an optional subset of the log that must contain every consent event.
    Passing it avoids another full scan for P-04.
    """
    consent_events = events if consent_events is None else consent_events
    source_checks = filter_events(consent_events, CONSENT_EVENTS).select(
        F.lit(CONSENT_SOURCE).alias("rule_id"),
        F.col("event_timestamp").alias("micros"),
        param("consent_source").isNull().alias("violated"),
    )
    weekly_counts = (
        _evaluate_device_rules(events)
        .unionByName(source_checks)
        .groupBy("rule_id", week_start(utc_date(F.col("micros"))).alias("week_start"))
        .agg(F.count("*").alias("total"), F.count_if("violated").alias("violations"))
    )
    violation_pct = percent("violations", "total")
    priorities = {
        rule: severity.priority for rule, severity in PRIVACY_SEVERITIES.items()
    }
    statuses = {
        rule: severity.status(violation_pct)
        for rule, severity in PRIVACY_SEVERITIES.items()
    }
    return weekly_counts.select(
        "rule_id",
        "week_start",
        translate("rule_id", priorities).alias("priority"),
        "total",
        "violations",
        violation_pct.alias("violation_pct"),
        translate("rule_id", statuses).alias("alert_status"),
    )


def events_without_consent(events: DataFrame) -> DataFrame:
    """Count rows and devices with unknown or declined consent, by event name and platform."""
    collected_events = filter_events(events, exclude=CONSENT_EVENTS).select(
        "user_pseudo_id", "event_timestamp", "event_name", "platform"
    )
    status = first_match({"unknown": F.col("choice_micros").isNull()}, "declined")
    kind = first_match({"automatic": has_event_name(*AUTOMATIC_EVENTS)}, "custom")
    return (
        attach_consent(collected_events, consent_choices(events))
        .filter(~F.col("analytics"))
        .groupBy(
            "event_name", "platform", status.alias("consent_status"), kind.alias("kind")
        )
        .agg(F.count("*").alias("events"), count_devices())
    )


def session_consent_coverage(events: DataFrame) -> DataFrame:
    """Compute session consent coverage by date and platform.

    A session is covered if its device made a consent choice at or before the session's first
    custom event.
    """
    custom_events = events.filter(is_custom_event())
    session_events = select_with_barrier(
        custom_events, *session_columns(), *EVENT_ORDER, "platform"
    ).filter(has_session_keys())
    first_choices = (
        filter_events(events, CONSENT_EVENTS)
        .groupBy("user_pseudo_id")
        .agg(F.min("event_timestamp").alias("chosen_micros"))
    )
    is_covered = F.col("chosen_micros") <= F.col("event_timestamp")
    return (
        lookup(
            first_per_key(session_events, SESSION_KEYS),
            first_choices,
            ["user_pseudo_id"],
        )
        .groupBy(event_date(), "platform")
        .agg(F.count("*").alias("sessions"), F.count_if(is_covered).alias("covered"))
        .withColumn("coverage_pct", percent("covered", "sessions"))
    )


def pre_auth_user_id(events: DataFrame) -> DataFrame:
    """Find builds that attach a user ID, even an empty one, to events sent before sign-in."""
    return (
        filter_events(events, PRE_AUTH_EVENTS)
        .groupBy("event_name", "platform", app_version())
        .agg(F.count("*").alias("total"), F.count(param("user_id")).alias("leaks"))
        .filter(F.col("leaks") > 0)
        .withColumn("leak_pct", percent("leaks", "total"))
    )
