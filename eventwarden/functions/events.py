"""Expressions over the fixed columns of the event schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventwarden.functions.dates import MICROS_PER_DAY, midnight_micros, utc_date
from eventwarden.functions.logic import first_match, translate
from eventwarden.functions.params import param
from eventwarden.functions.text import blank_to_null, violates_snake_case, is_not_blank
from eventwarden.vocabulary import (
    AUTOMATIC_EVENTS,
    BUSINESS_KEYS,
    DEPRECATED_EVENTS,
    MOBILE_PLATFORMS,
    PROMPT_ANSWERS,
)

# Session IDs are unique only within a device.
SESSION_KEYS = ("user_pseudo_id", "session_id")

# Chronological order, with the collector-assigned event ID as the tiebreaker.
EVENT_ORDER = ("event_timestamp", "event_id")


def has_event_name(*names: str) -> Column:
    """Return whether the event name is in ``names``, or null if the name is null."""
    return F.col("event_name").isin(*names)


def is_custom_event() -> Column:
    """Return true for app-defined events, which require consent. Null names return false."""
    return F.col("event_name").isNotNull() & ~has_event_name(
        *AUTOMATIC_EVENTS, *PROMPT_ANSWERS
    )


def has_invalid_name(deprecated: Sequence[str] = DEPRECATED_EVENTS) -> Column:
    """Return true if the event name is deprecated or is not snake case."""
    return has_event_name(*deprecated) | violates_snake_case("event_name")


def session_columns() -> list[Column | str]:
    """Return the columns that identify an event's session."""
    return ["user_pseudo_id", param("session_id").alias("session_id")]


def has_session_keys() -> Column:
    """Return true if both :func:`session_columns` are non-null and non-empty."""
    return is_not_blank("user_pseudo_id") & is_not_blank("session_id")


def event_date_between(start: date, end: date) -> Column:
    """Build a filter on an inclusive UTC event date range that supports predicate pushdown."""
    return F.col("event_timestamp").between(
        midnight_micros(start), midnight_micros(end) + MICROS_PER_DAY - 1
    )


def event_date() -> Column:
    """Return the event's UTC date according to the device clock."""
    return utc_date(F.col("event_timestamp")).alias("event_date")


def app_version() -> Column:
    """Return the version of the app that sent the event."""
    return F.col("app_info.version").alias("app_version")


def upper_platform() -> Column:
    """Normalize the platform column to uppercase."""
    return F.upper("platform").alias("platform")


def business_key(keys_by_event: Mapping[str, str] = BUSINESS_KEYS) -> Column:
    """Look up a conversion's identifying parameter by event name. Other events return null."""
    return param(translate("event_name", keys_by_event)).alias("business_key")


def assign_priority(
    events_by_priority: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first priority that lists the event name, or ``default`` if none does."""
    cases = {
        priority: has_event_name(*names)
        for priority, names in events_by_priority.items()
    }
    return first_match(cases, default)


def first_event_time(condition: Column) -> Column:
    """Return the earliest timestamp among the group's events that match ``condition``."""
    return F.min(F.when(condition, F.col("event_timestamp")))


def last_event_time(condition: Column) -> Column:
    """Return the latest timestamp among the group's events that match ``condition``."""
    return F.max(F.when(condition, F.col("event_timestamp")))


def count_devices() -> Column:
    """Count the distinct devices in a group, excluding blank IDs."""
    return F.count_distinct(blank_to_null("user_pseudo_id")).alias("devices")


def platform_counts(alias_template: str = "{}") -> list[Column]:
    """Count iOS and Android rows, formatting ``alias_template`` with ``ios`` and ``android``."""
    return [
        F.count_if(F.upper("platform") == platform).alias(
            alias_template.format(platform.lower())
        )
        for platform in MOBILE_PLATFORMS
    ]


def shard_range_columns() -> list[Column]:
    """Return the earliest and latest shard dates in a group."""
    return [
        F.min("shard_date").alias("first_shard"),
        F.max("shard_date").alias("last_shard"),
    ]
