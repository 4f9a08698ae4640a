"""Point-in-time consent state and consent history per device.

Every purpose is denied until the device makes a choice. A choice takes effect at its timestamp
and never expires. When choices share a timestamp, denial takes precedence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.events import last_event_time, has_event_name
from eventwarden.functions.logic import holds
from eventwarden.functions.params import param
from eventwarden.functions.text import is_not_blank
from eventwarden.operators.events import filter_events
from eventwarden.operators.keyed import union_by_name
from eventwarden.operators.timeline import Measure, with_running_aggregates
from eventwarden.vocabulary import CONSENT_EVENTS

PURPOSES = ("analytics", "marketing", "personalization")

SNAPSHOT_SCHEMA = """
    user_pseudo_id string, analytics boolean, marketing boolean, personalization boolean,
    choice_micros bigint
"""


def is_granted(purpose: str) -> Column:
    """Return whether a consent event grants the purpose. Unspecified purposes are denied."""
    granted_by_param = holds(param(f"consent_{purpose}") == "granted")
    if purpose == "analytics":
        # For responses to the consent prompt, the event name overrides the parameters.
        return has_event_name("consent_granted") | (
            has_event_name("consent_updated") & granted_by_param
        )
    return granted_by_param


def consent_choices(events: DataFrame) -> DataFrame:
    """Return one row per device and choice timestamp, with the purpose flags and the source."""
    return (
        filter_events(events, CONSENT_EVENTS)
        .filter(is_not_blank("user_pseudo_id"))
        .groupBy("user_pseudo_id", "event_timestamp")
        .agg(
            *(F.bool_and(is_granted(purpose)).alias(purpose) for purpose in PURPOSES),
            F.min(param("consent_source")).alias("consent_source"),
        )
    )


def attach_consent(
    df: DataFrame,
    choices: DataFrame | None = None,
    purposes: Sequence[str] = ("analytics",),
    *,
    distinct: bool = False,
    is_stored: bool = False,
) -> DataFrame:
    """Add the device's consent flag for each purpose as of each row's timestamp.

    ``choice_micros`` is the timestamp of the effective choice, or null if there was none. Every
    input row is returned once, or deduplicated if ``distinct`` is set. Choices may contain
    duplicates or conflicts.

    If ``choices`` is omitted, they are read from ``df``, which must have a column per purpose that
    is null unless the row is a choice. See :func:`with_running_aggregates` for ``is_stored``.

    Rows and choices are sorted together and the latest choice is forward-filled, so the cost per
    row does not depend on how many choices its device has made.
    """
    if choices is None:
        combined = df
        is_choice = F.coalesce(*purposes).isNotNull()
        is_input_row = F.lit(True)
    else:
        choices = choices.select("user_pseudo_id", "event_timestamp", *purposes)
        combined = union_by_name([df, choices.withColumn("is_choice", F.lit(True))])
        is_choice = F.col("is_choice")
        is_input_row = F.isnull("is_choice")
    choice_timestamp = F.when(is_choice, F.col("event_timestamp"))
    denial_measures = {
        f"{purpose}_denied": Measure(F.max, F.when(~F.col(purpose), choice_timestamp))
        for purpose in purposes
    }
    timeline = with_running_aggregates(
        combined,
        ["user_pseudo_id"],
        {"choice_micros": Measure(F.max, choice_timestamp), **denial_measures},
        distinct=distinct,
        is_stored=is_stored,
    )
    # A purpose is granted if the latest choice is not also its latest denial.
    consent_flags = (
        (~F.col("choice_micros").eqNullSafe(F.col(denial_column))).alias(purpose)
        for purpose, denial_column in zip(purposes, denial_measures, strict=True)
    )
    return timeline.filter(is_input_row).select(
        *df.drop(*purposes).columns, *consent_flags, "choice_micros"
    )


def consent_state(events: DataFrame) -> DataFrame:
    """Return the purpose flags and the timestamp of the effective choice for every event."""
    event_times = events.select("event_id", "user_pseudo_id", "event_timestamp")
    with_consent = attach_consent(
        event_times, consent_choices(events), PURPOSES, distinct=True
    )
    return with_consent.select("event_id", *PURPOSES, "choice_micros")


def consent_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 audit trail where each choice is valid until the device's next one."""
    periods = with_running_aggregates(
        consent_choices(events),
        ["user_pseudo_id"],
        {"valid_to_micros": Measure(F.min, F.col("event_timestamp"))},
        strict=True,
        backwards=True,
    )
    return periods.select(
        "user_pseudo_id",
        F.col("event_timestamp").alias("valid_from_micros"),
        "valid_to_micros",
        *PURPOSES,
        "consent_source",
    )


def current_consent(choices: DataFrame) -> DataFrame:
    """Return the latest choice for each device. Choices may contain duplicates or conflicts."""
    latest_timestamp = F.max("event_timestamp")
    consent_flags = (
        (~latest_timestamp.eqNullSafe(last_event_time(~F.col(name)))).alias(name)
        for name in PURPOSES
    )
    return choices.groupBy("user_pseudo_id").agg(
        *consent_flags, latest_timestamp.alias("choice_micros")
    )


def consent_changes(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return the rows to upsert for a new batch. Both inputs are :func:`current_consent` tables.

    Choices that are older than the stored one, or were already merged, produce no changes.
    """
    choices = stored.unionByName(arrived).withColumnRenamed(
        "choice_micros", "event_timestamp"
    )
    return current_consent(choices).join(stored, stored.columns, "left_anti")
