"""Detect orphan conversions: those not preceded by their flow's opening event.

A flow is one conversion type on one device and UTC date. Only its first opening event matters, so
openings are aggregated to one row per flow, avoiding a many-to-many join on high-volume devices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.events import event_date
from eventwarden.functions.logic import holds, translate
from eventwarden.operators.events import filter_events
from eventwarden.operators.keyed import lookup
from eventwarden.vocabulary import OPENING_EVENTS

FLOW_KEYS = ("user_pseudo_id", "event_date", "opening_event")


def first_openings(
    events: DataFrame,
    prerequisites: Mapping[str, str] = OPENING_EVENTS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the earliest opening timestamp per flow, ignoring events without a device id."""
    return (
        filter_events(events, list(prerequisites.values()))
        .filter(F.col("user_pseudo_id").isNotNull())
        .withColumns({"event_date": event_date(), "opening_event": F.col("event_name")})
        .groupBy(*within, *FLOW_KEYS)
        .agg(F.min("event_timestamp").alias("opened_micros"))
    )


def closing_events(
    events: DataFrame,
    prerequisites: Mapping[str, str] = OPENING_EVENTS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Select the events that require an opening event, along with their flow keys."""
    return filter_events(events, list(prerequisites)).select(
        *within,
        "event_id",
        "event_name",
        "event_timestamp",
        "user_pseudo_id",
        "platform",
        event_date(),
        translate("event_name", prerequisites).alias("opening_event"),
    )


def flag_orphans(
    closings: DataFrame, openings: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_orphan``: true unless the event's flow was opened strictly before it."""
    opened_before = holds(F.col("opened_micros") < F.col("event_timestamp"))
    joined = lookup(closings, openings, [*within, *FLOW_KEYS])
    return joined.select(*closings.columns, (~opened_before).alias("is_orphan"))


def orphan_events(
    events: DataFrame,
    prerequisites: Mapping[str, str] = OPENING_EVENTS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return rows not preceded by their prerequisite event on the same device and UTC date.

    ``prerequisites`` maps each event name to the one that must precede it. ``within`` lists
    additional join keys that both events must share.
    """
    flagged = flag_orphans(
        closing_events(events, prerequisites, within),
        first_openings(events, prerequisites, within),
        within,
    )
    return flagged.filter("is_orphan").drop("is_orphan")
