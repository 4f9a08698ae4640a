"""Conversion measures and attribution derived from earlier events in the same session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.dates import MICROS_PER_SECOND
from eventwarden.functions.events import (
    EVENT_ORDER,
    SESSION_KEYS,
    business_key,
    has_session_keys,
    has_event_name,
    session_columns,
)
from eventwarden.functions.logic import alias_columns, holds, make_struct, translate
from eventwarden.functions.numbers import truncating_div
from eventwarden.functions.params import param
from eventwarden.functions.text import blank_to_null, is_not_blank
from eventwarden.operators.conversions import KINDS, KIND_KEYS
from eventwarden.operators.events import filter_events
from eventwarden.operators.fences import select_with_barrier
from eventwarden.operators.keyed import first_per_key
from eventwarden.operators.timeline import Measure, with_running_aggregates
from eventwarden.vocabulary import CLAIM, CONVERSIONS, PAYMENT

# Current and deprecated event names for opening a notification.
LEGACY_OPEN = "notif_clicked"
NOTIFICATION_OPENS = ("notification_opened", LEGACY_OPEN)


def _session_milestones(events: DataFrame) -> DataFrame:
    """Keep each conversion and claim start, and deduplicate failures and steps per session.

    Payment failures and claim steps keep only their first occurrence, so the distinct step count
    can be computed as a running sum.
    """
    keep_event_id = has_event_name(*CONVERSIONS, "claim_started")
    event_names = [
        *CONVERSIONS,
        "claim_started",
        "claim_step_completed",
        "payment_failed",
    ]
    fields = {
        "event_id": F.when(keep_event_id, F.col("event_id")),
        "step_index": F.when(
            has_event_name("claim_step_completed"), param("step_index", "integer")
        ),
        "sent_time_to_submit_seconds": F.when(
            has_event_name(CLAIM), param("time_to_submit_seconds", "integer")
        ),
        "sent_step_count": F.when(
            has_event_name(CLAIM), param("step_count", "integer")
        ),
        "sent_is_retry": F.when(has_event_name(PAYMENT), param("is_retry")),
    }
    return (
        filter_events(events, event_names)
        .withColumns(fields)
        .groupBy(*session_columns(), "event_name", *fields)
        .agg(F.min("event_timestamp").alias("event_timestamp"))
    )


def session_measures(events: DataFrame) -> DataFrame:
    """Recompute time to submit, step count and the retry flag for every conversion.

    ``mismatch`` is true if the app reported a different value, including a malformed retry flag.
    Measures are null for conversions without a session.
    """
    timeline = with_running_aggregates(
        _session_milestones(events),
        SESSION_KEYS,
        {
            "started": Measure(
                F.max, F.when(has_event_name("claim_started"), F.col("event_timestamp"))
            ),
            "steps": Measure(F.sum, F.when(F.col("step_index").isNotNull(), 1)),
            "failed": Measure(F.max, F.when(has_event_name("payment_failed"), True)),
        },
        strict=True,
    )
    is_claim = has_session_keys() & has_event_name(CLAIM)
    is_payment = has_session_keys() & has_event_name(PAYMENT)
    elapsed = F.try_subtract("event_timestamp", "started")
    measures = {
        "time_to_submit_seconds": F.when(
            is_claim, truncating_div(elapsed, MICROS_PER_SECOND)
        ),
        "step_count": F.when(is_claim, F.coalesce("steps", F.lit(0))),
        "is_retry": F.when(is_payment, holds("failed")),
    }
    mismatches = (
        holds(value.cast("string") != F.col(f"sent_{name}").cast("string"))
        for name, value in measures.items()
    )
    return timeline.filter(has_event_name(*CONVERSIONS)).select(
        "event_id",
        "event_name",
        *alias_columns(measures),
        F.greatest(*mismatches).alias("mismatch"),
    )


def _opens_and_conversions(events: DataFrame) -> DataFrame:
    """Return every notification open and the earliest event per conversion, in a single scan."""
    is_open = has_event_name(*NOTIFICATION_OPENS)
    campaign = F.coalesce(
        blank_to_null(param("campaign_id")), blank_to_null(param("notif_id"))
    )
    dedup_key = F.when(is_open, F.col("event_id").cast("string")).otherwise(
        business_key(KIND_KEYS)
    )
    keyed_events = select_with_barrier(
        filter_events(events, [*NOTIFICATION_OPENS, *KINDS]),
        F.coalesce(translate("event_name", KINDS), "event_name").alias("kind"),
        dedup_key.alias("identity"),
        F.when(is_open, campaign).alias("campaign_id"),
        *session_columns(),
        *EVENT_ORDER,
    )
    return first_per_key(
        keyed_events.filter(is_not_blank("identity")), ["kind", "identity"]
    )


def push_attribution(events: DataFrame) -> DataFrame:
    """Count opens and conversions per campaign, using last-touch attribution within a session."""
    kind = F.col("kind")
    is_open = kind.isin(*NOTIFICATION_OPENS)
    # The max of this struct is the latest touch, with ties broken by the lowest event id.
    touch = make_struct(
        micros=F.col("event_timestamp"),
        precedence=F.bitwise_not("event_id"),
        campaign_id=F.col("campaign_id"),
    )
    timeline = with_running_aggregates(
        _opens_and_conversions(events).filter(is_open | has_session_keys()),
        SESSION_KEYS,
        {"touch": Measure(F.max, F.when(is_open, touch))},
        strict=True,
    )
    attributed_campaign = F.when(is_open, F.col("campaign_id")).otherwise(
        F.col("touch.campaign_id")
    )
    return (
        timeline.filter(is_open | F.col("touch").isNotNull())
        .groupBy(attributed_campaign.alias("campaign_id"))
        .agg(
            F.count_if(is_open).alias("opens"),
            F.count_if(kind == LEGACY_OPEN).alias("legacy_opens"),
            F.count_if(kind == "claim").alias("claims"),
            F.count_if(kind == "payment").alias("payments"),
        )
    )
