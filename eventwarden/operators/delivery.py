"""Reconciliation of tracker calls with the export, which should hold exactly the accepted ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.logic import first_match, holds
from eventwarden.functions.text import is_not_blank
from eventwarden.operators.catalog import migrate_event_names, migrate_param_keys
from eventwarden.operators.conversions import CONVERSION_KEY, conversion_rows
from eventwarden.operators.gates import validate_calls
from eventwarden.operators.keyed import union_by_name


def tracker_delivery(
    calls: DataFrame, events: DataFrame, catalog: DataFrame, backend_outcomes: DataFrame
) -> DataFrame:
    """Classify the delivery outcome of every conversion that has a tracker call or an event.

    The outcome is ``delivered`` or ``lost`` if a call was accepted, ``blocked`` or ``leaked`` if
    all calls were rejected, and ``bypassed`` if there were none. Deprecated names and keys are
    mapped to their replacements. The three sources are unioned and aggregated instead of joined,
    so partial aggregation reduces skew from placeholder keys before the shuffle.
    """
    validated_calls = validate_calls(calls).select(
        *CONVERSION_KEY, "call_id", "called_micros", "accepted", "reject_reason"
    )
    conversions = conversion_rows(
        migrate_param_keys(migrate_event_names(events, catalog))
    )
    calls_and_events = union_by_name(
        [validated_calls, conversions.select(*CONVERSION_KEY, "event_id")]
    )
    calls_and_events = calls_and_events.filter(is_not_blank("business_key")).distinct()

    is_rejected = ~F.col("accepted")
    rejection_order = F.when(is_rejected, F.struct("called_micros", "call_id"))
    accepted_count = F.count_if("accepted")
    rejected_count = F.count_if(is_rejected)
    event_count = F.count("event_id")
    outcome = first_match(
        {
            "delivered": (accepted_count > 0) & (event_count > 0),
            "lost": accepted_count > 0,
            "leaked": (rejected_count > 0) & (event_count > 0),
            "blocked": rejected_count > 0,
            "bypassed": event_count > 0,
        }
    )
    return (
        union_by_name(
            [
                calls_and_events,
                backend_outcomes.filter("succeeded").select(
                    *CONVERSION_KEY, "succeeded"
                ),
            ]
        )
        .groupBy(*CONVERSION_KEY)
        .agg(
            accepted_count.alias("accepted_calls"),
            rejected_count.alias("rejected_calls"),
            event_count.alias("events"),
            outcome.alias("outcome"),
            F.min_by("reject_reason", rejection_order).alias("reject_reason"),
            holds(F.bool_or("succeeded")).alias("backend_succeeded"),
        )
        .dropna(subset="outcome")
    )
