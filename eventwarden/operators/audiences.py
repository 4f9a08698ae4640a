"""Build lifecycle campaign audiences from CRM accounts, activity and consent."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.events import event_date, last_event_time, has_event_name
from eventwarden.functions.logic import (
    alias_columns,
    apply_to_columns,
    first_match,
    holds,
)
from eventwarden.functions.params import param, string_params
from eventwarden.functions.text import blank_to_null, is_not_blank
from eventwarden.operators.catalog import migrate_param_keys
from eventwarden.operators.consent import (
    attach_consent,
    consent_choices,
    current_consent,
)
from eventwarden.operators.events import filter_events
from eventwarden.operators.fences import select_with_barrier
from eventwarden.operators.keyed import first_per_key, lookup
from eventwarden.operators.trust import is_non_production
from eventwarden.vocabulary import CLAIM_SUBMISSIONS

# Event names for each account lifecycle milestone, including deprecated names.
MILESTONES = {
    "onboarding": ("onboarding_started", "onboarding_step_completed", "step_done"),
    "onboarded": ("onboarding_completed",),
    "claimed": CLAIM_SUBMISSIONS,
}
ONBOARDING_STEPS = 6

# An ingestion lag above this limit is attributed to device clock skew.
MAX_LAG_DAYS = 21


def _signed_in_events(events: DataFrame) -> DataFrame:
    """Return signed-in events, flagging production events with analytics consent as ``usable``."""
    step = param("step_index", "integer")
    is_valid_step = has_event_name(*MILESTONES["onboarding"]) & step.between(
        1, ONBOARDING_STEPS
    )
    has_valid_lag = F.datediff("shard_date", event_date()).between(0, MAX_LAG_DAYS)
    activity = select_with_barrier(
        migrate_param_keys(events),
        "user_pseudo_id",
        "event_timestamp",
        "event_name",
        param("user_id").alias("user_id"),
        F.when(is_valid_step, step).alias("step"),
        F.when(has_event_name("claim_started"), blank_to_null(param("claim_id"))).alias(
            "claim_id"
        ),
        F.when(has_valid_lag, event_date())
        .otherwise(F.col("shard_date"))
        .alias("active_on"),
        (~is_non_production()).alias("is_production"),
    )
    signed_in = activity.filter(
        is_not_blank("user_pseudo_id") & is_not_blank("user_id")
    )
    is_usable = F.col("analytics") & F.col("is_production")
    return attach_consent(signed_in, consent_choices(events)).withColumn(
        "usable", is_usable
    )


def _devices_with_marketing_consent(events: DataFrame) -> DataFrame:
    latest_consent = current_consent(consent_choices(events))
    return latest_consent.filter("analytics AND marketing").select("user_pseudo_id")


def _latest_consented_activity(events: DataFrame, run_date: date) -> DataFrame:
    """Return the latest activity as of the run date for accounts whose devices all allow marketing."""
    events_to_date = events.filter(F.col("shard_date") <= run_date)
    is_usable = F.col("usable")
    has_claim_id = F.col("claim_id").isNotNull()
    activity_aggs = {
        "last_active": F.max(F.when(is_usable, F.col("active_on"))),
        "last_onboarding_step": F.max(F.when(is_usable, F.col("step"))),
        "started_without_id": last_event_time(
            is_usable & has_event_name("claim_started") & ~has_claim_id
        ),
        **{
            name: last_event_time(is_usable & has_event_name(*names))
            for name, names in MILESTONES.items()
        },
    }
    activity_by_claim = (
        _signed_in_events(events_to_date)
        .groupBy(
            "user_id",
            "user_pseudo_id",
            F.when(is_usable, F.col("claim_id")).alias("claim_id"),
        )
        .agg(*alias_columns(activity_aggs))
    )
    submitted_claims = filter_events(events_to_date, CLAIM_SUBMISSIONS).select(
        *string_params("claim_id")
    )
    submitted_claims = submitted_claims.distinct().withColumn(
        "is_submitted", F.lit(True)
    )
    devices = _devices_with_marketing_consent(events_to_date).intersect(
        _devices_with_marketing_consent(events)
    )
    devices = devices.withColumn("permitted", F.lit(True))
    return (
        lookup(
            lookup(activity_by_claim, submitted_claims, ["claim_id"]),
            devices,
            ["user_pseudo_id"],
        )
        .groupBy("user_id")
        .agg(
            F.bool_and(holds("permitted")).alias("permitted"),
            F.bool_or(has_claim_id & ~holds("is_submitted")).alias("has_open_claim"),
            *apply_to_columns(F.max, activity_aggs),
        )
        .filter("permitted")
    )


def reengagement_audience(
    events: DataFrame,
    crm_users: DataFrame,
    run_date: date,
    *,
    stalled_days: int = 2,
    dormant_days: int = 14,
) -> DataFrame:
    """Return one row per CRM account to contact, with the most specific matching trigger.

    ``claim_unfinished``: the account started a claim with no logged submission, regardless of
    sender or event order. A start without a claim id stays open until the account's next submission.
    ``onboarding_stalled``: the account started onboarding but did not complete it. Both require
    ``stalled_days`` of inactivity. ``dormant``: the account has been inactive for ``dormant_days``.
    Events with an implausible timestamp fall back to their ingestion date.

    Consent is denied by default: an account is excluded unless all of its devices grant both
    analytics and marketing consent. Shards after the run date are used only for consent withdrawals.
    """
    created_date = F.col("created_date")
    segment = F.col("segment")
    accounts = first_per_key(
        crm_users,
        ["user_id"],
        order=[segment.isNull(), created_date.isNull(), created_date, segment],
    )
    days_inactive = F.datediff(F.lit(run_date), "last_active")
    started_at = F.col("started_without_id")
    is_stalled = days_inactive >= stalled_days
    has_unmatched_start = started_at.isNotNull() & ~holds(
        F.col("claimed") >= started_at
    )
    is_onboarding_incomplete = (
        F.col("onboarding").isNotNull() & F.col("onboarded").isNull()
    )
    triggers = {
        "claim_unfinished": is_stalled
        & (F.col("has_open_claim") | has_unmatched_start),
        "onboarding_stalled": is_stalled & is_onboarding_incomplete,
        "dormant": days_inactive >= dormant_days,
    }
    return (
        accounts.join(_latest_consented_activity(events, run_date), "user_id")
        .select(
            "user_id",
            "segment",
            first_match(triggers).alias("trigger"),
            "last_onboarding_step",
            "last_active",
            days_inactive.alias("days_inactive"),
        )
        .dropna(subset="trigger")
    )
