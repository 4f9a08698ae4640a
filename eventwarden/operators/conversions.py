"""Deduplicated fact tables and duplicate analysis for payments and claim submissions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.dates import MICROS_PER_SECOND
from eventwarden.functions.events import (
    EVENT_ORDER,
    app_version,
    business_key,
    event_date,
    last_event_time,
    has_event_name,
    upper_platform,
)
from eventwarden.functions.logic import first_match, translate
from eventwarden.functions.numbers import MONEY_TOTAL_TYPE, money_total, percent
from eventwarden.functions.params import amount_param, param, string_params
from eventwarden.functions.text import blank_to_null, is_blank, is_not_blank
from eventwarden.operators.events import filter_events
from eventwarden.operators.fences import select_with_barrier
from eventwarden.operators.keyed import first_per_key, lookup, union_by_name
from eventwarden.operators.timeline import Measure, with_running_aggregates
from eventwarden.sources.scratch import materialize
from eventwarden.vocabulary import CLAIM, CLAIM_SUBMISSIONS, CONVERSIONS, PAYMENT

# Deduplication key: identifies a conversion regardless of how many times it fired.
CONVERSION_KEY = ("event_name", "business_key")

# Deduplication key that also covers deprecated event names: conversion kind and business key.
FACT_KEY = ("kind", "business_key")
KINDS = {PAYMENT: "payment", **dict.fromkeys(CLAIM_SUBMISSIONS, "claim")}
KIND_KEYS = {PAYMENT: "transaction_id", **dict.fromkeys(CLAIM_SUBMISSIONS, "claim_id")}

# ``shard_firings`` stores the event count per shard, which makes replays idempotent.
FACT_SCHEMA = """
    kind string, business_key string, event_id bigint, event_timestamp bigint, event_date date,
    platform string, user_id string, first_shard date, last_shard date, firings bigint,
    shard_firings array<struct<shard_date: date, firings: bigint>>
"""


def conversion_rows(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select conversion events with their ordering columns, name, business key and ``columns``."""
    conversions = filter_events(events, CONVERSIONS)
    return select_with_barrier(
        conversions, *EVENT_ORDER, "event_name", business_key(), *columns
    )


def keyed_conversions(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select conversions with ``kind`` and a non-blank ``business_key``, deprecated names included."""
    key_columns = translate("event_name", KINDS).alias("kind"), business_key(KIND_KEYS)
    projected = select_with_barrier(
        filter_events(events, list(KINDS)), *key_columns, *EVENT_ORDER, *columns
    )
    return projected.filter(is_not_blank("business_key"))


def _filter_with_key(
    events: DataFrame, event_names: Sequence[str], key: str, *columns: Column | str
) -> DataFrame:
    """Select the events in ``event_names`` whose ``key`` parameter is not blank."""
    projected = select_with_barrier(
        filter_events(events, event_names), *string_params(key), *EVENT_ORDER, *columns
    )
    return projected.filter(is_not_blank(key))


def earliest_payments(
    events: DataFrame, *columns: Column | str, **aggregates: Column
) -> DataFrame:
    """Return the earliest ``payment_completed`` per transaction, with the given columns."""
    payments = _filter_with_key(events, [PAYMENT], "transaction_id", *columns)
    return first_per_key(payments, ["transaction_id"], **aggregates)


def _source_columns() -> list[Column]:
    return [
        F.col("user_pseudo_id"),
        *string_params("user_id"),
        F.col("platform"),
        app_version(),
    ]


def claim_facts(events: DataFrame) -> DataFrame:
    """Deduplicate claims to their earliest submission, with a count of distinct events."""
    submissions = _filter_with_key(
        events,
        CLAIM_SUBMISSIONS,
        "claim_id",
        F.col("event_name").alias("source_name"),
        F.struct(
            *_source_columns(), *string_params("claim_type", "has_documents")
        ).alias("details"),
    )
    facts = first_per_key(
        submissions, ["claim_id"], firings=F.count_distinct("event_id")
    )
    return facts.select(
        "claim_id",
        "event_id",
        "source_name",
        "event_timestamp",
        event_date(),
        "details.*",
        "firings",
    )


def payment_facts(events: DataFrame) -> DataFrame:
    """Deduplicate transactions to their earliest completion, with a count of distinct events."""
    details = F.struct(
        *_source_columns(),
        *string_params("claim_id"),
        amount_param().alias("amount"),
        *string_params("currency", "payment_method"),
    )
    facts = earliest_payments(
        events, details.alias("details"), firings=F.count_distinct("event_id")
    )
    return facts.select(
        "transaction_id",
        "event_id",
        "event_timestamp",
        event_date(),
        "details.*",
        "firings",
    )


def shard_facts(events: DataFrame) -> DataFrame:
    """Return the earliest event and the distinct event count per conversion and shard."""
    return first_per_key(
        keyed_conversions(events, "platform", *string_params("user_id"), "shard_date"),
        [*FACT_KEY, "shard_date"],
        firings=F.count_distinct("event_id"),
    )


def conversion_fact_changes(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return the rows to upsert into a conversion fact table for a batch of :func:`shard_facts`.

    Duplicates of an event land in the same shard, so a key's ``firings`` is the sum over its
    shards. Replaying a shard replaces its count, so nothing changes unless the count increased.
    """
    stored_shard_facts = stored.select(
        *FACT_KEY, *EVENT_ORDER, "platform", "user_id", F.inline("shard_firings")
    )
    merged_shard_facts = first_per_key(
        union_by_name(
            [arrived, stored_shard_facts.withColumn("stored", F.col("firings"))]
        ),
        [*FACT_KEY, "shard_date"],
        share=F.max("firings"),
        has_grown=~F.max("firings").eqNullSafe(F.max("stored")),
    )
    # A key has one entry per shard date, so the collected list is bounded by the number of days.
    shard_entry = F.struct("shard_date", F.col("share").alias("firings"))
    facts = first_per_key(
        merged_shard_facts.drop("firings", "stored"),
        FACT_KEY,
        first_shard=F.min("shard_date"),
        last_shard=F.max("shard_date"),
        firings=F.sum("share"),
        shard_firings=F.sort_array(F.collect_list(shard_entry)),
        is_changed=F.bool_or("has_grown"),
    )
    return (
        facts.filter("is_changed")
        .withColumn("event_date", event_date())
        .select(*stored.columns)
    )


def link_payments_to_claims(events: DataFrame) -> DataFrame:
    """Join each payment to its submitted claim, with a status that explains unmatched payments."""
    user = blank_to_null(param("user_id")).alias("user")
    conversions = keyed_conversions(
        events, *string_params("claim_id", "claim_type"), user
    )
    facts = materialize(first_per_key(conversions, FACT_KEY))
    payments = facts.filter(F.col("kind") == "payment").select(
        F.col("business_key").alias("transaction_id"),
        "claim_id",
        F.col("event_timestamp").alias("paid_micros"),
        F.col("user").alias("payer"),
    )
    claims = facts.filter(F.col("kind") == "claim").select(
        "claim_id",
        "claim_type",
        F.col("event_timestamp").alias("submitted_micros"),
        F.col("user").alias("claimant"),
    )
    status = first_match(
        {
            "no_claim_id": is_blank("claim_id"),
            "linked": F.col("submitted_micros").isNotNull(),
        },
        "claim_not_found",
    )
    return lookup(payments, claims, ["claim_id"]).select(
        "transaction_id",
        "claim_id",
        "paid_micros",
        status.alias("link_status"),
        "claim_type",
        "submitted_micros",
        (F.col("payer") == F.col("claimant")).alias("same_user"),
    )


def duplicate_gaps(
    events: DataFrame, race_threshold_seconds: int = 1, max_double_tap_seconds: int = 30
) -> DataFrame:
    """Return each duplicate conversion with the gap since the previous event and a likely cause."""
    conversions = with_running_aggregates(
        conversion_rows(events).filter(is_not_blank("business_key")),
        CONVERSION_KEY,
        {"previous": Measure(F.max, F.struct(*EVENT_ORDER))},
        strict=True,
        tiebreak="event_id",
        distinct=True,
    )
    gap_micros = F.try_subtract("event_timestamp", "previous.event_timestamp")
    causes = {
        "callback_race": gap_micros < race_threshold_seconds * MICROS_PER_SECOND,
        "double_tap": gap_micros <= max_double_tap_seconds * MICROS_PER_SECOND,
    }
    return conversions.filter(F.col("previous").isNotNull()).select(
        "event_id",
        *CONVERSION_KEY,
        F.col("previous.event_id").alias("previous_event_id"),
        gap_micros.alias("gap_micros"),
        first_match(causes, "retry").alias("cause"),
    )


def conflicting_outcomes(events: DataFrame) -> DataFrame:
    """Find transactions reported as both completed and failed, with their latest outcome."""
    is_completed = has_event_name(PAYMENT)
    is_failed = has_event_name("payment_failed")
    last_outcome = first_match(
        {"completed": last_event_time(is_completed) > last_event_time(is_failed)},
        "failed",
    )
    return (
        _filter_with_key(
            events, [PAYMENT, "payment_failed"], "transaction_id", "event_name"
        )
        .distinct()
        .groupBy("transaction_id")
        .agg(
            F.count_if(is_completed).alias("completed_events"),
            F.count_if(is_failed).alias("failed_events"),
            last_outcome.alias("last_outcome"),
        )
        .filter((F.col("completed_events") > 0) & (F.col("failed_events") > 0))
    )


def conversion_inflation(events: DataFrame) -> DataFrame:
    """Compare the raw and deduplicated claim conversion rates per platform.

    An event without a claim id cannot be matched to another, so it counts as a separate claim.
    """
    claim_id = blank_to_null(param("claim_id"))
    claim_counts = (
        filter_events(events, ["claim_started", CLAIM])
        .select(upper_platform(), "event_name", "event_id", claim_id.alias("claim_id"))
        .withColumn("event_id", F.when(F.col("claim_id").isNull(), F.col("event_id")))
        .groupBy("platform", "event_name", "claim_id", "event_id")
        .count()
    )
    stages = {
        "starts": has_event_name("claim_started"),
        "submissions": has_event_name(CLAIM),
    }
    raw_counts = {
        stage: F.when(is_stage, F.col("count")).otherwise(0)
        for stage, is_stage in stages.items()
    }
    totals = claim_counts.groupBy("platform").agg(
        *(F.sum(count).alias(f"raw_{stage}") for stage, count in raw_counts.items()),
        *(
            F.count_if(is_stage).alias(f"unique_{stage}")
            for stage, is_stage in stages.items()
        ),
    )
    return totals.withColumns(
        {
            f"{prefix}_cvr": percent(f"{prefix}_submissions", f"{prefix}_starts")
            for prefix in ("raw", "unique")
        }
    )


def revenue_report(events: DataFrame) -> DataFrame:
    """Compute deduplicated gross, refunded and net revenue per date, platform and currency."""
    transactions = _filter_with_key(
        events,
        [PAYMENT, "payment_refunded"],
        "transaction_id",
        "event_name",
        "platform",
        *string_params("currency"),
        amount_param().alias("amount"),
    )
    is_payment = has_event_name(PAYMENT)
    gross = money_total(F.when(is_payment, F.col("amount")))
    refunded = money_total(F.when(~is_payment, F.col("amount")))
    return (
        first_per_key(transactions, ["event_name", "transaction_id"])
        .groupBy(event_date(), "platform", "currency")
        .agg(
            F.count_if(is_payment).alias("payments"),
            F.count_if(~is_payment).alias("refunds"),
            gross.alias("gross_amount"),
            refunded.alias("refunded_amount"),
            (gross - refunded).cast(MONEY_TOTAL_TYPE).alias("net_amount"),
        )
    )
