"""Validate conversions against their event definitions, per event and as a QA summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.events import (
    EVENT_ORDER,
    SESSION_KEYS,
    business_key,
    has_session_keys,
    has_event_name,
)
from eventwarden.functions.logic import all_true, explode_structs, holds, make_struct
from eventwarden.functions.params import amount_param, param, string_params
from eventwarden.functions.text import is_blank, is_not_blank
from eventwarden.operators.backend import backend_outcomes, first_settlement
from eventwarden.operators.consent import attach_consent, consent_choices
from eventwarden.operators.conversions import CONVERSION_KEY, conversion_rows
from eventwarden.operators.dictionary import attach_expectations, is_missing
from eventwarden.operators.events import filter_events
from eventwarden.operators.keyed import first_per_key, flag_first, lookup, union_by_name
from eventwarden.operators.reconciliation import compare_revenue, revenue_gap_streaks
from eventwarden.sources.scratch import materialize
from eventwarden.vocabulary import BUSINESS_KEYS, CLAIM, CONVERSIONS, PAYMENT

FAILED_PAYMENT = "payment_failed"

VALIDITY_FLAGS = ("params_ok", "timing_ok", "user_ok", "consent_ok", "unique_ok")

# The QA rules of the two conversion event definitions.
SHARED_QA_RULES = ("key_populated", "after_confirmation", "only_on_success")
QA_RULES = {
    CLAIM: (*SHARED_QA_RULES, "user_populated", "exactly_once"),
    PAYMENT: (
        *SHARED_QA_RULES,
        "no_duplicates",
        "exclusive_outcome",
        "revenue_tolerance",
    ),
}


def validate_payloads(
    events: DataFrame, dictionary: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return conversion rows with ``columns`` and the row-level validity flags.

    ``user_ok``: ``user_id`` is populated. ``params_ok``: all other required parameters have values.
    """
    has_missing_params = F.exists(
        F.array_remove("required_params", "user_id"), is_missing
    )
    return conversion_rows(
        attach_expectations(events, dictionary),
        "user_pseudo_id",
        (~holds(has_missing_params)).alias("params_ok"),
        is_not_blank(param("user_id")).alias("user_ok"),
        *columns,
    )


def validate_context(
    conversions: DataFrame, choices: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return distinct conversions with the validity flags that depend on other records.

    ``timing_ok``: the backend had confirmed the conversion by event time.
    ``consent_ok``: analytics consent was granted as of event time.
    """
    with_consent = attach_consent(conversions, choices, distinct=True)
    return lookup(with_consent, outcomes, CONVERSION_KEY).select(
        *conversions.columns,
        holds(F.col("confirmed_micros") <= F.col("event_timestamp")).alias("timing_ok"),
        F.col("analytics").alias("consent_ok"),
    )


def event_validity(
    events: DataFrame, dictionary: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Compute the five validity flags per conversion, plus ``valid``, which requires all five.

    ``unique_ok`` is false only for a duplicate of the same key within one session.
    """
    payloads = materialize(
        validate_payloads(events, dictionary, *string_params("session_id"))
    )
    has_dedup_keys = is_not_blank("business_key") & has_session_keys()
    ranked = flag_first(payloads, [*CONVERSION_KEY, *SESSION_KEYS]).withColumn(
        "unique_ok", ~has_dedup_keys | F.col("is_first")
    )
    validated = validate_context(
        ranked.drop("session_id"), consent_choices(events), outcomes
    )
    valid = all_true(VALIDITY_FLAGS).alias("valid")
    return validated.select("event_id", "event_name", *VALIDITY_FLAGS, valid)


def _failure(event_name: Column | str, rule: str, is_broken: Column | bool) -> Column:
    return make_struct(event_name=event_name, rule=rule, is_broken=is_broken)


def _failures_by_event(firings: DataFrame, outcomes: DataFrame) -> DataFrame:
    name = F.col("event_name")
    failures = [
        _failure(name, "key_populated", is_blank("business_key")),
        _failure(
            name,
            "after_confirmation",
            F.col("event_timestamp") < F.col("confirmed_micros"),
        ),
        _failure(name, "only_on_success", ~F.col("succeeded")),
        _failure(
            CLAIM, "user_populated", has_event_name(CLAIM) & F.col("is_anonymous")
        ),
    ]
    conversions = filter_events(firings, CONVERSIONS)
    return lookup(conversions, outcomes, CONVERSION_KEY).select(
        explode_structs(failures)
    )


def _failures_by_key(firings: DataFrame, outcomes: DataFrame) -> DataFrame:
    def count_events(name: str) -> Column:
        return F.count_if(has_event_name(name) & F.col("event_id").isNotNull())

    failures = F.array(
        _failure(
            CLAIM, "exactly_once", F.bool_or("succeeded") & (count_events(CLAIM) != 1)
        ),
        _failure(PAYMENT, "no_duplicates", count_events(PAYMENT) > 1),
        _failure(
            PAYMENT,
            "exclusive_outcome",
            F.least(count_events(PAYMENT), count_events(FAILED_PAYMENT)) > 0,
        ),
    )
    combined = union_by_name(
        [
            firings.filter(is_not_blank("business_key")),
            outcomes.filter(has_event_name(CLAIM)),
        ]
    )
    return (
        combined.groupBy("business_key")
        .agg(failures.alias("failures"))
        .select(F.inline("failures"))
    )


def _revenue_failures(firings: DataFrame, outcomes: DataFrame) -> DataFrame:
    payment_events = firings.filter(
        has_event_name(PAYMENT) & is_not_blank("business_key")
    )
    settlements = outcomes.filter(has_event_name(PAYMENT)).dropna(
        subset="confirmed_micros"
    )
    gaps = compare_revenue(
        first_per_key(payment_events, ["business_key"]),
        settlements.select("*", "settlement.*"),
        ["day"],
    )
    return revenue_gap_streaks(gaps).select(
        explode_structs([_failure(PAYMENT, "revenue_tolerance", True)])
    )


def event_contract_qa(
    events: DataFrame, payments: DataFrame, claims: DataFrame
) -> DataFrame:
    """Count failures for each of the eleven QA rules, including rules with no failures.

    Each count matches the number of detail rows returned by another operator. The log and each
    backend table are scanned once, keeping only the columns that the rules need.
    """
    keys = {**BUSINESS_KEYS, FAILED_PAYMENT: "transaction_id"}
    projected = filter_events(events, list(keys)).select(
        *EVENT_ORDER,
        "event_name",
        business_key(keys),
        is_blank(param("user_id")).alias("is_anonymous"),
        *string_params("currency"),
        amount_param().alias("amount"),
    )
    distinct_events = materialize(projected.distinct())
    full_outcomes = backend_outcomes(payments, claims, settlement=first_settlement())
    outcomes = materialize(full_outcomes.drop("backend_statuses"))

    defaults = (
        _failure(name, rule, False)
        for name, rules in QA_RULES.items()
        for rule in rules
    )
    all_rules = events.sparkSession.range(0, 1, numPartitions=1).select(
        explode_structs(defaults)
    )
    checks = (_failures_by_event, _failures_by_key, _revenue_failures)
    return (
        union_by_name(
            [all_rules, *(check(distinct_events, outcomes) for check in checks)]
        )
        .groupBy("event_name", "rule")
        .agg(F.count_if("is_broken").alias("failures"))
        .withColumn("passed", F.col("failures") == 0)
    )
