"""Jobs that reconcile the event log against the payment export and the claims API log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventwarden.operators import backend, reconciliation, validity
from eventwarden.plans.common import read_outcomes
from eventwarden.sources.scratch import resolve_output_path
from eventwarden.sources.shards import scan_events
from eventwarden.sources.sinks import rebalance_partitions, replace_table
from eventwarden.sources.tables import (
    BACKEND_CLAIMS,
    BACKEND_PAYMENTS,
    PARAM_DICTIONARY,
)


def reconciliation_checks(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Reconcile daily payment counts, claim counts and transaction IDs; write results by date."""
    events = scan_events(spark, source)
    outcomes = read_outcomes(spark, source)
    results = rebalance_partitions(
        reconciliation.reconciliation_checks(events, outcomes), "event_date"
    )
    return replace_table(
        results, resolve_output_path(spark, output, "reconciliation"), "event_date"
    )


def count_gap_causes(spark: SparkSession, source: str) -> DataFrame:
    """Break down the full daily gap between analytics and backend conversion counts by cause."""
    return reconciliation.count_gap_causes(
        scan_events(spark, source), read_outcomes(spark, source)
    )


def revenue_gap(spark: SparkSession, source: str) -> DataFrame:
    """Compare analytics revenue with the payment export per currency, by day and by month."""
    events = scan_events(spark, source)
    payments = BACKEND_PAYMENTS.read(spark, source)
    return reconciliation.revenue_gap(events, payments)


def revenue_gap_streaks(spark: SparkSession, source: str) -> DataFrame:
    """Find streaks of three or more consecutive days with a revenue gap above 2%."""
    events = scan_events(spark, source)
    payments = BACKEND_PAYMENTS.read(spark, source)
    return reconciliation.revenue_gap_streaks(
        reconciliation.revenue_gap(events, payments, ["day"])
    )


def minor_unit_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Find payment events whose amount was sent in cents instead of major currency units."""
    events = scan_events(spark, source)
    payments = BACKEND_PAYMENTS.read(spark, source)
    return backend.minor_unit_amounts(events, payments)


def fired_before_confirmation(spark: SparkSession, source: str) -> DataFrame:
    """Find conversions timestamped before the backend confirmed success."""
    events = scan_events(spark, source)
    outcomes = read_outcomes(spark, source)
    return backend.fired_before_confirmation(events, outcomes)


def fired_without_success(spark: SparkSession, source: str) -> DataFrame:
    """Find conversions whose backend record never succeeded (e.g. failed, pending or draft)."""
    return backend.fired_without_success(
        scan_events(spark, source), read_outcomes(spark, source)
    )


def confirmation_lag_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute confirmation-to-event lag quantiles per build; negative lags mean a wrong trigger."""
    events = scan_events(spark, source)
    outcomes = read_outcomes(spark, source)
    return backend.confirmation_lag_quantiles(events, outcomes)


def unknown_business_ids(spark: SparkSession, source: str) -> DataFrame:
    """Find logged IDs the backend never issued, such as client-generated IDs and placeholders."""
    return backend.unknown_business_ids(
        scan_events(spark, source), read_outcomes(spark, source)
    )


def claims_exactly_once(spark: SparkSession, source: str) -> DataFrame:
    """Find successful backend claims whose submission event is missing or duplicated."""
    outcomes = backend.backend_outcomes(claims=BACKEND_CLAIMS.read(spark, source))
    return backend.exactly_once(scan_events(spark, source), outcomes)


def event_validity(spark: SparkSession, source: str) -> DataFrame:
    """Validate each conversion's parameters, timing, user, consent and per-session uniqueness."""
    events = scan_events(spark, source)
    param_dictionary = PARAM_DICTIONARY.read(spark, source)
    return validity.event_validity(
        events, param_dictionary, read_outcomes(spark, source)
    )


def event_contract_qa(spark: SparkSession, source: str) -> DataFrame:
    """Count violations of each of the eleven QA rules for the two conversion events."""
    payments = BACKEND_PAYMENTS.read(spark, source)
    claims = BACKEND_CLAIMS.read(spark, source)
    return validity.event_contract_qa(scan_events(spark, source), payments, claims)
