"""Reconciliation of daily event log totals against the backend."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventwarden.functions.dates import streak_id, utc_date
from eventwarden.functions.events import event_date, has_event_name
from eventwarden.functions.logic import (
    explode_structs,
    apply_to_columns,
    holds,
    make_struct,
    translate,
)
from eventwarden.functions.numbers import MONEY_TOTAL_TYPE, money_total, percent
from eventwarden.functions.params import amount_param, string_params
from eventwarden.functions.text import is_not_blank
from eventwarden.operators.backend import settled_payments
from eventwarden.operators.conversions import (
    CONVERSION_KEY,
    conversion_rows,
    earliest_payments,
)
from eventwarden.operators.events import filter_events
from eventwarden.operators.keyed import union_by_name
from eventwarden.vocabulary import CLAIM, PAYMENT

# Signal names used in the results, and the conversion event each one applies to.
COUNT_SIGNALS = {PAYMENT: "payment_count", CLAIM: "claim_count"}
MATCH_SIGNAL = "transaction_match"
SIGNAL_EVENTS = {signal: name for name, signal in COUNT_SIGNALS.items()} | {
    MATCH_SIGNAL: PAYMENT
}

# A daily count passes if it differs from the backend count by less than this percentage.
COUNT_TOLERANCES = {PAYMENT: 2, CLAIM: 1}


def _confirmation_date() -> Column:
    return utc_date(F.col("confirmed_micros")).alias("event_date")


def _daily_counts(conversions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count ``logged`` rows, ``confirmed`` keys, ``ids`` and ``known_ids`` by conversion and date.

    Events are pre-aggregated, so each window partition has at most one logged row per date.
    """
    logged_counts = conversions.groupBy(*CONVERSION_KEY, event_date()).agg(
        F.count("*").alias("rows")
    )
    backend_records = outcomes.select(
        *CONVERSION_KEY, _confirmation_date(), F.lit(0).alias("rows")
    )
    is_backend = F.col("rows") == 0
    is_logged_id = ~is_backend & is_not_blank("business_key")
    return (
        logged_counts.unionByName(backend_records)
        .withColumn(
            "is_known", F.bool_or(is_backend).over(Window.partitionBy(*CONVERSION_KEY))
        )
        .dropna(subset="event_date")
        .groupBy("event_name", "event_date")
        .agg(
            F.sum("rows").alias("logged"),
            F.count_if(is_backend).alias("confirmed"),
            F.count_if(is_logged_id).alias("ids"),
            F.count_if(is_logged_id & F.col("is_known")).alias("known_ids"),
        )
    )


def _build_check_result(
    signal: Column, count_cols: tuple[str, str], value: Column, passed: Column
) -> Column:
    analytics_count, backend_count = map(F.col, count_cols)
    return make_struct(
        signal=signal,
        event_date=F.col("event_date"),
        analytics_count=analytics_count,
        backend_count=backend_count,
        value_pct=value,
        passed=holds(passed),
        priority=F.when(~holds(passed), "P0"),
    )


def reconcile_counts(tolerances: Mapping[str, float]) -> Column:
    """Build the check comparing daily conversion row counts with backend confirmations."""
    gap_pct = percent(F.abs(F.col("logged") - F.col("confirmed")), "confirmed")
    signal = translate("event_name", COUNT_SIGNALS)
    tolerance = translate("event_name", tolerances)
    return _build_check_result(
        signal, ("logged", "confirmed"), gap_pct, gap_pct < tolerance
    )


def transaction_match_rate(threshold_pct: float) -> Column:
    """Build the check on the daily percentage of logged transaction IDs found in the backend.

    A backend record in any state counts as a match. The signal is null on days with no logged IDs.
    """
    match_pct = percent("known_ids", "ids")
    signal = F.when(has_event_name(PAYMENT) & (F.col("ids") > 0), MATCH_SIGNAL)
    return _build_check_result(
        signal, ("ids", "known_ids"), match_pct, match_pct > threshold_pct
    )


def reconcile_conversions(
    conversions: DataFrame,
    outcomes: DataFrame,
    tolerances: Mapping[str, float] = COUNT_TOLERANCES,
    match_threshold_pct: float = 99,
) -> DataFrame:
    """Compute both count signals and the transaction match rate in one pass over each input."""
    signals = [
        reconcile_counts(tolerances),
        transaction_match_rate(match_threshold_pct),
    ]
    return (
        _daily_counts(conversions, outcomes)
        .select(explode_structs(signals))
        .dropna(subset="signal")
    )


def reconciliation_checks(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Reconcile logged conversions with the backend. Any failure is a P0 issue."""
    return reconcile_conversions(conversion_rows(events), outcomes)


def _daily_key_counts(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row per conversion key and logged date, plus one per backend record.

    Each row includes the dates its key was first logged and confirmed. Events are pre-aggregated,
    so each window partition has at most one logged row per date.
    """
    logged_counts = (
        conversion_rows(events)
        .groupBy(*CONVERSION_KEY, event_date())
        .agg(F.count("*").alias("rows"), F.count_distinct("event_id").alias("firings"))
    )
    backend_records = outcomes.select(*CONVERSION_KEY, _confirmation_date())
    day = F.col("event_date")
    is_backend = F.col("rows").isNull()
    key_window = Window.partitionBy(*CONVERSION_KEY)
    return union_by_name([logged_counts, backend_records]).withColumns(
        {
            "is_record": is_backend,
            "is_known": F.bool_or(is_backend).over(key_window),
            "logged_on": F.min(F.when(~is_backend, day)).over(key_window),
            "confirmed_on": F.min(F.when(is_backend, day)).over(key_window),
        }
    )


def count_gap_causes(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Break down the gap between logged and backend counts by cause, per conversion and date.

    Starting from ``analytics_count``, subtract ``redelivered`` rows, events with a ``missing_key``,
    duplicate keys (``fired_again``), and first occurrences that are ``unknown`` to the backend,
    ``unconfirmed`` or ``confirmed_other_day``. Then add the backend confirmations that were
    ``logged_other_day`` or ``never_logged``. The result is exactly ``backend_count``, so this also
    exposes errors that cancel out in the totals.
    """
    day, logged_on, confirmed_on = map(
        F.col, ("event_date", "logged_on", "confirmed_on")
    )
    row_count, event_count, is_backend = map(F.col, ("rows", "firings", "is_record"))
    has_key = is_not_blank("business_key")
    is_first = has_key & ~is_backend & (day == logged_on)
    metrics = {
        "analytics_count": row_count,
        "redelivered": row_count - event_count,
        "missing_key": F.when(~has_key, event_count),
        "fired_again": F.when(has_key, event_count - is_first.cast("long")),
        "unknown": is_first & ~F.col("is_known"),
        "unconfirmed": is_first & F.col("is_known") & confirmed_on.isNull(),
        "confirmed_other_day": is_first & (confirmed_on != day),
        "logged_other_day": is_backend & (logged_on != day),
        "never_logged": is_backend & logged_on.isNull(),
        "backend_count": is_backend,
    }
    return (
        _daily_key_counts(events, outcomes)
        .dropna(subset="event_date")
        .groupBy("event_name", "event_date")
        .agg(
            *(
                F.sum(metric.cast("long")).alias(name)
                for name, metric in metrics.items()
            )
        )
        .fillna(0)
    )


def revenue_gap(
    events: DataFrame, payments: DataFrame, grains: Sequence[str] = ("day", "month")
) -> DataFrame:
    """Compare logged revenue with backend revenue by period and currency.

    Each source counts a transaction once, using its own date and currency. Supported grains are
    ``day``, ``week``, ``month``, ``quarter`` and ``year``.
    """
    logged = earliest_payments(
        events, *string_params("currency"), amount_param().alias("amount")
    )
    return compare_revenue(logged, settled_payments(payments), grains)


def compare_revenue(
    logged: DataFrame, settled: DataFrame, grains: Sequence[str]
) -> DataFrame:
    """Compute :func:`revenue_gap` from two DataFrames that each have one row per transaction."""
    amount, day = F.col("amount"), F.col("event_date")
    logged = logged.select(event_date(), "currency", amount.alias("analytics_amount"))
    settled = settled.select(
        _confirmation_date(), "currency", amount.alias("backend_amount")
    )
    periods = explode_structs(
        make_struct(
            grain=grain, period_start=day if grain == "day" else F.trunc(day, grain)
        )
        for grain in grains
    )
    gap = F.abs(F.col("analytics_amount") - F.col("backend_amount")).cast(
        MONEY_TOTAL_TYPE
    )
    return (
        union_by_name([logged, settled])
        .select("*", periods)
        .groupBy("grain", "period_start", "currency")
        .agg(*apply_to_columns(money_total, ("analytics_amount", "backend_amount")))
        .withColumns(
            {"gap_amount": gap, "gap_pct": percent(gap, F.abs("backend_amount"))}
        )
    )


def revenue_gap_streaks(
    gaps: DataFrame, threshold_pct: float = 2, min_days: int = 3
) -> DataFrame:
    """Find consecutive days on which a currency's :func:`revenue_gap` exceeds ``threshold_pct``."""
    scaled_threshold = F.abs("backend_amount") * F.lit(Decimal(str(threshold_pct)))
    return (
        gaps.filter(
            (F.col("grain") == "day") & (F.col("gap_amount") * 100 > scaled_threshold)
        )
        .withColumn("run", streak_id("period_start", ["currency"]))
        .groupBy("currency", "run")
        .agg(
            F.min("period_start").alias("start_date"),
            F.max("period_start").alias("end_date"),
            F.count("*").alias("days"),
            money_total("gap_amount").alias("gap_amount"),
        )
        .filter(F.col("days") >= min_days)
        .drop("run")
    )
