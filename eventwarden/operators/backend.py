"""Reconcile individual conversions against payment provider and claims API records.

Backend tables grow with the event log, so they are aggregated to one row per key and use a shuffle
join. Placeholder ids cause key skew, which :func:`lookup` handles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.dates import MICROS_PER_HOUR, MICROS_PER_SECOND
from eventwarden.functions.events import (
    EVENT_ORDER,
    app_version,
    count_devices,
    has_event_name,
)
from eventwarden.functions.logic import (
    alias_columns,
    explode_structs,
    first_match,
    make_struct,
    translate,
)
from eventwarden.functions.params import amount_param, string_params
from eventwarden.functions.text import is_not_blank
from eventwarden.operators.conversions import CONVERSION_KEY, conversion_rows
from eventwarden.operators.keyed import lookup, union_by_name
from eventwarden.operators.timeline import Measure, with_running_aggregates
from eventwarden.vocabulary import BUSINESS_KEYS, CLAIM, PAYMENT

LAG_COLUMNS = {"p10_seconds": 0.1, "p50_seconds": 0.5, "p90_seconds": 0.9}


def is_success() -> Column:
    """True for backend rows whose status is exactly ``succeeded``."""
    return F.col("status").eqNullSafe("succeeded")


def backend_outcomes(
    payments: DataFrame | None = None,
    claims: DataFrame | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Aggregate the backend tables to one row per conversion event name and business key.

    ``succeeded`` is true if any record succeeded, ``confirmed_micros`` is the earliest known
    success time, and ``backend_statuses`` lists the distinct statuses. ``extra_aggs`` are
    additional aggregates over the tables' columns.
    """
    backend_records = union_by_name(
        table.withColumns(
            {"event_name": F.lit(name), "business_key": F.col(BUSINESS_KEYS[name])}
        )
        for name, table in ((PAYMENT, payments), (CLAIM, claims))
        if table is not None
    )
    return (
        backend_records.filter(is_not_blank("business_key"))
        .groupBy(*CONVERSION_KEY)
        .agg(
            F.bool_or(is_success()).alias("succeeded"),
            F.min(F.when(is_success(), F.col("confirmed_micros"))).alias(
                "confirmed_micros"
            ),
            F.array_join(F.sort_array(F.collect_set("status")), ",").alias(
                "backend_statuses"
            ),
            *alias_columns(extra_aggs),
        )
    )


def successful_payments(payments: DataFrame) -> DataFrame:
    """Return successful backend payments that have a confirmation time and a transaction id."""
    has_timestamp = F.col("confirmed_micros").isNotNull()
    return payments.filter(
        is_success() & has_timestamp & is_not_blank("transaction_id")
    )


def first_settlement() -> Column:
    """Aggregate to the ``amount`` and ``currency`` of a transaction's first timestamped success.

    Ties are broken by ascending amount, then currency, with nulls last.
    """
    confirmed_at, amount, currency = map(
        F.col, ("confirmed_micros", "amount", "currency")
    )
    sort_key = F.struct(
        confirmed_at, amount.isNull(), amount, currency.isNull(), currency
    )
    return F.min_by(
        F.struct(amount, currency),
        F.when(is_success() & confirmed_at.isNotNull(), sort_key),
    )


def settled_payments(payments: DataFrame) -> DataFrame:
    """Return each transaction's earliest success time and its :func:`first_settlement`."""
    aggs = F.min("confirmed_micros").alias(
        "confirmed_micros"
    ), first_settlement().alias("settlement")
    settlements = successful_payments(payments).groupBy("transaction_id").agg(*aggs)
    return settlements.select("transaction_id", "confirmed_micros", "settlement.*")


def _with_outcomes(
    events: DataFrame, outcomes: DataFrame, *columns: Column | str
) -> DataFrame:
    return lookup(conversion_rows(events, *columns), outcomes, CONVERSION_KEY, "inner")


def fired_before_confirmation(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return conversions that precede backend confirmation, which suggests they fired on tap."""
    early_micros = F.try_subtract("confirmed_micros", "event_timestamp")
    return (
        _with_outcomes(events, outcomes, "platform", app_version())
        .filter(F.col("event_timestamp") < F.col("confirmed_micros"))
        .select(
            "event_id",
            *CONVERSION_KEY,
            "platform",
            "app_version",
            "confirmed_micros",
            early_micros.alias("early_micros"),
        )
        .distinct()
    )


def fired_without_success(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return conversions whose business key exists in the backend but has no successful record."""
    unsuccessful = _with_outcomes(events, outcomes.filter(~F.col("succeeded")))
    return unsuccessful.select(
        "event_id", *CONVERSION_KEY, "backend_statuses"
    ).distinct()


def confirmation_lag_quantiles(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute per-build quantiles of the seconds from backend confirmation to conversion event."""
    lag_seconds = (
        F.try_subtract("event_timestamp", "confirmed_micros") / MICROS_PER_SECOND
    )
    quantiles = F.percentile_approx("lag", list(LAG_COLUMNS.values()))
    group_keys = ("event_name", "platform", "app_version")
    confirmed_outcomes = outcomes.dropna(subset="confirmed_micros")
    return (
        _with_outcomes(events, confirmed_outcomes, "platform", app_version())
        .select("event_id", *group_keys, lag_seconds.alias("lag"))
        .distinct()
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("lag") < 0).alias("early_events"),
            *(quantiles[index].alias(name) for index, name in enumerate(LAG_COLUMNS)),
        )
    )


def match_confirmations(
    events: DataFrame, confirmations: DataFrame, tolerance_micros: int = MICROS_PER_HOUR
) -> DataFrame:
    """Match each distinct payment event to its transaction's first success within the tolerance.

    The verdict is ``unconfirmed`` if there is no match, ``early`` if the event precedes its match,
    and ``confirmed`` otherwise. A running minimum in reverse time order gives the only candidate
    at the start of each event's tolerance window, which avoids a range join.
    """
    event_time = F.col("event_timestamp")
    confirmed_at = F.col("confirmed_micros")
    window_starts = events.withColumn(
        "moment", F.try_subtract(event_time, F.lit(tolerance_micros))
    )
    timeline = with_running_aggregates(
        union_by_name(
            [window_starts, confirmations.withColumn("moment", confirmed_at)]
        ),
        ["transaction_id"],
        {"candidate": Measure(F.min, confirmed_at)},
        backwards=True,
        time="moment",
        distinct=True,
    )
    match_time = F.when(
        F.try_subtract("candidate", event_time) <= tolerance_micros, F.col("candidate")
    )
    verdict_conditions = {
        "unconfirmed": match_time.isNull(),
        "early": event_time < match_time,
    }
    return timeline.filter(event_time.isNotNull()).select(
        *events.columns,
        match_time.alias("confirmed_micros"),
        first_match(verdict_conditions, "confirmed").alias("verdict"),
    )


def unknown_business_ids(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return transaction and claim ids that appear on any event but not in the backend."""
    id_params = BUSINESS_KEYS.values()
    event_columns = (*EVENT_ORDER, "user_pseudo_id")
    logged_ids = (
        events.select(*event_columns, *string_params(*id_params))
        .select(
            *event_columns,
            explode_structs(
                make_struct(id_kind=key, business_id=F.col(key)) for key in id_params
            ),
        )
        .filter(is_not_blank("business_id"))
    )
    backend_ids = outcomes.select(
        translate("event_name", BUSINESS_KEYS).alias("id_kind"),
        F.col("business_key").alias("business_id"),
    )
    return (
        lookup(logged_ids, backend_ids, backend_ids.columns, "left_anti")
        .distinct()
        .groupBy(*backend_ids.columns)
        .agg(
            F.count("*").alias("events"),
            count_devices(),
            F.min("event_timestamp").alias("first_micros"),
        )
    )


def exactly_once(
    events: DataFrame, outcomes: DataFrame, event_name: str = CLAIM
) -> DataFrame:
    """Return backend successes whose conversion event is missing or duplicated."""
    event_counts = (
        conversion_rows(events.filter(has_event_name(event_name)))
        .groupBy("business_key")
        .agg(F.count_distinct("event_id").alias("firings"))
    )
    num_events = F.coalesce("firings", F.lit(0))
    return (
        outcomes.filter(has_event_name(event_name) & F.col("succeeded"))
        .join(event_counts, "business_key", "left")
        .filter(num_events != 1)
        .select(
            F.col("business_key").alias(BUSINESS_KEYS[event_name]),
            num_events.alias("firings"),
            first_match({"missing": num_events == 0}, "duplicated").alias("problem"),
            "confirmed_micros",
        )
    )


def minor_unit_amounts(
    events: DataFrame, payments: DataFrame, factor_range: tuple[int, int] = (99, 101)
) -> DataFrame:
    """Return payment events with about 100 times the backend amount, indicating a value in cents."""
    payment_events = conversion_rows(
        events.filter(has_event_name(PAYMENT)),
        "platform",
        app_version(),
        amount_param().alias("event_amount"),
    ).withColumnRenamed("business_key", "transaction_id")
    settlements = settled_payments(payments).withColumnRenamed(
        "amount", "backend_amount"
    )
    min_amount, max_amount = (
        F.col("backend_amount") * factor for factor in factor_range
    )
    return (
        lookup(
            payment_events,
            settlements.filter(F.col("backend_amount") > 0),
            ["transaction_id"],
            "inner",
        )
        .filter(F.col("event_amount").between(min_amount, max_amount))
        .select(
            "event_id",
            "transaction_id",
            "platform",
            "app_version",
            "event_amount",
            "backend_amount",
        )
        .distinct()
    )
