"""Ordered and unordered funnels over arbitrary stages, and the payment session funnel."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.dates import MICROS_PER_SECOND
from eventwarden.functions.events import (
    EVENT_ORDER,
    SESSION_KEYS,
    app_version,
    first_event_time,
    has_session_keys,
    last_event_time,
    has_event_name,
    session_columns,
    upper_platform,
)
from eventwarden.functions.logic import (
    explode_structs,
    apply_to_columns,
    first_match,
    make_struct,
)
from eventwarden.functions.numbers import percent
from eventwarden.functions.params import param
from eventwarden.functions.text import is_not_blank
from eventwarden.operators.events import filter_events
from eventwarden.operators.fences import select_with_barrier
from eventwarden.operators.keyed import first_per_key, lookup, union_by_name
from eventwarden.sources.scratch import materialize
from eventwarden.vocabulary import CLAIM, PAYMENT


@dataclass(frozen=True)
class Stage:
    """A funnel stage, defined by an event name and, for form steps, a ``step_index``."""

    name: str
    event: str
    step: int | None = None

    def matches(self) -> Column:
        """Return a predicate for this stage's events. Expects ``step_index`` to be extracted."""
        if self.step is None:
            return has_event_name(self.event)
        return has_event_name(self.event) & (F.col("step_index") == self.step)


def form_steps(event: str, num_steps: int) -> list[Stage]:
    """Build stages ``step_1`` to ``step_N`` for a form whose steps share one event name."""
    return [Stage(f"step_{step}", event, step) for step in range(1, num_steps + 1)]


CLAIM_STAGES = (
    Stage("start", "claim_started"),
    *form_steps("claim_step_completed", 4),
    Stage("upload", "document_uploaded"),
    Stage("submit", CLAIM),
)

ONBOARDING_STAGES = (
    Stage("signup_start", "signup_started"),
    Stage("signup", "signup_completed"),
    Stage("start", "onboarding_started"),
    *form_steps("onboarding_step_completed", 6),
    Stage("finish", "onboarding_completed"),
)

PAYMENT_STAGES = (
    Stage("initiated", "purchase_initiated"),
    Stage("method_selected", "payment_method_selected"),
    Stage("failed", "payment_failed"),
    Stage("completed", PAYMENT),
)


def filter_stage_events(events: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    """Filter events to the event names used by ``stages``."""
    return filter_events(events, sorted({stage.event for stage in stages}))


def with_stage(
    events: DataFrame, stages: Sequence[Stage], *columns: Column | str
) -> DataFrame:
    """Select ``columns`` and add the 1-based ``stage`` number, null if no stage matches."""
    stage_conditions = {
        number: stage.matches() for number, stage in enumerate(stages, start=1)
    }
    step = param("step_index", "integer").alias("step_index")
    projected = select_with_barrier(events, *columns, "event_name", step)
    return projected.withColumn("stage", first_match(stage_conditions)).drop(
        "event_name", "step_index"
    )


def _unit_events(events: DataFrame, stages: Sequence[Stage], unit: Column) -> DataFrame:
    columns = (unit.alias("unit"), *EVENT_ORDER, upper_platform())
    stage_events = with_stage(filter_stage_events(events, stages), stages, *columns)
    return stage_events.filter(is_not_blank("unit")).dropna(subset="stage")


def _pct_of_previous(stage_number: int) -> Column:
    if stage_number == 1:
        return F.lit(None).cast("double")
    return percent(f"reached_{stage_number}", f"reached_{stage_number - 1}")


def unordered_funnel(
    events: DataFrame, stages: Sequence[Stage], unit: Column
) -> DataFrame:
    """Count the units that reached each stage in any order, per platform.

    A unit, such as a device, enters the funnel at its earliest first-stage event, which also sets
    its platform. A stage can have more units than the previous one, which indicates missing events.
    """
    stage_numbers = range(1, len(stages) + 1)
    units = first_per_key(
        _unit_events(events, stages, unit),
        ["unit"],
        order=["stage", *EVENT_ORDER],
        **{
            f"has_{number}": F.bool_or(F.col("stage") == number)
            for number in stage_numbers
        },
    )
    totals = (
        units.filter(F.col("stage") == 1)
        .groupBy("platform")
        .agg(
            *(
                F.count_if(f"has_{number}").alias(f"reached_{number}")
                for number in stage_numbers
            )
        )
    )
    stage_metrics = explode_structs(
        make_struct(
            stage=number,
            reached=F.col(f"reached_{number}"),
            pct_of_previous=_pct_of_previous(number),
            pct_of_first=percent(f"reached_{number}", "reached_1"),
        )
        for number in stage_numbers
    )
    return totals.select("platform", stage_metrics)


def _mean_seconds(stage_number: int) -> Column:
    return F.try_divide(
        f"waited_{stage_number}",
        F.col(f"reached_{stage_number}") * float(MICROS_PER_SECOND),
    )


def _advance_stage(arrivals: DataFrame, candidates: DataFrame) -> DataFrame:
    """Advance each unit to its earliest strictly later candidate event, dropping units with none."""
    previous = arrivals.select("unit", "platform", F.col("arrived").alias("departed"))
    return (
        lookup(
            candidates.select("unit", "event_timestamp"), previous, ["unit"], "inner"
        )
        .filter(F.col("event_timestamp") > F.col("departed"))
        .groupBy("unit", "platform", "departed")
        .agg(F.min("event_timestamp").alias("arrived"))
    )


def ordered_funnel(
    events: DataFrame, stages: Sequence[Stage], unit: Column
) -> DataFrame:
    """Compute unit counts and mean transition times per platform and stage, in strict time order.

    Events are scanned once and partitioned by stage. Each stage then takes one join and one min
    aggregation, so a unit's events never have to be collected in a single task.
    """
    stage_numbers = range(1, len(stages) + 1)
    stage_events = materialize(_unit_events(events, stages, unit), "stage")
    entry_events = first_per_key(stage_events.filter(F.col("stage") == 1), ["unit"])
    arrivals = [
        entry_events.select(
            "unit", "platform", F.col("event_timestamp").alias("arrived")
        )
    ]
    for number in stage_numbers[1:]:
        arrivals.append(
            _advance_stage(arrivals[-1], stage_events.filter(F.col("stage") == number))
        )

    elapsed_micros = F.col("arrived").cast("decimal(20,0)") - F.col("departed")
    stage_conditions = {number: F.col("stage") == number for number in stage_numbers}
    totals = (
        union_by_name(
            df.withColumn("stage", F.lit(n)) for n, df in enumerate(arrivals, start=1)
        )
        .groupBy("platform")
        .agg(
            *(
                F.count_if(in_stage).alias(f"reached_{n}")
                for n, in_stage in stage_conditions.items()
            ),
            *(
                F.sum(F.when(in_stage, elapsed_micros)).alias(f"waited_{n}")
                for n, in_stage in stage_conditions.items()
            ),
        )
    )
    stage_metrics = explode_structs(
        make_struct(
            stage=number,
            reached=F.col(f"reached_{number}"),
            pct_of_previous=_pct_of_previous(number),
            avg_seconds=_mean_seconds(number),
        )
        for number in stage_numbers
    )
    return totals.select("platform", stage_metrics)


def payment_funnel(events: DataFrame) -> DataFrame:
    """Count sessions with each payment event, and those that recovered from a failure, per build.

    ``completed_uninitiated`` identifies builds that are missing top-of-funnel events.
    """
    payment_events = select_with_barrier(
        filter_stage_events(events, PAYMENT_STAGES),
        *session_columns(),
        "event_name",
        *EVENT_ORDER,
        upper_platform(),
        app_version(),
    ).filter(has_session_keys())
    flags = {stage.name: F.bool_or(stage.matches()) for stage in PAYMENT_STAGES}
    flags["recovered"] = last_event_time(has_event_name(PAYMENT)) > first_event_time(
        has_event_name("payment_failed")
    )
    flags["completed_uninitiated"] = flags["completed"] & ~flags["initiated"]
    return (
        first_per_key(payment_events, SESSION_KEYS, **flags)
        .groupBy("platform", "app_version")
        .agg(F.count("*").alias("sessions"), *apply_to_columns(F.count_if, flags))
    )
