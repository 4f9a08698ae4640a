"""Detection of events without a business key that repeat within seconds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.dates import MICROS_PER_SECOND
from eventwarden.functions.events import EVENT_ORDER, app_version
from eventwarden.functions.numbers import percent
from eventwarden.functions.params import param, string_params
from eventwarden.functions.text import is_not_blank
from eventwarden.operators.conversions import KINDS
from eventwarden.operators.events import filter_events
from eventwarden.operators.timeline import Measure, with_running_aggregates

# Events that match on all of these keys represent the same user action.
SERIES_KEYS = (
    "user_pseudo_id",
    "event_name",
    "session_id",
    "screen_name",
    "step_index",
)


def rapid_repeats(
    events: DataFrame, race_threshold_seconds: int = 1, tap_threshold_seconds: int = 30
) -> DataFrame:
    """Count rapid repeats per event and build, classified as callback races or double taps.

    A repeat is attributed to its own build, regardless of which build sent the previous event.
    Redeliveries do not count as repeats. Events without a device ID cannot be sequenced and are
    excluded.
    """
    actions = filter_events(
        events.filter(is_not_blank("user_pseudo_id")), exclude=list(KINDS)
    ).select(
        *EVENT_ORDER,
        "user_pseudo_id",
        "event_name",
        *string_params("session_id", "screen_name"),
        param("step_index", "integer").alias("step_index"),
        "platform",
        app_version(),
    )
    measures = {"previous_micros": Measure(F.max, F.col("event_timestamp"))}
    gap = F.try_subtract("event_timestamp", "previous_micros")
    is_race = gap < race_threshold_seconds * MICROS_PER_SECOND
    is_repeat = gap <= tap_threshold_seconds * MICROS_PER_SECOND
    return (
        with_running_aggregates(
            actions,
            SERIES_KEYS,
            measures,
            strict=True,
            tiebreak="event_id",
            distinct=True,
        )
        .groupBy("event_name", "platform", "app_version")
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_race).alias("callback_races"),
            F.count_if(is_repeat & ~is_race).alias("double_taps"),
            percent(F.count_if(is_repeat), F.count("*")).alias("repeat_pct"),
            F.count_distinct(F.when(is_repeat, F.col("user_pseudo_id"))).alias(
                "repeat_devices"
            ),
        )
    )
