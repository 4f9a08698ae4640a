"""Event log profiling for tracking audits, using mergeable sketches where they reduce cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.events import event_date
from eventwarden.functions.text import is_not_blank
from eventwarden.operators.dictionary import param_entries
from eventwarden.operators.keyed import lookup

# Theta sketches with 2^13 entries are exact up to that size, with about 1.1% error beyond it. They
# retain the smallest hashes, so estimates are unaffected by row order or duplicates.
SKETCH_LOG_SIZE = 13

DISTINCT_STRINGS_ERROR = 0.02
NUMBER_PERCENTILES = {"p50_number": 0.5, "p99_number": 0.99}


def approx_event_reach(events: DataFrame, days: int = 7) -> DataFrame:
    """Count rows and estimate daily and trailing-window distinct devices per date and event.

    One sketch is built per date and event. The trailing estimate merges these daily sketches, so
    device IDs are never shuffled.
    """
    sketch = F.theta_sketch_agg("user_pseudo_id", SKETCH_LOG_SIZE)
    daily_sketches = (
        events.filter(F.col("event_name").isNotNull() & is_not_blank("user_pseudo_id"))
        .groupBy(event_date(), "event_name")
        .agg(F.count("*").alias("events"), sketch.alias("sketch"))
        .withColumn("devices", F.theta_sketch_estimate("sketch"))
    )
    is_same_day = F.col("offset") == 0
    trailing_devices = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", SKETCH_LOG_SIZE)
    )
    return (
        daily_sketches.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(F.date_add("event_date", "offset").alias("event_date"), "event_name")
        .agg(
            *(
                F.max(F.when(is_same_day, F.col(name))).alias(name)
                for name in ("events", "devices")
            ),
            trailing_devices.alias(f"devices_{days}d"),
        )
        .dropna(subset="events")
    )


def approx_param_profile(events: DataFrame) -> DataFrame:
    """Profile value types, string cardinality and numeric percentiles per event and parameter.

    Percentile sketches force a sort-based aggregation, so they are computed separately over the
    few numeric entries. The counts and HyperLogLog can then use hash aggregation.
    """
    group_cols = ["event_name", "param"]
    entries = param_entries(events, "event_name")
    counts = entries.groupBy(*group_cols).agg(
        F.count("*").alias("entries"),
        F.count("string_value").alias("string_entries"),
        F.count("int_value").alias("int_entries"),
        F.count("double_value").alias("double_entries"),
        F.approx_count_distinct("string_value", DISTINCT_STRINGS_ERROR).alias(
            "distinct_strings"
        ),
    )
    percentiles = F.percentile_approx("number", list(NUMBER_PERCENTILES.values()))
    numeric_stats = (
        entries.withColumn("number", F.coalesce("double_value", "int_value"))
        .dropna(subset="number")
        .groupBy(F.struct(*group_cols).alias("group"))
        .agg(
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(NUMBER_PERCENTILES)
            )
        )
    )
    # Joining on a struct is null-safe, so null event names and parameter keys still match.
    return counts.join(
        numeric_stats, F.struct(*group_cols) == F.col("group"), "left"
    ).drop("group")


def frequent_param_values(
    events: DataFrame, one_in: int = 1000, min_count: int = 10
) -> DataFrame:
    """Return each parameter's frequent string values with exact counts.

    A value must occur at least ``min_count`` times and account for at least ``1 / one_in`` of the
    parameter's string entries.
    """
    counts = (
        param_entries(events)
        .dropna(subset=["param", "string_value"])
        .groupBy("param", F.col("string_value").alias("param_value"))
        .agg(F.count("*").alias("entries"))
    )
    totals = counts.groupBy("param").agg(F.sum("entries").alias("param_entries"))
    candidates = counts.filter(F.col("entries") >= min_count)
    return lookup(candidates, totals, ["param"], "inner").filter(
        F.col("entries") * one_in >= F.col("param_entries")
    )
