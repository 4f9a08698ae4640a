"""Skew-tolerant running aggregates over each key's timeline.

Point-in-time lookups, such as a device's consent state or its previous event, are running
aggregates over a window partitioned by key. Such a window sorts all of a key's rows in a single
task, which a hot key like a cloned device or a placeholder id would overload. Rows are therefore
counted per key first. Regular keys use a plain window. Hot keys are range-partitioned into slices
of equal size, which are sorted independently, each starting from a seed row that aggregates the
preceding slices. Both paths produce the same rows, and any number of keys may be hot. The task
count scales with the row count, so task size stays bounded as the log grows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventwarden.functions.logic import alias_columns, all_true
from eventwarden.operators.keyed import broadcast_if_small, lookup, union_by_name
from eventwarden.sizing import bounded_tasks, repartition_by_row_count
from eventwarden.sources.scratch import materialize

# Session config for the row count above which a key is hot and its timeline is sliced.
HOT_KEY_SETTING = "eventwarden.timeline.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Slices are hash-partitioned, so they must be small enough for several to share a task.
SLICES_PER_TASK = 4

# Sentinel timestamps at the bigint limits are clamped to avoid overflowing window frame bounds.
LATEST_TIME = 2**63 - 2


class Measure(NamedTuple):
    """An aggregate function and its per-row input value. Null values are ignored.

    ``combine`` must give the same result when reapplied to partial aggregates, as ``max``, ``min``
    and ``sum`` do.
    """

    combine: Callable[[str], Column]
    value: Column


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    *,
    strict: bool = False,
    backwards: bool = False,
    time: str = "event_timestamp",
    tiebreak: str | None = None,
    distinct: bool = False,
    is_stored: bool = False,
) -> DataFrame:
    """Add each measure as a running aggregate per key, up to and including the row's time.

    ``strict`` includes only strictly preceding rows. ``backwards`` reverses the order, so later
    rows are aggregated instead. Rows with equal times are window peers unless ``tiebreak`` names
    a column that uniquely orders them. The ``time`` column must not contain nulls.

    Each input row produces one output row. With ``distinct``, identical rows are deduplicated
    first, which needs no extra shuffle for regular keys.

    The input is read up to three times, so it is first materialized to scratch space. Set
    ``is_stored`` to skip that step when it comes directly from a stored table.
    """
    values = {name: measure.value for name, measure in measures.items()}
    aggs = {name: measure.combine(name) for name, measure in measures.items()}
    clamped_time = F.greatest(F.least(time, F.lit(LATEST_TIME)), F.lit(-LATEST_TIME))
    direction = F.desc if backwards else F.asc
    order = (
        [direction(clamped_time), direction(tiebreak)]
        if tiebreak
        else [direction(clamped_time)]
    )

    ordered_window = Window.partitionBy(*keys).orderBy(*order)
    frame = ordered_window.rowsBetween if tiebreak else ordered_window.rangeBetween
    running_window = frame(
        Window.unboundedPreceding, -1 if strict else Window.currentRow
    )

    # Materialized row ids distinguish identical rows and stay stable across task retries.
    row_id = F.lit(0) if distinct else F.monotonically_increasing_id()
    stored = df if is_stored else materialize(df.withColumn("_number", row_id))
    stored = stored.withColumn("_key", F.xxhash64(*keys))
    hot_keys, hot_row_count, regular_row_count = _count_keys(stored)

    def aggregate_regular_keys(regular_df: DataFrame) -> DataFrame:
        by_key = repartition_by_row_count(
            regular_df.select(*df.columns), regular_row_count, *keys
        )
        timeline = (by_key.distinct() if distinct else by_key).withColumns(values)
        return _apply_window_aggs(timeline, aggs, running_window)

    if not hot_row_count:
        return aggregate_regular_keys(stored)
    hot_keys = broadcast_if_small(hot_keys)
    hot_df = lookup(stored, hot_keys, ["_key"], "left_semi").drop("_key")
    if is_stored and not distinct:
        hot_df = materialize(hot_df.withColumn("_number", row_id))
    hot_df = (hot_df.distinct() if distinct else hot_df).withColumns(values)
    sliced = _apply_sliced_window_aggs(
        hot_df, hot_row_count, keys, aggs, order, strict
    ).drop("_number")
    return aggregate_regular_keys(
        lookup(stored, hot_keys, ["_key"], "left_anti")
    ).unionByName(sliced)


def _count_keys(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the hot ``_key`` values and the row counts of hot and regular keys, in one pass."""
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    key, size = F.col("_key"), F.col("count")
    # A hash is never null, so all regular keys can safely be grouped under null.
    hot_key = F.when(size > threshold, key).alias("_key")
    key_counts = df.groupBy("_key").count()
    sizes = materialize(key_counts.groupBy(hot_key).agg(F.sum(size).alias("count")))
    totals = (
        F.sum(F.when(condition, size)) for condition in (key.isNotNull(), key.isNull())
    )
    hot_row_count, regular_row_count = sizes.select(*totals).first()
    return sizes.select("_key").dropna(), hot_row_count or 0, regular_row_count or 0


def _apply_window_aggs(
    df: DataFrame, aggs: Mapping[str, Column], window: WindowSpec
) -> DataFrame:
    return df.withColumns({name: agg.over(window) for name, agg in aggs.items()})


def _apply_sliced_window_aggs(
    timeline: DataFrame,
    row_count: int,
    keys: Sequence[str],
    aggs: Mapping[str, Column],
    order: Sequence[Column],
    strict: bool,
) -> DataFrame:
    # Move each row's values into a separate contribution row, sorted before or after all tied
    # output rows. Order within ties no longer matters, so even one timestamp can span slices.
    is_contribution = F.col("_gives")
    has_no_values = all_true(F.isnull(name) for name in aggs)
    roles = F.when(has_no_values, F.lit([False])).otherwise(F.lit([False, True]))
    order = [*order, is_contribution.asc() if strict else is_contribution.desc()]
    exploded = timeline.withColumn("_gives", F.explode(roles))
    exploded = exploded.withColumns(
        {name: F.when(is_contribution, F.col(name)) for name in aggs}
    )
    scaled_count = row_count * SLICES_PER_TASK
    by_range = repartition_by_row_count(
        exploded,
        scaled_count,
        *keys,
        *order,
        F.xxhash64(*timeline.columns),
        by_range=True,
    )
    # Materialize the slices so both reads below see the same sampled range boundaries.
    with bounded_tasks(timeline.sparkSession, row_count):
        slices = materialize(by_range.withColumn("_slice", F.spark_partition_id()))

    preceding_frame = (Window.unboundedPreceding, -1)
    prior_slices_window = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*preceding_frame)
    )
    partial_aggs = slices.groupBy(*keys, "_slice").agg(*alias_columns(aggs))
    seeds = _apply_window_aggs(partial_aggs, aggs, prior_slices_window)

    seed_first_window = Window.partitionBy(*keys, "_slice").orderBy(
        is_contribution.isNotNull(), *order
    )
    seeded = repartition_by_row_count(
        union_by_name([slices, seeds]), scaled_count, *keys, "_slice"
    )
    aggregated = _apply_window_aggs(
        seeded, aggs, seed_first_window.rowsBetween(*preceding_frame)
    )
    return aggregated.filter(~is_contribution).select(*timeline.columns)
