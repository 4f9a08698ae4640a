"""Row-level transformations of the event export."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventwarden.functions.events import (
    app_version,
    business_key,
    event_date,
    has_event_name,
)
from eventwarden.functions.params import amount_param, param, string_params
from eventwarden.functions.versions import major_minor, version_numbers, version_pieces
from eventwarden.operators.fences import select_with_barrier


def filter_events(
    events: DataFrame,
    include: Sequence[str] | None = None,
    exclude: Sequence[str] | None = None,
) -> DataFrame:
    """Filter events by an allowlist of names, a denylist or both. Either one drops null names."""
    if include is not None:
        events = events.filter(has_event_name(*include))
    if exclude is not None:
        events = events.filter(
            F.col("event_name").isNotNull() & ~has_event_name(*exclude)
        )
    return events


def drop_redeliveries(events: DataFrame) -> DataFrame:
    """Deduplicate events by ``event_id``.

    Spark applies the window group limit in each task before the shuffle, and unlike
    ``dropDuplicates`` this does not copy the nested columns through aggregation buffers.
    """
    row_number = F.row_number().over(Window.partitionBy("event_id").orderBy("event_id"))
    return (
        events.withColumn("_delivery", row_number)
        .filter("_delivery = 1")
        .drop("_delivery")
    )


def extract_params(events: DataFrame, param_types: Mapping[str, str]) -> DataFrame:
    """Add one column per parameter key, read as ``string``, ``integer`` or ``float``."""
    param_columns = (
        param(key, value_type).alias(key) for key, value_type in param_types.items()
    )
    return select_with_barrier(
        events,
        *(name for name in events.columns if name not in param_types),
        *param_columns,
    )


def normalize_events(events: DataFrame) -> DataFrame:
    """Add the top-level columns ``event_date``, ``operating_system`` and ``app_version``."""
    return events.select("*", event_date(), "device.operating_system", app_version())


def parse_app_version(events: DataFrame) -> DataFrame:
    """Add ``version_major``, ``version_minor`` and the combined ``major_minor`` string."""
    major, minor = version_numbers(app_version())
    return events.withColumns(
        {
            "version_major": major,
            "version_minor": minor,
            "major_minor": major_minor(app_version()),
        }
    )


def authenticated_only(events: DataFrame) -> DataFrame:
    """Keep events that have a ``user_id`` parameter, even an empty one, and add it as a column."""
    return extract_params(events, {"user_id": "string"}).dropna(subset="user_id")


def exclude_versions(
    events: DataFrame,
    platform: str = "ANDROID",
    major: int = 4,
    min_valid_minor: int = 12,
) -> DataFrame:
    """Drop events from a range of faulty builds.

    Events are also dropped if a null platform or unparsable version means they could be in range.
    """
    event_major, event_minor = (
        part.try_cast("long") for part in version_pieces(app_version())
    )
    return events.filter(
        (F.upper("platform") != platform)
        | (event_major != major)
        | (event_minor >= min_valid_minor)
    )


def flatten_events(events: DataFrame) -> DataFrame:
    """Flatten each event into a typed row, for tools that cannot read nested data."""
    return parse_app_version(normalize_events(events)).select(
        "event_id",
        "event_date",
        "event_name",
        "user_pseudo_id",
        "platform",
        "operating_system",
        "app_version",
        "version_major",
        "version_minor",
        "major_minor",
        *string_params("session_id", "user_id"),
        param("step_index", "integer").alias("step_index"),
        amount_param().alias("amount"),
        business_key(),
        "shard_date",
    )


def arrival_lags(events: DataFrame) -> DataFrame:
    """Compute lag in days and row, distinct event and parameter counts per shard and event date."""
    param_count = F.coalesce(F.array_size("event_params.key"), F.lit(0))
    lag_days = F.datediff("shard_date", event_date()).alias("lag_days")
    return events.groupBy("shard_date", event_date(), lag_days).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.sum(param_count).alias("param_entries"),
    )
