"""Use the event catalog to enrich events, check approval and migrate deprecated names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.events import (
    count_devices,
    has_event_name,
    shard_range_columns,
)
from eventwarden.functions.logic import first_match, holds
from eventwarden.operators.keyed import broadcast_if_small
from eventwarden.vocabulary import RENAMED_PARAMS, SYSTEM_EVENTS

DESCRIPTION = (
    "category",
    "priority",
    "platforms",
    "owner_team",
    "added_version",
    "deprecated",
)


def approved_platforms() -> Column:
    """Parse the catalog's pipe-delimited ``platforms`` string into an uppercase array."""
    return F.split(F.upper("platforms"), r"\|").alias("approved_platforms")


def is_system_event() -> Column:
    """True for system events, which need no approval; never null."""
    return holds(has_event_name(*SYSTEM_EVENTS))


def attach_catalog(
    events: DataFrame, catalog: DataFrame, *columns: Column | str
) -> DataFrame:
    """Left join the given catalog columns on event name and add ``in_catalog``. Supports streaming."""
    catalog_entries = broadcast_if_small(
        catalog.select("event_name", F.lit(True).alias("in_catalog"), *columns)
    )
    return (
        events.join(catalog_entries, "event_name", "left")
        .withColumn("in_catalog", holds("in_catalog"))
        .select(*events.columns, *catalog_entries.columns[1:])
    )


def enrich_with_catalog(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each event's category, priority, platforms, owner, first version and deprecation flag."""
    parsed_catalog = catalog.withColumn("platforms", F.split("platforms", r"\|"))
    return attach_catalog(events, parsed_catalog, *DESCRIPTION)


def unapproved_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarize events that are missing from the catalog or not approved for their platform."""
    reason = first_match(
        {
            "not_in_catalog": ~F.col("in_catalog"),
            "wrong_platform": ~holds(
                F.array_contains("approved_platforms", F.upper("platform"))
            ),
        }
    )
    return (
        attach_catalog(events.filter(~is_system_event()), catalog, approved_platforms())
        .withColumn("reason", reason)
        .dropna(subset="reason")
        .groupBy("event_name", "platform", "reason")
        .agg(F.count("*").alias("events"), count_devices(), *shard_range_columns())
    )


def migrate_event_names(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map deprecated event names to their replacements, keeping the raw name in ``original_name``."""
    return (
        attach_catalog(events, catalog, "replaced_by")
        .withColumn("original_name", F.col("event_name"))
        .withColumn("event_name", F.coalesce("replaced_by", "event_name"))
        .drop("in_catalog", "replaced_by")
    )


def migrate_param_keys(
    events: DataFrame, key_mapping: Mapping[str, str] = RENAMED_PARAMS
) -> DataFrame:
    """Rename deprecated parameter keys, dropping the old entry if the new key already exists."""
    keys = F.col("event_params.key")

    def get_replacement_key(entry: Column) -> Column:
        return F.coalesce(
            *(F.when(entry.key == old, new) for old, new in key_mapping.items())
        )

    def should_keep(entry: Column) -> Column:
        return ~holds(F.array_contains(keys, get_replacement_key(entry)))

    def rename_key(entry: Column) -> Column:
        return entry.withField("key", F.coalesce(get_replacement_key(entry), entry.key))

    # Most events have no deprecated keys, so skip rebuilding their parameter arrays.
    has_deprecated_key = F.arrays_overlap(keys, F.lit(list(key_mapping)))
    migrated_params = F.transform(F.filter("event_params", should_keep), rename_key)
    return events.withColumn(
        "event_params",
        F.when(has_deprecated_key, migrated_params).otherwise(F.col("event_params")),
    )
