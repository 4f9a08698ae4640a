"""Staging jobs that ingest, flatten, migrate and clean the event log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventwarden.operators import catalog, events, trust
from eventwarden.operators.gates import ACCEPTED, QUARANTINE, with_route
from eventwarden.plans.common import DEFAULT_RUN_DATE
from eventwarden.sizing import bounded_tasks
from eventwarden.sources.filesystem import is_folder, join_path
from eventwarden.sources.scratch import (
    materialize,
    resolve_output_path,
    new_scratch_path,
)
from eventwarden.sources.shards import ALL_SHARDS, Shards, copy_shards, scan_events
from eventwarden.sources.sinks import (
    StagedWrite,
    rebalance_if_mixed,
    collect_partition_stats,
    read_with_schema_of,
    replace_partitions,
    replace_table,
)
from eventwarden.sources.tables import EVENT_CATALOG

MIGRATED_PARAMS = {
    "user_id": "string",
    "transaction_id": "string",
    "step_index": "integer",
    "campaign_id": "string",
}


def load_daily_shards(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    shards: Shards = ALL_SHARDS,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = 37,
) -> DataFrame:
    """Ingest the raw export as daily shards and report arrival lag over the lookback window."""
    landing_path = output or new_scratch_path(spark)
    copy_shards(spark, source, landing_path, shards)
    return events.arrival_lags(
        scan_events(spark, landing_path, Shards.before(run_date, days))
    )


def flatten_events(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    shards: Shards = ALL_SHARDS,
) -> DataFrame:
    """Write a flat, typed staging table by arrival date, overwriting only the partitions read."""
    flattened = events.flatten_events(scan_events(spark, source, shards))
    path = resolve_output_path(spark, output, "flat_events")
    stored = replace_partitions(
        rebalance_if_mixed(flattened, "shard_date"), path, "shard_date"
    )
    return stored.drop("shard_date")


def migrate_taxonomy(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    shards: Shards = ALL_SHARDS,
) -> DataFrame:
    """Copy the log with current event names and parameter keys; return the affected fields."""
    renamed = catalog.migrate_event_names(
        scan_events(spark, source, shards), EVENT_CATALOG.read(spark, source)
    )
    path = resolve_output_path(spark, output, "migrated_events")
    migrated = rebalance_if_mixed(catalog.migrate_param_keys(renamed), "shard_date")
    stored = replace_partitions(migrated, path, "shard_date")
    return events.extract_params(stored, MIGRATED_PARAMS).select(
        "event_id",
        "original_name",
        "event_name",
        F.col("event_params.key").alias("param_keys"),
        *MIGRATED_PARAMS,
    )


def enrich_with_catalog(
    spark: SparkSession, source: str, *, catalog_csv: str | None = None
) -> DataFrame:
    """Join each event to its catalog entry, read from the catalog table or a CSV export."""
    if catalog_csv:
        entries = EVENT_CATALOG.read_csv(spark, catalog_csv)
    else:
        entries = EVENT_CATALOG.read(spark, source)
    events_df = scan_events(spark, source).select("event_id", "event_name")
    return catalog.enrich_with_catalog(events_df, entries)


def _routed_events(
    events_df: DataFrame, entries: DataFrame, rejected: DataFrame
) -> DataFrame:
    classified = trust.classify_events(events_df, entries, rejected)
    return with_route(classified, F.col("verdict") == trust.TRUSTED)


def _shards_with_new_verdicts(rejected: DataFrame, quarantine_path: str) -> set[date]:
    if is_folder(rejected.sparkSession, quarantine_path):
        combined = rejected.union(read_with_schema_of(rejected, quarantine_path))
        rejected = (
            combined.groupBy(*trust.REJECTION_COLUMNS)
            .count()
            .filter(F.col("count") == 1)
        )
    return {shard for (shard,) in rejected.select("shard_date").distinct().collect()}


def trusted_events(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    shards: Shards = ALL_SHARDS,
) -> DataFrame:
    """Split the event log into accepted and quarantined events; return all validation results.

    Reports read the ``route=accepted`` partition, which holds all export columns by shard date.

    By default the table is fully rebuilt, which is required after a catalog change. Daily runs pass
    only their new ``shards``. Validation then runs on a narrow table stored alongside the output,
    and older shards are read and rewritten only if a late-arriving consent choice or first
    conversion has changed one of their validation results.
    """
    events_df = scan_events(spark, source)
    entries = EVENT_CATALOG.read(spark, source)
    path = resolve_output_path(spark, output, "trusted_events")
    validation_path = resolve_output_path(spark, output, "trust_evidence")
    incoming = trust.select_validation_columns(shards.of(events_df), entries)
    stats = collect_partition_stats(incoming, "shard_date")
    write = replace_table if shards == ALL_SHARDS else replace_partitions
    validation_df = write(
        rebalance_if_mixed(incoming, "shard_date", stats), validation_path, "shard_date"
    )
    if shards == ALL_SHARDS:
        row_count = sum(partition.rows for partition in stats)
    else:
        rows_per_shard = dict(validation_df.groupBy("shard_date").count().collect())
        row_count = sum(rows_per_shard.values())

    with bounded_tasks(spark, row_count):
        events_df, rejected = trust.deduplicate_hot_events(
            events_df, validation_df
        ), materialize(trust.find_rejections(validation_df))
        if shards == ALL_SHARDS:
            routed = _routed_events(events_df, entries, rejected)
            StagedWrite(routed, path, ["route", "shard_date"]).publish_as()
        else:
            stale_shards = _shards_with_new_verdicts(
                rejected, join_path(path, f"route={QUARANTINE}")
            )
            stale_shards = sorted(
                stale_shards | {shard for shard in rows_per_shard if shard in shards}
            )
            is_stale = F.col("shard_date").isin(stale_shards)
            routed = _routed_events(
                events_df.filter(is_stale), entries, rejected.filter(is_stale)
            )
            # Publish quarantine last so the next run detects a partially published shard as stale.
            routes = (ACCEPTED, QUARANTINE)
            partition_dirs = [
                f"route={route}/shard_date={shard}"
                for shard in stale_shards
                for route in routes
            ]
            StagedWrite(routed, path, ["route", "shard_date"]).publish_folders(
                partition_dirs
            )
    return read_with_schema_of(routed, path).select("event_id", "event_name", "verdict")
