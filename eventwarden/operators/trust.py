"""Classify events as trusted for reporting or rejected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventwarden.functions.events import EVENT_ORDER, business_key, has_event_name
from eventwarden.functions.logic import first_match, holds
from eventwarden.functions.params import param
from eventwarden.functions.text import is_blank, is_not_blank
from eventwarden.operators.catalog import (
    attach_catalog,
    is_system_event,
    migrate_event_names,
)
from eventwarden.operators.consent import attach_consent, is_granted
from eventwarden.operators.conversions import CONVERSION_KEY
from eventwarden.operators.events import drop_redeliveries
from eventwarden.operators.keyed import broadcast_if_small, flag_first, union_by_name
from eventwarden.operators.sieve import BloomFilter
from eventwarden.sizing import repartition_by_row_count
from eventwarden.sources.scratch import materialize
from eventwarden.sources.sinks import rebalance_if_mixed, collect_partition_stats
from eventwarden.vocabulary import CONSENT_EVENTS, CONVERSIONS, NON_PRODUCTION

REJECTION_COLUMNS = ("shard_date", "event_id", "verdict")
TRUSTED = "trusted"

# Together, these detect events with about 50,000 or more duplicates.
HOT_EVENT_SAMPLE_FRACTION = 0.0002
HOT_EVENT_SAMPLE_THRESHOLD = 10

# Approximate memory footprint of an event with its parameters, relative to a narrow row.
EVENT_WIDTH = 5
EVENTS_PER_PARTITION = 100_000


def is_non_production() -> Column:
    """True for events from debug and staging builds; never null."""
    return holds(param("environment").isin(*NON_PRODUCTION))


def select_validation_columns(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Project each log row to the narrow set of columns needed to determine its verdict."""
    is_consent_choice = has_event_name(*CONSENT_EVENTS) & is_not_blank("user_pseudo_id")
    with_grants = events.withColumn(
        "grants_analytics", F.when(is_consent_choice, is_granted("analytics"))
    )
    return attach_catalog(
        migrate_event_names(with_grants, catalog), catalog, "deprecated"
    ).select(
        *EVENT_ORDER,
        "user_pseudo_id",
        "event_name",
        business_key(),
        (holds(~F.col("deprecated")) | is_system_event()).alias("is_approved"),
        is_non_production().alias("is_test_traffic"),
        "grants_analytics",
        "shard_date",
    )


def find_rejections(validation_df: DataFrame) -> DataFrame:
    """Return the shard date, event id and ``verdict`` of every rejected event.

    The verdict is the first match among ``unapproved``, ``non_production``, ``no_consent``,
    ``missing_key`` and ``duplicate``. Only conversions that pass the earlier checks are ranked for
    deduplication, so a debug event cannot displace the production one. ``validation_df`` is read
    up to three times, so it should be materialized.
    """
    verdict = first_match(
        {
            "unapproved": ~F.col("is_approved"),
            "non_production": F.col("is_test_traffic"),
            "no_consent": ~F.col("analytics") & ~has_event_name(*CONSENT_EVENTS),
            "missing_key": has_event_name(*CONVERSIONS) & is_blank("business_key"),
        }
    )
    is_rejected = F.col("verdict").isNotNull()
    candidates = materialize(
        attach_consent(
            validation_df.withColumnRenamed("grants_analytics", "analytics"),
            is_stored=True,
        )
        .select("shard_date", *EVENT_ORDER, *CONVERSION_KEY, verdict.alias("verdict"))
        .filter(is_rejected | has_event_name(*CONVERSIONS))
        .distinct()
    )
    duplicates = flag_first(candidates.filter(~is_rejected), CONVERSION_KEY).filter(
        ~F.col("is_first")
    )
    duplicates = duplicates.withColumn("verdict", F.lit("duplicate"))
    return union_by_name([candidates.filter(is_rejected), duplicates]).select(
        *REJECTION_COLUMNS
    )


def deduplicate_hot_events(
    events: DataFrame,
    validation_df: DataFrame,
    share: float = HOT_EVENT_SAMPLE_FRACTION,
) -> DataFrame:
    """Deduplicate heavily redelivered events, leaving all other rows unchanged.

    Hot event ids are detected by sampling a fraction ``share`` of ``validation_df``. Any that the
    sample misses are handled later by regular deduplication.
    """
    sample_counts = (
        validation_df.select("event_id")
        .sample(share, seed=0)
        .groupBy("event_id")
        .count()
    )
    hot_ids = materialize(
        sample_counts.filter(F.col("count") >= HOT_EVENT_SAMPLE_THRESHOLD).select(
            "event_id"
        )
    )
    if hot_ids.isEmpty():
        return events
    hot_ids = broadcast_if_small(hot_ids)
    deduplicated = drop_redeliveries(events.join(hot_ids, "event_id", "left_semi"))
    return events.join(hot_ids, "event_id", "left_anti").unionByName(deduplicated)


def classify_events(
    events: DataFrame,
    catalog: DataFrame,
    rejections: DataFrame,
    parts: int | None = None,
) -> DataFrame:
    """Deduplicate events, migrate their names and add a verdict from ``rejections`` or ``trusted``.

    Most events are neither redelivered nor rejected. A Bloom filter of redelivered and rejected
    ids lets them skip the shuffle, unless their shards are too mixed to write without rebalancing.
    The rest are shuffled into ``parts`` buckets per shard, derived from row counts by default.
    ``rejections`` is read twice, so it should be materialized.
    """
    redelivered = events.groupBy("event_id").count().filter(F.col("count") > 1)
    bloom_filter = BloomFilter.of(union_by_name([rejections, redelivered]), "event_id")
    renamed = migrate_event_names(events, catalog).drop("original_name")
    candidates, trusted = bloom_filter.split(renamed)
    partition_stats = collect_partition_stats(
        bloom_filter.flag(renamed), "shard_date", "is_candidate"
    )
    classified = _deduplicate_with_verdicts(
        candidates,
        rejections,
        [stat.rows for stat in partition_stats if stat.is_candidate],
        parts,
    )
    trusted = rebalance_if_mixed(
        trusted,
        "shard_date",
        [stat for stat in partition_stats if not stat.is_candidate],
    )
    return union_by_name([classified, trusted.withColumn("verdict", F.lit(TRUSTED))])


def _deduplicate_with_verdicts(
    events: DataFrame,
    rejections: DataFrame,
    shard_sizes: Sequence[int],
    parts: int | None,
) -> DataFrame:
    """Deduplicate events and attach their verdicts. ``shard_sizes`` holds row counts per shard.

    Full rows are shuffled once, into a few buckets per shard. An event's duplicates and its
    rejection share a shard and id, so they land in the same partition, and the result is ready
    to be written by shard.
    """
    parts = parts or max(shard_sizes, default=0) // EVENTS_PER_PARTITION + 1
    combined = union_by_name([events, rejections]).withColumn(
        "part", F.pmod(F.xxhash64("event_id"), parts)
    )
    rejection_first = (
        Window.partitionBy("shard_date", "part", "event_id")
        .orderBy(F.asc_nulls_last("verdict"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    row_num = F.row_number().over(rejection_first)
    verdict = F.first("verdict").over(rejection_first)
    first_event_row_num = F.when(F.col("verdict").isNull(), 1).otherwise(2)
    return (
        repartition_by_row_count(
            combined, sum(shard_sizes) * EVENT_WIDTH, "shard_date", "part"
        )
        .withColumns({"place": row_num, "verdict": verdict})
        .filter(F.col("place") == first_event_row_num)
        .select(*events.columns, F.coalesce("verdict", F.lit(TRUSTED)).alias("verdict"))
    )
