"""Tests for physical plan properties that matter on a large, skewed event log."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from eventwarden.functions.dates import MICROS_PER_SECOND
from eventwarden.operators.checks import run_checks
from eventwarden.operators.events import drop_redeliveries
from eventwarden.operators.keyed import broadcast_if_small, lookup
from eventwarden.operators.timeline import (
    HOT_KEY_SETTING,
    Measure,
    with_running_aggregates,
)
from eventwarden.operators.trust import deduplicate_hot_events
from eventwarden.plans import (
    facts,
    funnels,
    privacy,
    reconciliation,
    releases,
    rules,
    staging,
    validation,
    volume,
)
from eventwarden.sizing import TASK_ROWS_SETTING
from eventwarden.sources.scratch import materialize
from eventwarden.sources.shards import scan_events
from tests.building import RUN_DATE, event, micros_after_noon, write_tables


def final_plan(df) -> str:
    """Execute the query and return its final adaptive physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def plan_of(spark, unruly, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda job: final_plan(job(spark, unruly))


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with one row per second, where a third of the rows have key 0."""
    return spark.range(0, 90_000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"),
        (F.col("id") * MICROS_PER_SECOND).alias("event_timestamp"),
        F.md5(F.col("id").cast("string")).alias("payload"),
    )


def test_lookup_enables_skew_join_optimization_unlike_plain_join(skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
        }
    )
    key_counts_df = skewed.groupBy("key").count()
    assert "skew=true" in final_plan(lookup(skewed, key_counts_df, ["key"]))
    assert "skew=true" not in final_plan(skewed.join(key_counts_df, "key", "left"))


def test_materialized_hot_key_duplicates_are_preserved_and_distributed(
    skewed, configure
):
    configure(
        {
            HOT_KEY_SETTING: "1000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    stored_df = materialize(
        skewed.selectExpr("nullif(key, 0) AS key", "0L AS event_timestamp")
    )
    counts_df = with_running_aggregates(
        stored_df, ["key"], {"seen": Measure(F.sum, F.lit(1))}, is_stored=True
    )
    task_counts_df = (
        counts_df.withColumn("task", F.spark_partition_id())
        .groupBy("seen", "task")
        .count()
    )
    sizes = [
        (running_count, row_count)
        for running_count, _, row_count in task_counts_df.collect()
    ]
    hot_key_sizes = [
        row_count for running_count, row_count in sizes if running_count == 30_000
    ]
    assert (
        sum(hot_key_sizes),
        sum(row_count for running_count, row_count in sizes if running_count == 1),
    ) == (30_000, 60_000)
    assert len(hot_key_sizes) > 2


@pytest.mark.parametrize("clock", ["event_timestamp", "0L"], ids=["ticking", "stuck"])
def test_running_aggregates_distribute_hot_key_across_tasks(skewed, configure, clock):
    configure(
        {
            HOT_KEY_SETTING: "1000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    events_df = skewed.withColumn("event_timestamp", F.expr(clock))
    counts_df = with_running_aggregates(
        events_df, ["key"], {"seen": Measure(F.sum, F.lit(1))}
    )
    hot_key_df = counts_df.withColumn("task", F.spark_partition_id()).filter("key = 0")
    task_stats = hot_key_df.groupBy("task").agg(F.count("*"), F.max("seen")).collect()
    assert max(running_count for _, _, running_count in task_stats) == 30_000
    assert max(row_count for _, row_count, _ in task_stats) < 30_000 / 4


@pytest.fixture
def written(monkeypatch, configure):
    """Record the schema and physical plan of every Parquet write, including scratch tables."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    writes = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, path):
        writes.append((writer._df.schema.simpleString(), final_plan(writer._df)))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    return writes


def test_trusted_events_shuffles_full_rows_once(spark, unruly, written):
    staging.trusted_events(spark, unruly)
    (plan,) = (plan for schema, plan in written if "event_params" in schema)
    plan_above_scan = plan[: re.search("FileScan.*app_events", plan).start()]
    assert plan_above_scan.count("Exchange") == 1
    assert "Exchange hashpartitioning(shard_date" in plan_above_scan


def test_redeliveries_are_dropped_before_the_shuffle(spark, unruly):
    plan = final_plan(drop_redeliveries(scan_events(spark, unruly)))
    assert re.search("WindowGroupLimit.*Partial", plan.split("Exchange")[-1])


def test_deduplicates_hot_events_without_losing_distinct_events(skewed):
    events_df = skewed.select(F.col("key").alias("event_id"))
    assert deduplicate_hot_events(events_df, events_df, share=0.01).count() == 60_001


@pytest.mark.parametrize(
    "job", [releases.event_signoff, reconciliation.event_contract_qa]
)
def test_qa_jobs_read_each_backend_table_once_and_store_no_parameters(
    plan_of, written, job
):
    plans = "\n".join([plan_of(job), *(plan for _, plan in written)])
    assert sorted(re.findall(r"FileScan.*backend_(\w+)\.parquet", plans)) == [
        "claims",
        "payments",
    ]
    assert not any(
        "event_params" in schema or "user_id" in schema for schema, _ in written
    )


def test_reconciliation_reads_each_table_once(plan_of, written):
    plans = [
        plan_of(reconciliation.reconciliation_checks),
        *(plan for _, plan in written),
    ]
    tables = re.findall(
        r"FileScan.*/(app_events|backend_\w+)\.parquet", "\n".join(plans)
    )
    assert sorted(tables) == ["app_events", "backend_claims", "backend_payments"]


def test_release_checks_push_down_timestamp_filter_with_many_releases(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    weekly_releases = [
        {"app_version": f"4.{n}", "rollout_micros": micros_after_noon(n * 604_800)}
        for n in range(200)
    ]
    checks_df = releases.post_release_checks(
        spark, write_tables(tmp_path, app_releases=weekly_releases)
    )
    scans = re.findall("FileScan.*app_events.*", final_plan(checks_df))
    assert len(scans) == 2
    assert all("GreaterThanOrEqual(event_timestamp" in scan for scan in scans)


def test_table_is_broadcast_only_within_size_limit(spark, skewed, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = spark.range(100).toDF("key")
    for max_bytes, is_broadcast in ((10_000, True), (100, False)):
        joined_df = skewed.join(broadcast_if_small(lookup_df, max_bytes), "key")
        assert ("BroadcastHashJoin" in final_plan(joined_df)) is is_broadcast


@pytest.mark.parametrize(
    "job",
    [
        validation.check_naming,
        validation.check_platform_parity,
        validation.check_sequence,
        volume.volume_zscores,
        privacy.consent_audit,
    ],
)
def test_counting_jobs_push_down_lookback_filter_and_prune_event_params(plan_of, job):
    plan = plan_of(job)
    assert "GreaterThanOrEqual(shard_date" in plan
    assert "event_params" not in plan


@pytest.mark.parametrize(
    "job", [rules.completeness_rules, rules.uniqueness_rules, funnels.funnel_sanity]
)
def test_multi_check_jobs_scan_once_with_event_name_pushdown(plan_of, job):
    (scan,) = re.findall("FileScan.*", plan_of(job))
    assert "In(event_name" in scan


@pytest.mark.parametrize("job", [funnels.session_measures, facts.duplicate_gaps])
def test_timeline_jobs_scan_once_with_event_name_pushdown(plan_of, monkeypatch, job):
    plans = []

    def recording_materialize(df):
        plans.append(final_plan(df))
        return materialize(df)

    monkeypatch.setattr(
        "eventwarden.operators.timeline.materialize", recording_materialize
    )
    plans.append(plan_of(job))
    (scan,) = re.findall("FileScan.*app_events.*", "\n".join(plans))
    assert "In(event_name" in scan


def test_naming_and_parity_checks_reuse_exchange(spark, unruly):
    assert "ReusedExchange" in final_plan(
        run_checks(scan_events(spark, unruly), [RUN_DATE])
    )


def test_string_param_lookup_runs_once_and_prunes_other_value_fields(plan_of):
    plan = plan_of(facts.conflicting_outcomes)
    assert plan.count("array_position") == 1
    assert "int_value" not in plan


def test_events_without_consent_scales_partitions_with_input_size(
    spark, tmp_path, configure
):
    configure({TASK_ROWS_SETTING: 10})
    cores = spark.sparkContext.defaultParallelism
    for num_partitions in (2 * cores, 4 * cores):
        rows = [event("logout", device=f"d{i}") for i in range(10 * num_partitions)]
        source = write_tables(tmp_path / str(num_partitions), app_events=rows)
        exposure_df = privacy.events_without_consent(spark, source)
        repartition_pattern = rf"hashpartitioning\(user_pseudo_id#\d+, {num_partitions}\), REPARTITION_BY_NUM"
        assert re.search(repartition_pattern, final_plan(exposure_df))
        assert [(row.events, row.devices) for row in exposure_df.collect()] == [
            (len(rows), len(rows))
        ]
