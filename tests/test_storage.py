"""Tests for stored results across reruns and interrupted writes."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from eventwarden.plans import admission, facts, privacy, rules, staging, validation
from eventwarden.plans.validation import AlertHistory
from eventwarden.sources.incremental import BatchLog, UpsertTable
from eventwarden.sources.scratch import (
    materialize,
    resolve_output_path,
    new_scratch_path,
    scratch_scope,
)
from eventwarden.sources.shards import Shards, copy_shards, scan_events
from eventwarden.sources.sinks import RunHistory, replace_partitions, replace_table
from eventwarden.sources.tables import APP_EVENTS, SchemaError
from tests.building import (
    RUN_DATE,
    arrow_table,
    days_ago,
    event,
    micros_after_noon,
    payment_call,
    write_tables,
)
from tests.comparing import (
    assert_matches_spec,
    row_multiset,
    column,
    collect_by_key,
    collect_per_event,
)


def list_part_files(directory) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def single_day_range(age: int) -> Shards:
    return Shards(days_ago(age), days_ago(age))


def test_rerun_without_alerts_clears_only_its_run_date(spark, tmp_path, output):
    faulty_source = write_tables(
        tmp_path / "faulty", app_events=[event("step_done", day=days_ago(5))]
    )
    for run_date in (days_ago(1), RUN_DATE):
        validation.validation_suite(
            spark, faulty_source, output=output, run_date=run_date
        )
    validation.validation_suite(spark, write_tables(tmp_path / "clean"), output=output)
    history = AlertHistory(spark, output)
    assert history.run_dates() == [days_ago(1), RUN_DATE]
    assert column(history.read(), "run_date") == [days_ago(1)]
    assert column(spark.read.parquet(history.path), "run_date") == [days_ago(1)]


def test_compute_failure_on_rerun_preserves_previous_run(spark, output):
    history = RunHistory(spark, output, "id bigint")
    history.write(spark.range(1), RUN_DATE)
    with pytest.raises(SparkRuntimeException, match="stopped"):
        history.write(
            spark.range(1).filter(F.raise_error("stopped").isNull()), RUN_DATE
        )
    assert row_multiset(history.read()) == {(RUN_DATE, 0): 1}


def test_alert_feed_filters_stored_run_by_priority(spark, tmp_path, output):
    source = write_tables(
        tmp_path, app_events=[event("step_done"), event("login_success")]
    )
    validation.validation_suite(spark, source, output=output)
    for priority, event_name in (("P0", "login_success"), ("P1", "step_done")):
        feed_df = validation.alert_feed(
            spark, "not read again", output=output, priority=priority
        )
        assert column(feed_df, "event_name") == [event_name]


def test_interrupted_backfill_resumes_and_skips_completed_runs(spark, tmp_path, output):
    source = write_tables(tmp_path, app_events=[event("step_done", day=days_ago(9))])
    table_path = Path(output, "alert_history")
    validation.alert_history_backfill(
        spark, source, output=output, first_run=days_ago(2), last_run=days_ago(1)
    )
    # Simulate a write interrupted just before commit, which leaves files but no _SUCCESS marker.
    (table_path / f"run_date={days_ago(1)}" / "_SUCCESS").unlink()
    committed_files = list_part_files(table_path / f"run_date={days_ago(2)}")
    assert column(AlertHistory(spark, output).read(), "run_date") == [days_ago(2)]

    history_df = validation.alert_history_backfill(
        spark, source, output=output, first_run=days_ago(2)
    )
    assert sorted(column(history_df, "run_date")) == [
        days_ago(2),
        days_ago(1),
        RUN_DATE,
    ]
    assert committed_files < list_part_files(table_path)


def test_rule_results_accumulate_by_run_date(spark, tmp_path, output):
    source = write_tables(tmp_path, app_events=[event("x", day=days_ago(5))])
    for run_date in (days_ago(1), RUN_DATE, RUN_DATE):
        rules.rule_catalog_run(spark, source, output=output, run_date=run_date)
    stored_df = spark.read.parquet(f"{output}/rule_history")
    assert row_multiset(stored_df, "run_date") == {(days_ago(1),): 3, (RUN_DATE,): 3}


def test_privacy_rules_overwrite_only_affected_week_partitions(spark, tmp_path, output):
    two_week_rows = [
        event("x", day=days_ago(14), device="a"),
        event("x", day=RUN_DATE, device="b"),
    ]
    latest_week_rows = [event("x", day=RUN_DATE, device=device) for device in "bc"]
    for name, rows in (("both", two_week_rows), ("newer", latest_week_rows)):
        source = write_tables(tmp_path / name, app_events=rows)
        stored_df = privacy.privacy_rules(spark, source, output=output)
    assert collect_by_key(stored_df, "week_start", "total") == {
        days_ago(14): 1,
        RUN_DATE: 2,
    }


def test_reloading_a_shard_replaces_only_that_shard(spark, tmp_path, output):
    def write_export(event_name, ages):
        rows = [event(event_name, day=days_ago(age)) for age in ages]
        return write_tables(tmp_path / event_name, app_events=rows)

    copy_shards(spark, write_export("first", [1, 2, 2]), output)
    copy_shards(spark, write_export("second", [1, 1, 2]), output, single_day_range(1))
    assert row_multiset(scan_events(spark, output), "shard_date", "event_name") == {
        (days_ago(1), "second"): 2,
        (days_ago(2), "first"): 2,
    }


def test_copy_shards_preserves_rows_and_sorts_each_file_by_event_name(
    spark, unruly, output
):
    copy_shards(spark, unruly, output)
    raw_df = scan_events(spark, unruly)
    copied_df = scan_events(spark, output)
    assert raw_df.exceptAll(copied_df).union(copied_df.exceptAll(raw_df)).isEmpty()
    for part_file in list_part_files(output):
        event_names = (
            pq.ParquetFile(part_file).read(["event_name"])[0].drop_null().to_pylist()
        )
        assert event_names == sorted(event_names)


def test_lookback_prunes_out_of_range_shards(spark, tmp_path, output):
    rows = [event("x", day=days_ago(age)) for age in (0, 1, 2)]
    copy_shards(spark, write_tables(tmp_path, app_events=rows), output)
    for age in (0, 2):
        for part_file in list_part_files(
            f"{APP_EVENTS.path(output)}/shard_date={days_ago(age)}"
        ):
            # Corrupt the file so that any attempt to read it fails.
            part_file.write_text("not parquet")
    assert scan_events(spark, output, Shards.before(RUN_DATE, days=1)).count() == 1


@pytest.mark.parametrize(
    "job", [staging.load_daily_shards, validation.validation_suite]
)
@pytest.mark.parametrize("field", ["app_info.version string", "shard_date date"])
def test_export_with_missing_field_raises_schema_error(spark, tmp_path, job, field):
    column_name = field.split()[0].split(".")[0]
    pq.write_table(
        arrow_table([event("x")]).drop([column_name]), tmp_path / "app_events.parquet"
    )
    with pytest.raises(SchemaError, match=field):
        job(spark, str(tmp_path))


@pytest.mark.parametrize("write", [replace_table, replace_partitions])
def test_write_failure_on_rerun_preserves_previous_table(spark, output, write):
    df = spark.range(0, 4, numPartitions=4).selectExpr("id", "id % 2 AS part")
    write(df.filter("id < 2"), output, "part")
    with pytest.raises(SparkRuntimeException, match="stopped"):
        write(
            df.filter(F.assert_true(F.col("id") < 3, "stopped").isNull()),
            output,
            "part",
        )
    assert sorted(column(spark.read.parquet(output), "id")) == [0, 1]
    assert sorted(column(write(df.filter("id > 1"), output, "part"), "id")) == [2, 3]


def test_rerun_on_unreadable_source_preserves_published_calls(spark, tmp_path, output):
    source = write_tables(tmp_path, tracker_calls=[payment_call(1)])
    admission.admit_payments(spark, source, output=output)
    # Corrupt the source so that the rerun fails.
    Path(source, "tracker_calls.parquet").write_text("not parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        admission.admit_payments(spark, source, output=output)
    assert column(spark.read.parquet(f"{output}/payment_calls"), "call_id") == [1]


def test_incremental_trusted_events_matches_rebuild_and_rewrites_only_affected_shards(
    spark, tmp_path, output
):
    def make_event(name, age, delay_days=0, **kwargs):
        return event(
            name, day=days_ago(age), shard=days_ago(age - delay_days), **kwargs
        )

    rows = [
        make_event("consent_granted", 9),
        unconsented := make_event("logout", 6, device="asked late"),
        retry := make_event("claim_submitted", 5, claim_id="c"),
        retry,
        make_event("consent_granted", 7, delay_days=5, device="asked late"),
        make_event("claim_submitted", 8, delay_days=7, claim_id="c"),
    ]
    event_names = {row["event_name"] for row in rows}
    catalog = [{"event_name": name, "deprecated": False} for name in event_names]
    source = write_tables(tmp_path, app_events=rows, event_catalog=catalog)
    runs = [
        (Shards(last=days_ago(3)), ["no_consent", "trusted"], None),
        (single_day_range(2), ["trusted", "trusted"], {6, 2}),
        (single_day_range(1), ["trusted", "duplicate"], {5, 1}),
    ]
    for shards, expected_verdicts, rewritten_ages in runs:
        files_before = list_part_files(f"{output}/trusted_events")
        incremental_df = staging.trusted_events(
            spark, source, output=output, shards=shards
        )
        assert (
            collect_per_event(incremental_df, [unconsented, retry], "verdict")
            == expected_verdicts
        )
        changed_partitions = {
            part_file.parent.name
            for part_file in list_part_files(f"{output}/trusted_events") ^ files_before
        }
        assert not rewritten_ages or changed_partitions == {
            f"shard_date={days_ago(age)}" for age in rewritten_ages
        }
    assert row_multiset(incremental_df) == row_multiset(
        staging.trusted_events(spark, source)
    )


def test_batch_log_compaction_preserves_reads_at_every_batch(spark, output):
    batch_log = BatchLog(spark, output, "number int, parity int", ["parity"], fan_in=2)
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6]:
        batch_log.append(
            spark.sql(f"SELECT {batch_id} AS number, {batch_id % 2} AS parity"),
            batch_id,
        )
    for last_batch_id in range(-1, 7):
        assert sorted(column(batch_log.read(last_batch_id), "number")) == list(
            range(last_batch_id + 1)
        )
    assert sorted(column(batch_log.read(partitions={1}), "number")) == [1, 3, 5]
    input_dirs = {
        "/".join(path.split("/")[-4:-2]) for path in batch_log.read().inputFiles()
    }
    assert input_dirs == {"span=4/batch=3", "span=2/batch=5", "span=1/batch=6"}


def test_copy_shards_rejects_overwriting_source(spark, tmp_path):
    source = write_tables(tmp_path)
    with pytest.raises(ValueError, match="outside"):
        copy_shards(spark, source, f"file://{source}/")


def test_shard_ranges_are_parsed():
    assert Shards.parse("2026-03-15") == single_day_range(1)
    assert Shards.parse("..2026-03-15") == replace(single_day_range(1), first=None)
    assert Shards.parse("2026-03-14..2026-03-15") == Shards.before(RUN_DATE, days=2)


@pytest.mark.parametrize(
    "job", [facts.conversion_facts_upsert, privacy.consent_snapshot_upsert]
)
def test_overlapping_out_of_order_loads_match_single_load(spark, unruly, output, job):
    job(spark, unruly, output=output, loads=[Shards(first=days_ago(2))])
    merged_df = job(
        spark,
        unruly,
        output=output,
        loads=[Shards(last=days_ago(1)), single_day_range(3)],
    )
    assert_matches_spec(merged_df, job.__name__, unruly)
    (replayed_batch_dir,) = Path(output).glob("*/changes/batch=2")
    assert spark.read.parquet(str(replayed_batch_dir)).isEmpty()


def test_reloading_appended_shard_counts_only_new_events(spark, tmp_path, output):
    retry, original = (
        event("claim_submitted", offset, claim_id="c") for offset in (60, 0)
    )
    for name, rows in (("open", [retry]), ("closed", [retry, original])):
        source = write_tables(tmp_path / name, app_events=rows)
        merged_df = facts.conversion_facts_upsert(
            spark, source, output=output, loads=[single_day_range(1)]
        )
    assert row_multiset(merged_df, "event_timestamp", "firings") == {
        (micros_after_noon(0), 2): 1
    }


@pytest.fixture
def table(spark, output):
    return UpsertTable(
        spark, output, "key string, value int", ["key"], snapshot_every=3
    )


def test_upserts_are_preserved_across_replays_and_snapshots(spark, table):
    batches = [{"a": 0, None: 0}, {"a": 1}, {}, {None: None, "b": 3}, {"b": 4}]
    expected = {}
    for batch_id, changes in enumerate(batches):
        table.upsert(
            spark.createDataFrame(changes.items(), "key string, value int"), batch_id
        )
        table.upsert(spark.sql("SELECT 'replayed' AS key, 9 AS value"), batch_id)
        expected |= changes
        assert collect_by_key(table.read(), "key", "value") == expected
    assert collect_by_key(table.read(through=1), "key", "value") == {"a": 1, None: 0}
    input_dirs = {
        "/".join(path.split("/")[-3:-1]) for path in table.read().inputFiles()
    }
    assert input_dirs == {"snapshots/batch=3", "changes/batch=4"}


def test_incomplete_snapshot_is_ignored(spark, table, output):
    for batch_id in range(5):
        table.upsert(
            spark.sql(f"SELECT 'key {batch_id}' AS key, {batch_id} AS value"), batch_id
        )
        if batch_id == 3:
            for snapshot_file in Path(output, "snapshots", "batch=3").iterdir():
                snapshot_file.unlink()
    assert [table.read(through=batch_id).count() for batch_id in (3, 4)] == [4, 5]


def test_failed_upsert_preserves_last_committed_state(spark, table):
    key_df = spark.range(1).select(F.lit("a").alias("key"))
    table.upsert(key_df.withColumn("value", F.lit(1)), 0)
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.upsert(
            key_df.withColumn("value", F.raise_error("stopped").cast("int")), 1
        )
    assert (table.next_batch(), column(table.read(), "value")) == (1, [1])
    table.upsert(key_df.withColumn("value", F.lit(2)), 1)
    assert column(table.read(), "value") == [2]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session)


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_scratch_files(
    spark, output
):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    outer_df = materialize(spark.range(3))
    files_before = list_part_files(checkpoint_dir)
    with scratch_scope(spark):
        materialize(spark.range(3)).write.parquet(
            resolve_output_path(spark, output, "kept")
        )
        assert list_part_files(checkpoint_dir) > files_before
    assert list_part_files(checkpoint_dir) == files_before
    assert outer_df.count() == spark.read.parquet(f"{output}/kept").count() == 3
