"""Test that date-partitioned writes do not concentrate a large share of events in one task."""

from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from eventwarden.plans import staging
from eventwarden.sizing import TASK_ROWS_SETTING
from eventwarden.sources import sinks
from eventwarden.sources.shards import scan_events
from tests.building import arrow_table, days_ago, event, write_tables
from tests.comparing import assert_matches_spec


@pytest.mark.parametrize("days", [2, 20], ids=["few days", "more days than open files"])
@pytest.mark.parametrize("job", [staging.migrate_taxonomy, staging.flatten_events])
def test_large_input_file_is_split_across_write_tasks(
    spark, tmp_path, output, monkeypatch, job, days
):
    rows = [event("logout", i, day=days_ago(i % days), step=i) for i in range(1200)]
    source = write_tables(tmp_path)
    events_path = tmp_path / "app_events.parquet"
    pq.write_table(arrow_table(rows), events_path, row_group_size=200)
    monkeypatch.setattr(
        "eventwarden.sizing.TASK_BYTES", events_path.stat().st_size // 12
    )
    assert_matches_spec(job(spark, source, output=output), job.__name__, source)
    row_counts = [
        pq.read_metadata(part_file).num_rows
        for part_file in Path(output).rglob("part-*")
    ]
    assert sum(row_counts) == len(rows)
    assert max(row_counts) * days <= 400


@pytest.mark.parametrize(
    "job", [staging.flatten_events, staging.migrate_taxonomy, staging.trusted_events]
)
def test_large_row_group_spanning_many_days_avoids_sort_on_write(
    spark, tmp_path, output, configure, job
):
    rows = [event("consent_granted", day=days_ago(50))]
    rows += [event("screen_view", i, day=days_ago(i % 40)) for i in range(1200)]
    source = write_tables(tmp_path, app_events=rows + rows[:5])
    configure(
        {
            TASK_ROWS_SETTING: 100,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
        }
    )
    assert_matches_spec(job(spark, source, output=output), job.__name__, source)
    partitions_by_task = defaultdict(set)
    for part_file in Path(output).rglob("part-*"):
        partitions_by_task[part_file.name.partition(".")[0]].add(part_file.parent)
    (max_open_files,) = sinks.CONCURRENT_WRITER_SETTINGS.values()
    assert max(map(len, partitions_by_task.values())) < max_open_files


@pytest.mark.parametrize(
    ("size", "days"), [(1200, 15), (200, 40)], ids=["few days", "few rows"]
)
def test_split_with_few_days_or_rows_is_not_shuffled(
    spark, tmp_path, configure, size, days
):
    rows = [event("logout", i, day=days_ago(i % days)) for i in range(size)]
    events = scan_events(spark, write_tables(tmp_path, app_events=rows))
    configure({TASK_ROWS_SETTING: 100})
    assert sinks.rebalance_if_mixed(events, "shard_date") is events
