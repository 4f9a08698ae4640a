"""Tests that task sizes stay bounded as the event log grows."""

import pytest
from pyspark.sql import functions as F

from eventwarden.operators.timeline import HOT_KEY_SETTING
from eventwarden.plans import privacy
from eventwarden.sizing import TASK_BYTES, TASK_ROWS_SETTING, bounded_tasks
from tests.building import event, write_tables
from tests.comparing import assert_matches_spec, column

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize("devices", [500, 1], ids=["ordinary devices", "a hot device"])
def test_consent_forward_fill_keeps_task_size_bounded(
    spark, tmp_path, configure, devices
):
    event_names = [
        "consent_granted",
        *["logout"] * 7,
        "consent_declined",
        "logout",
        "logout",
    ]
    rows = [
        event(event_names[offset % 11], offset, device=f"d{offset % devices}")
        for offset in range(2000)
    ]
    source = write_tables(tmp_path, app_events=rows + rows[:50])
    configure({TASK_ROWS_SETTING: 200, HOT_KEY_SETTING: 100})
    states_df = privacy.consent_state(spark, source)
    grouped_by_task = states_df.select(
        "*", F.spark_partition_id().alias("task")
    ).groupBy("task")
    assert (
        max(column(grouped_by_task.agg(F.count("choice_micros").alias("rows")), "rows"))
        <= 400
    )
    assert_matches_spec(states_df, "consent_state", source)


@pytest.mark.parametrize(
    ("chosen", "inside"), [("1GB", TASK_BYTES), ("2m", 2 << 20), ("900", 900)]
)
def test_bounded_tasks_caps_split_size_and_restores_session_config(
    spark, configure, chosen, inside
):
    configure({SPLIT_SETTING: chosen})
    original_conf = spark.conf.getAll
    with pytest.raises(RuntimeError, match="stopped"), bounded_tasks(spark, 10**9):
        assert int(spark.conf.get(SPLIT_SETTING)) == inside
        raise RuntimeError("stopped")
    assert spark.conf.getAll == original_conf
