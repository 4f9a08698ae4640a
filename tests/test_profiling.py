import pytest
from pyspark.sql import functions as F

from eventwarden.functions.dates import MICROS_PER_DAY
from eventwarden.operators import profiling
from eventwarden.plans import taxonomy
from eventwarden.plans.sql import build_query
from tests.building import event, create_df
from tests.comparing import row_multiset, run_sql


def test_reach_above_sketch_size_is_within_tolerance_and_ignores_duplicates(spark):
    # Each of eight days has 20,000 devices, a quarter of which are new.
    events = spark.range(8 * 20_000).select(
        F.lit("x").alias("event_name"),
        F.expr(f"id DIV 20000 * {MICROS_PER_DAY}").alias("event_timestamp"),
        F.expr("string(id % 20000 + id DIV 20000 * 5000)").alias("user_pseudo_id"),
    )
    reach = profiling.approx_event_reach(events)
    for day, row in enumerate(reach.orderBy("event_date").collect()):
        assert row.devices == pytest.approx(20_000, rel=0.05)
        assert row.devices_7d == pytest.approx(20_000 + 5000 * min(day, 6), rel=0.05)

    reach_with_duplicates = profiling.approx_event_reach(
        events.union(events).repartition(5)
    )
    assert row_multiset(reach_with_duplicates.drop("events")) == row_multiset(
        reach.drop("events")
    )


def test_param_profile_is_exact_except_for_approx_distinct_count(
    spark, samples, unruly
):
    for source in (str(samples / "sf0.01"), unruly):
        columns, rows = run_sql(source, build_query("exact_param_profile"))
        expected = {row[:2]: dict(zip(dict(columns), row, strict=True)) for row in rows}
        for stats in expected.values():
            stats["distinct_strings"] = pytest.approx(
                stats["distinct_strings"], rel=0.1, abs=2
            )
        profile = taxonomy.approx_param_profile(spark, source).collect()
        assert {row[:2]: row.asDict() for row in profile} == expected


def test_frequent_values_must_meet_min_frequency_and_min_count(spark):
    counts = {"big": {"a": 80, "": 10, "b": 9, "c": 1}, "small": {"a": 3, "b": 2}}
    rows = [
        event("x", **{key: value})
        for key, values in counts.items()
        for value, count in values.items()
        for _ in range(count)
    ]
    frequent = profiling.frequent_param_values(
        create_df(spark, rows), one_in=10, min_count=3
    )
    assert set(row_multiset(frequent)) == {
        ("big", "a", 80, 100),
        ("big", "", 10, 100),
        ("small", "a", 3, 5),
    }
