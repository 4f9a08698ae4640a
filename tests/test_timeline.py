from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from eventwarden.cli import list_jobs
from eventwarden.operators.timeline import (
    HOT_KEY_SETTING,
    Measure,
    with_running_aggregates,
)
from tests.comparing import assert_matches_spec, row_multiset


@pytest.fixture
def rows():
    """Return (id, key, timestamp, value) rows. About half have timestamp 0; key ``b`` is rare."""
    rng = Random(5)
    keys = ["a"] * 5 + [None] * 4 + ["b"]
    distinct_rows = [
        (row_id, rng.choice(keys), rng.choice([0, rng.randint(-25, 25)]), value)
        for row_id, value in enumerate(rng.choices([None, None, None, -4, 1, 9], k=300))
    ]
    return distinct_rows + rng.choices(distinct_rows, k=60)


@pytest.mark.parametrize("hot_above", [60, 1000], ids=["hot keys", "no hot key"])
@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize(
    ("tiebreak", "backwards", "distinct"),
    [(None, False, False), (None, True, True), ("id", False, True)],
)
def test_running_aggregates_match_brute_force_reference(
    spark, configure, rows, hot_above, strict, tiebreak, backwards, distinct
):
    def sort_key(row):
        return (-row[2] if backwards else row[2], row[0] if tiebreak else 0)

    reference_rows = set(rows) if distinct else rows
    expected = Counter()
    for row in reference_rows:
        values = [
            other[3]
            for other in reference_rows
            if other[1] == row[1] and other[3] is not None
            if sort_key(other) < sort_key(row)
            or (sort_key(other) == sort_key(row) and not strict)
        ]
        aggregates = (sum(values), min(values)) if values else (None, None)
        expected[row[0], *aggregates] += 1

    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            HOT_KEY_SETTING: hot_above,
        }
    )
    result_df = with_running_aggregates(
        spark.createDataFrame(
            rows, "id bigint, key string, event_timestamp bigint, value bigint"
        ),
        ["key"],
        {
            "total": Measure(F.sum, F.col("value")),
            "lowest": Measure(F.min, F.col("value")),
        },
        strict=strict,
        backwards=backwards,
        tiebreak=tiebreak,
        distinct=distinct,
    )
    assert row_multiset(result_df, "id", "total", "lowest") == expected


@pytest.mark.parametrize(
    "name",
    [
        "consent_history",
        "consent_state",
        "duplicate_gaps",
        "event_validity",
        "events_without_consent",
        "push_attribution",
        "rapid_repeats",
        "session_measures",
        "stream_payment_confirmation",
        "trusted_events",
    ],
)
def test_jobs_match_specification_with_low_hot_key_threshold(
    spark, configure, unruly, name
):
    configure(
        {"spark.sql.adaptive.coalescePartitions.enabled": "false", HOT_KEY_SETTING: 2}
    )
    assert_matches_spec(list_jobs()[name](spark, unruly), name, unruly)
