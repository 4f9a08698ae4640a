"""Tests that Bloom filtering limits shuffles to candidate rows, with no false negatives."""

import pytest

from eventwarden.operators.sieve import BloomFilter
from eventwarden.plans import staging
from eventwarden.sizing import TASK_ROWS_SETTING
from eventwarden.sources.shards import scan_events
from tests.building import event, write_tables
from tests.comparing import assert_matches_spec, row_multiset, column


@pytest.mark.parametrize(
    ("max_blocks", "most"), [(1000, 2500), (1, 20_000)], ids=["roomy", "full"]
)
def test_bloom_filter_split_preserves_rows_without_false_negatives(
    spark, monkeypatch, max_blocks, most
):
    monkeypatch.setattr("eventwarden.operators.sieve.MAX_BLOCKS", max_blocks)
    df = spark.range(-10_000, 10_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key % 10 = 0")
    candidates_df, unmatched_df = BloomFilter.of(keys_df, "key").split(df)
    assert set(column(keys_df, "key")) <= set(column(candidates_df, "key"))
    assert candidates_df.count() <= most
    assert row_multiset(candidates_df.union(unmatched_df)) == row_multiset(df)


def test_trusted_events_shuffles_few_full_rows(
    spark, tmp_path, output, monkeypatch, configure
):
    rows = [
        event("consent_granted"),
        *(event("logout", offset, step=offset) for offset in range(1000)),
    ]
    rows += [event("logout", offset, device="never asked") for offset in range(20)]
    rows += [event("claim_submitted", offset, claim_id="c") for offset in range(3)]
    event_names = {row["event_name"] for row in rows}
    catalog = [{"event_name": name, "deprecated": False} for name in event_names]
    source = write_tables(
        tmp_path, app_events=rows + rows[:9] + rows[-9:], event_catalog=catalog
    )
    events_df = scan_events(spark, source)
    shuffled_counts = []
    original_repartition = type(events_df).repartition

    def counting_repartition(df, *keys):
        if "event_params" in df.columns:
            shuffled_counts.append(df.count())
        return original_repartition(df, *keys)

    monkeypatch.setattr(type(events_df), "repartition", counting_repartition)
    configure({TASK_ROWS_SETTING: 100})
    verdicts_df = staging.trusted_events(spark, source, output=output)
    assert 0 < sum(shuffled_counts) < 100
    assert_matches_spec(verdicts_df, "trusted_events", source)
    stored_df = spark.read.parquet(f"{output}/trusted_events").select(
        *events_df.columns
    )
    assert stored_df.count() == len(rows)
    assert events_df.subtract(stored_df).isEmpty()
