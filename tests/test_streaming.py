"""Tests for streaming jobs with late-arriving data, restarts and replayed batches."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from eventwarden.plans import live
from eventwarden.plans.sql import build_query
from eventwarden.sources.tables import APP_EVENTS
from eventwarden.streaming.arrivals import SourceChangedError, open_stream
from eventwarden.streaming.counts import PlatformVolumeStream
from eventwarden.streaming.job import BACKLOG_BATCHES
from eventwarden.streaming.routing import DedupeStream
from eventwarden.streaming.verdicts import ConsentGateStream
from tests.building import (
    backend_payment,
    days_ago,
    write_stream_file,
    event,
    create_df,
    micros_after_noon,
    write_tables,
)
from tests.comparing import row_multiset, column, collect_per_event, run_sql

STREAMED_TABLES = ("app_events", "tracker_calls", "backend_payments")


def list_commits(output) -> list[Path]:
    return sorted(
        Path(output).glob("*/checkpoint/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )


def delete_last_commit(output) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's writes and commit."""
    last_commit = list_commits(output)[-1]
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def test_dedupe_emits_one_source_event_per_key_across_batches(spark, unruly, output):
    _, conversions = run_sql(
        unruly,
        f"""
        SELECT event_name, business_key, event_id, ts, device
        FROM ({build_query("unique_events")})
        WHERE is_conversion
        """,
    )
    keyed_conversions = {conversion for conversion in conversions if conversion[1]}
    for _ in range(2):
        deduplicated_rows = live.stream_dedupe(spark, unruly, output=output).collect()
        assert len(list_commits(output)) == BACKLOG_BATCHES
        assert set(deduplicated_rows) <= keyed_conversions
        assert sorted(row[:2] for row in deduplicated_rows) == sorted(
            {row[:2] for row in keyed_conversions}
        )
    quarantined_df = DedupeStream(spark, f"{output}/stream_dedupe").quarantined()
    assert quarantined_df.count() == len(conversions) - len(keyed_conversions)


def test_dedupe_recovers_state_after_crash(spark, tmp_path, output):
    retry, original = (
        event("claim_submitted", offset, claim_id="c") for offset in (10**8, 0)
    )
    write_stream_file(tmp_path, [retry])
    live.stream_dedupe(spark, str(tmp_path), output=output)
    delete_last_commit(output)
    write_stream_file(tmp_path, [original, retry])
    deduplicated_df = live.stream_dedupe(spark, str(tmp_path), output=output)
    assert column(deduplicated_df, "event_id") == [retry["event_id"]]


def test_late_consent_events_update_verdicts_in_both_directions(
    spark, tmp_path, output
):
    consent_stream = ConsentGateStream(spark, f"{output}/stream_consent_gate")
    tracked_event = event("logout", 100)
    batches = [
        ([tracked_event], 0, 1),
        ([event("consent_granted", 0), tracked_event], 2, 0),
        ([event("consent_declined", 0), event("consent_granted", 101)], 0, 2),
    ]
    for rows, accepted_count, blocked_count in batches:
        write_stream_file(tmp_path, rows)
        live.stream_consent_gate(spark, str(tmp_path), output=output)
        assert (
            consent_stream.accepted().count(),
            consent_stream.blocked().count(),
        ) == (accepted_count, blocked_count)


def test_late_start_event_permanently_retracts_orphan(spark, tmp_path, output):
    submitted = event("claim_submitted", 10)
    for row, orphan_count in (
        (submitted, 1),
        (event("claim_started", 9), 0),
        (submitted, 0),
    ):
        write_stream_file(tmp_path, [row])
        assert (
            live.stream_orphan_events(spark, str(tmp_path), output=output).count()
            == orphan_count
        )


def test_confirmations_match_within_one_hour_before_or_after_event(spark, tmp_path):
    confirmation_offsets = {
        "a": [-3601, -3600, 0],
        "b": [3600],
        "c": [-3600.000001, 3600.000001, None],
    }
    events = [
        event("payment_completed", transaction_id=key) for key in confirmation_offsets
    ]
    write_stream_file(tmp_path, events)
    for key, offsets in confirmation_offsets.items():
        write_stream_file(
            tmp_path,
            [backend_payment(key, offset) for offset in offsets],
            "backend_payments",
        )
    verdicts_df = live.stream_payment_confirmation(spark, str(tmp_path))
    assert collect_per_event(verdicts_df, events, "confirmed_micros", "verdict") == [
        (micros_after_noon(-3600), "confirmed"),
        (micros_after_noon(3600), "early"),
        (None, "unconfirmed"),
    ]


def test_recomputed_verdict_preserves_match_across_date_boundary(
    spark, tmp_path, output
):
    midnight = -12 * 3600
    write_stream_file(
        tmp_path, [event("payment_completed", midnight + 60, transaction_id="t")]
    )
    for offset in (midnight + 120, midnight - 60, midnight + 30 * 3600):
        write_stream_file(tmp_path, [backend_payment("t", offset)], "backend_payments")
        verdicts_df = live.stream_payment_confirmation(
            spark, str(tmp_path), output=output
        )
    assert row_multiset(verdicts_df, "confirmed_micros", "verdict") == {
        (micros_after_noon(midnight - 60), "confirmed"): 1
    }


def test_running_stream_picks_up_new_files(spark, tmp_path, output):
    write_stream_file(tmp_path, [event("x")])
    job = PlatformVolumeStream(spark, output)
    query = job.start(
        open_stream(spark, str(tmp_path), APP_EVENTS, output), interval="1 second"
    )
    try:
        query.processAllAvailable()
        write_stream_file(tmp_path, [event("x", on="android"), event("x", on=None)])
        query.processAllAvailable()
        assert row_multiset(job.result(), "ios", "android", "other_platforms") == {
            (1, 1, 1): 1
        }
    finally:
        query.stop()


def test_late_consent_event_reads_only_affected_week_partitions(
    spark, tmp_path, output
):
    past_events = [event("logout", day=days_ago(age)) for age in range(1, 70, 7)]
    consent_events = [event("consent_granted", day=days_ago(age)) for age in (80, 20)]
    write_stream_file(tmp_path, [*past_events, *consent_events])
    live.stream_consent_gate(spark, str(tmp_path), output=output)
    consent_stream = ConsentGateStream(spark, f"{output}/stream_consent_gate")

    def count_weeks_read(*ages):
        consent_df = create_df(
            spark, [event("consent_declined", day=days_ago(age)) for age in ages]
        )
        return sum(
            "/events/" in path
            for path in consent_stream.governed_by(consent_df, through=0).inputFiles()
        )

    assert [count_weeks_read(age) for age in (5000, 30, 0)] == [0, 2, 0]
    assert count_weeks_read(5000, 0) == 0


def test_dedupe_stores_one_rocksdb_row_per_key_and_prededuplicates_hot_key(
    spark, tmp_path, output
):
    keys = ["hot"] * 500 + ["a", "b"]
    for _ in range(4):
        write_stream_file(
            tmp_path, [event("claim_submitted", claim_id=key) for key in keys]
        )
    query = DedupeStream(spark, output).start(
        open_stream(spark, str(tmp_path), APP_EVENTS, output)
    )
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal == 3
    assert state.customMetrics["numDroppedDuplicateRows"] <= 3 * 3
    assert any(metric.startswith("rocksdb") for metric in state.customMetrics)


def test_modified_single_file_source_is_rejected(spark, tmp_path, output):
    source = write_tables(tmp_path, app_events=[event("x")])
    live.stream_platform_volume(spark, source, output=output)
    write_tables(tmp_path, app_events=[event("x"), event("y"), event("z")])
    with pytest.raises(SourceChangedError):
        live.stream_platform_volume(spark, source, output=output)
