"""Tests that multi-step jobs share event log scans and still handle edge-case rows."""

import pytest

from eventwarden.operators.timeline import HOT_KEY_SETTING
from eventwarden.plans import live, staging
from tests.building import write_stream_file, event, catalog_entry, write_tables
from tests.comparing import assert_matches_spec, row_multiset, collect_per_event


@pytest.fixture
def busy_log(configure):
    """Return events for twenty consenting devices, one of which exceeds the hot key threshold."""
    configure({HOT_KEY_SETTING: 150})
    rows = [event("consent_granted", device=f"d{i}") for i in range(20)]
    rows += [
        event("filter_applied", offset, device=f"d{offset % 20}")
        for offset in range(1880)
    ]
    return rows + [
        event("filter_applied", offset, device="d0") for offset in range(100)
    ]


def test_trusted_events_scan_count_is_bounded(spark, tmp_path, busy_log, rows_read):
    catalog = [catalog_entry("consent_granted"), catalog_entry("filter_applied")]
    source = write_tables(tmp_path, app_events=busy_log, event_catalog=catalog)
    assert_matches_spec(staging.trusted_events(spark, source), "trusted_events", source)
    assert len(busy_log) < rows_read() < 12 * len(busy_log)


@pytest.mark.parametrize("hot_above", [1, 1000], ids=["hot keys", "no hot key"])
def test_trusted_events_handles_consent_changes_duplicates_and_missing_values(
    run, configure, hot_above
):
    configure({HOT_KEY_SETTING: hot_above})
    cases = [
        (event("logout", -1), "no_consent"),
        (event("consent_granted", 0, environment="debug"), "non_production"),
        (event("logout", 0), "trusted"),
        (event(None, 1), "unapproved"),
        # Once renamed to logout, this event requires the consent that it has just revoked.
        (event("consent_updated", 2), "no_consent"),
        (event("consent_granted", 2), "trusted"),
        (event("consent_updated", 3, consent_analytics="granted"), "trusted"),
        (event("logout", 4) | {"event_params": None}, "trusted"),
        *(
            (event("consent_granted", device=blank_id), "trusted")
            for blank_id in (None, "")
        ),
        *(
            (event("logout", 1, device=blank_id), "no_consent")
            for blank_id in (None, "")
        ),
    ]
    rows, expected = map(list, zip(*cases, strict=True))
    deprecated_entry = catalog_entry(
        "consent_updated", deprecated=True, replaced_by="logout"
    )
    catalog = [
        catalog_entry("logout"),
        catalog_entry("consent_granted"),
        deprecated_entry,
    ]
    results = run(staging.trusted_events, rows * 2, event_catalog=catalog)
    assert collect_per_event(results, rows, "verdict") == expected


def test_consent_gate_validates_batch_without_copying_it(
    spark, tmp_path, busy_log, rows_read
):
    write_stream_file(tmp_path, busy_log)
    results = live.stream_consent_gate(spark, str(tmp_path))
    assert len(busy_log) <= rows_read() < 1.5 * len(busy_log)
    assert row_multiset(results, "accepted") == {(True,): len(busy_log) - 20}


@pytest.mark.parametrize("hot_above", [1, 1000], ids=["hot keys", "no hot key"])
def test_consent_gate_keeps_duplicates_and_rejects_missing_device_ids(
    spark, tmp_path, configure, hot_above
):
    configure({HOT_KEY_SETTING: hot_above})
    accepted_event = event("logout", 0)
    revoked_event = event("logout", 5)
    missing_id_events = [event("logout", 1, device=blank_id) for blank_id in (None, "")]
    grants = [event("consent_granted", device=device) for device in ("d1", None, "")]
    write_stream_file(
        tmp_path,
        [*grants, accepted_event, revoked_event, *missing_id_events, event(None, 1)]
        * 2,
    )
    write_stream_file(tmp_path, [])
    write_stream_file(
        tmp_path, [event("consent_granted", 5), event("consent_updated", 5)]
    )
    assert row_multiset(
        live.stream_consent_gate(spark, str(tmp_path)), "event_id", "accepted"
    ) == {
        (accepted_event["event_id"], True): 2,
        (revoked_event["event_id"], False): 2,
        **{(row["event_id"], False): 2 for row in missing_id_events},
    }
