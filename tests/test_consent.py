import pytest

from eventwarden.operators import consent, privacy
from eventwarden.operators.timeline import HOT_KEY_SETTING
from eventwarden.sources.shards import scan_events
from tests.building import event, create_df, micros_after_noon
from tests.comparing import (
    assert_matches_spec,
    row_multiset,
    collect_by_key,
    collect_per_event,
)


def test_consent_defaults_to_denied_and_tracks_every_update(spark):
    consent_events = [
        event(
            "consent_granted",
            10,
            consent_analytics="denied",
            consent_marketing="granted",
        ),
        event("consent_updated", 20, consent_analytics="GRANTED"),
        event("consent_updated", 30, consent_analytics="granted"),
    ]
    probe_events = [event("x", offset) for offset in (9.999999, 10, 20, 400 * 86400)]
    state = consent.consent_state(create_df(spark, consent_events + probe_events))
    assert collect_per_event(
        state, probe_events, "analytics", "marketing", "choice_micros"
    ) == [
        (False, False, None),
        (True, True, micros_after_noon(10)),
        (False, False, micros_after_noon(20)),
        (True, False, micros_after_noon(30)),
    ]


def test_ties_resolve_to_denied_per_purpose_and_blank_device_ids_are_ignored(spark):
    rows = [
        event(
            "consent_granted", consent_marketing="granted", consent_source="settings"
        ),
        event("consent_declined", consent_marketing="granted", consent_source="banner"),
        event("consent_granted", 60),
        event("consent_granted", device=""),
    ]
    assert set(row_multiset(consent.consent_history(create_df(spark, rows)))) == {
        (
            "d1",
            micros_after_noon(0),
            micros_after_noon(60),
            False,
            True,
            False,
            "banner",
        ),
        ("d1", micros_after_noon(60), None, True, False, False, None),
    }


@pytest.mark.parametrize("hot_above", [10**6, 2], ids=["whole", "sliced"])
def test_attach_consent_preserves_duplicates_with_and_without_hot_keys(
    spark, configure, hot_above
):
    configure({HOT_KEY_SETTING: hot_above})
    grants = [event("consent_granted", offset) for offset in range(600)]
    choices = consent.consent_choices(create_df(spark, grants))
    events = create_df(spark, [event("x", 5)] * 3).select(
        "user_pseudo_id", "event_timestamp"
    )
    assert row_multiset(consent.attach_consent(events, choices)) == {
        ("d1", micros_after_noon(5), True, micros_after_noon(5)): 3
    }


@pytest.mark.parametrize(
    "hot_above", [10**6, 400, 0], ids=["none hot", "some hot", "all hot"]
)
def test_attach_consent_matches_spec_across_hot_key_thresholds(
    spark, configure, unruly, hot_above
):
    configure({HOT_KEY_SETTING: hot_above})
    events = scan_events(spark, unruly)
    # Extract choices from separate shard subsets so timestamp ties reach the lookup unresolved.
    shard_subsets = (
        events.filter(f"day(shard_date) % 2 = {parity}") for parity in (0, 1)
    )
    even_choices, odd_choices = map(consent.consent_choices, shard_subsets)
    event_keys = events.select(
        "event_id", "user_pseudo_id", "event_timestamp"
    ).distinct()
    state = consent.attach_consent(
        event_keys, even_choices.union(odd_choices), consent.PURPOSES
    )
    columns = ("event_id", *consent.PURPOSES, "choice_micros")
    assert_matches_spec(state.select(*columns), "consent_state", unruly)


@pytest.fixture
def installs(spark):
    timelines = {
        "granted first": ["consent_granted", "logout"],
        "tracked first": ["logout", "consent_granted"],
        "declined first": ["consent_declined", "logout"],
        "never asked": ["logout"],
    }
    rows = [
        event(name, offset, device=device, session_id="s")
        for device, names in timelines.items()
        for offset, name in enumerate(["first_open", *names])
    ]
    return create_df(spark, rows)


def test_audit_counts_declined_consent_as_a_response(installs):
    assert row_multiset(privacy.consent_audit(installs)) == {(4, 1, 1, 25.0): 1}


def test_privacy_rules_require_granted_consent(installs):
    results = privacy.privacy_rules(installs)
    assert collect_by_key(
        results, "rule_id", "total", "violations", "alert_status"
    ) == {
        "P-01": (4, 3, "CRITICAL"),
        "P-03": (4, 1, "WARNING"),
        "P-04": (3, 3, "WARNING"),
    }


def test_exposure_distinguishes_unknown_from_declined_consent(installs):
    exposure = privacy.events_without_consent(installs.union(installs))
    assert set(
        row_multiset(
            exposure, "event_name", "consent_status", "kind", "events", "devices"
        )
    ) == {
        ("first_open", "unknown", "automatic", 8, 4),
        ("logout", "unknown", "custom", 4, 2),
        ("logout", "declined", "custom", 2, 1),
    }
