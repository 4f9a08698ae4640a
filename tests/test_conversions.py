from eventwarden.operators import conversions, sessions
from tests.building import event, create_df
from tests.comparing import row_multiset, collect_by_key, collect_per_event


def test_fact_takes_all_fields_from_earliest_event(spark):
    first_event = event("submit_claim", 0, claim_id="c")
    tied_event = event("claim_submitted", 0, claim_id="c", claim_type="health")
    facts = conversions.claim_facts(
        create_df(
            spark, [tied_event, tied_event, first_event, event("claim_submitted")]
        )
    )
    assert row_multiset(facts, "event_id", "source_name", "claim_type", "firings") == {
        (first_event["event_id"], "submit_claim", None, 2): 1
    }


def test_duplicate_gaps_are_classified_with_inclusive_bounds(spark):
    offsets = [0, 0, 0.999, 1.999, 31.999, 62, 86400]
    rows = [
        event("payment_completed", offset, transaction_id="t") for offset in offsets
    ]
    gaps = conversions.duplicate_gaps(create_df(spark, rows + rows))
    expected_causes = ["callback_race"] * 2 + ["double_tap"] * 2 + ["retry"] * 2
    assert collect_per_event(gaps, rows[1:], "cause") == expected_causes
    assert collect_per_event(gaps, rows[1:], "previous_event_id") == [
        row["event_id"] for row in rows[:-1]
    ]


def test_payments_link_to_claims_submitted_at_any_time(spark):
    rows = [event("claim_submitted", 99, claim_id="c", user_id="u")] + [
        event(
            "payment_completed",
            transaction_id=str(i),
            claim_id=claim_id,
            user_id=user_id,
        )
        for i, (claim_id, user_id) in enumerate(
            [("c", "u"), ("c", ""), ("other", "u"), ("", "u")]
        )
    ]
    links = conversions.link_payments_to_claims(create_df(spark, rows))
    assert collect_by_key(links, "transaction_id", "link_status", "same_user") == {
        "0": ("linked", True),
        "1": ("linked", None),
        "2": ("claim_not_found", None),
        "3": ("no_claim_id", None),
    }


def test_session_measures_use_only_strictly_earlier_events_in_session(spark):
    history = [
        event("claim_started", offset, session_id="s") for offset in (0, 100, 4000)
    ]
    history += [
        event("claim_step_completed", offset, session_id="s", step_index=step)
        for offset, step in ((110, 1), (900, 1), (2000, 2), (4000, 3))
    ]
    history.append(event("payment_failed", 5000, session_id="s"))
    conversion_events = [
        event("claim_submitted", 4000, session_id="s", step_count=2),
        event("claim_submitted", 4000.9, session_id="s", time_to_submit_seconds=1),
        event("claim_submitted", 4000, session_id="s", device="other"),
        event("claim_submitted", 4000, step_count=2),
        event("payment_completed", 5000, session_id="s", is_retry="false"),
        event("payment_completed", 5000, session_id="s", is_retry=""),
        event("payment_completed", 5001, session_id="s", is_retry="false"),
    ]
    result = sessions.session_measures(create_df(spark, history + conversion_events))
    assert collect_per_event(result, conversion_events, *result.columns[2:]) == [
        (3900, 2, None, False),
        (0, 3, None, True),
        (None, 0, None, False),
        (None, None, None, False),
        (None, None, False, False),
        (None, None, False, True),
        (None, None, True, True),
    ]


def test_conversion_is_attributed_once_to_latest_prior_notification_open(spark):
    rows = [
        event("notification_opened", 0, session_id="s", campaign_id="early"),
        event("notif_clicked", 10, session_id="s", campaign_id="", notif_id="legacy"),
        event("notification_opened", 10, session_id="s", campaign_id="tied"),
        event("notification_opened", 3600, session_id="s"),
        event("submit_claim", 3600, session_id="s", claim_id="c"),
        event("claim_submitted", 3700, session_id="s", claim_id="c"),
        event("payment_completed", 3700, session_id="s", transaction_id="t"),
        event(
            "payment_completed", 3700, session_id="other", transaction_id="elsewhere"
        ),
    ]
    assert set(row_multiset(sessions.push_attribution(create_df(spark, rows)))) == {
        ("early", 1, 0, 0, 0),
        ("legacy", 1, 1, 1, 0),
        ("tied", 1, 0, 0, 0),
        (None, 1, 0, 0, 1),
    }
