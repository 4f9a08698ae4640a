"""Tests for conversion validation and backend reconciliation, with hand-computed expected results."""

from decimal import Decimal

from eventwarden.plans import admission, facts, reconciliation, rules
from tests.building import (
    YESTERDAY,
    backend_claim,
    backend_payment,
    claim_call,
    days_ago,
    event,
    catalog_entry,
    micros_after_noon,
    payment_call,
    required,
)
from tests.comparing import row_multiset, collect_by_key, collect_per_event


def claim_event(key, at=10, **overrides):
    return event(
        "claim_submitted", at, **{"claim_id": key, "user_id": "u", **overrides}
    )


def payment_event(key, at=10, **overrides):
    return event("payment_completed", at, transaction_id=key, **overrides)


def test_each_validity_flag_fails_independently(run):
    def complete_claim_event(key, at=10, **overrides):
        return claim_event(
            key, at, **{"claim_type": "health", "session_id": "s", **overrides}
        )

    cases = [
        (complete_claim_event("a", 0), None),
        (complete_claim_event("b", claim_type=""), "params_ok"),
        (complete_claim_event("c", -0.000001), "timing_ok"),
        (complete_claim_event("unknown"), "timing_ok"),
        (complete_claim_event("d", user_id=""), "user_ok"),
        (complete_claim_event("e", device="never asked"), "consent_ok"),
        (complete_claim_event("a", 0), "unique_ok"),
        (complete_claim_event("a", 9, session_id="another"), None),
    ]
    conversions = [row for row, _ in cases]
    result = run(
        reconciliation.event_validity,
        [event("consent_granted", -60), *conversions, conversions[0]],
        backend_claims=[backend_claim(key, 0) for key in "abcde"],
        param_dictionary=[
            required("claim_submitted", "claim_type"),
            required(None, "user_id"),
        ],
    )
    flags = ("params_ok", "timing_ok", "user_ok", "consent_ok", "unique_ok")
    expected = [
        (*(flag != failed_flag for flag in flags), failed_flag is None)
        for _, failed_flag in cases
    ]
    assert collect_per_event(result, conversions, *flags, "valid") == expected


def test_valid_conversions_pass_all_eleven_qa_rules(run):
    rows = [
        claim_event("c"),
        payment_event("t", amount=5.0),
        event("payment_failed", transaction_id="other"),
    ]
    result = run(
        reconciliation.event_contract_qa,
        rows * 2,
        backend_claims=[backend_claim("c", 10)],
        backend_payments=[backend_payment("t", 10, amount=Decimal(5))],
    )
    assert row_multiset(result, "failures", "passed") == {(0, True): 11}


def test_each_qa_rule_counts_its_own_failures(run):
    claims = [
        claim_event(""),
        claim_event("early", -1),
        claim_event("failed"),
        claim_event("anonymous", user_id=None),
    ]
    claims += [claim_event("twice"), claim_event("twice")]
    payments = [
        payment_event(None),
        payment_event(""),
        payment_event("early", -1),
        payment_event("failed"),
    ]
    payments += [payment_event("twice") for _ in range(3)]
    payments += [
        payment_event(f"unsettled {age}", day=days_ago(age), amount=9.0)
        for age in (4, 5, 6)
    ]
    result = run(
        reconciliation.event_contract_qa,
        [*claims, *payments, event("payment_failed", transaction_id="twice")],
        backend_claims=[
            backend_claim(key, 0) for key in ("early", "anonymous", "twice", "silent")
        ]
        + [backend_claim("failed", 0, status="failed")],
        backend_payments=[
            backend_payment("early", 0),
            backend_payment("failed", 0, status="pending"),
        ],
    )
    assert set(
        row_multiset(result.filter("NOT passed"), "event_name", "rule", "failures")
    ) == {
        ("claim_submitted", "key_populated", 1),
        ("claim_submitted", "after_confirmation", 1),
        ("claim_submitted", "only_on_success", 1),
        ("claim_submitted", "user_populated", 1),
        ("claim_submitted", "exactly_once", 2),
        ("payment_completed", "key_populated", 2),
        ("payment_completed", "after_confirmation", 1),
        ("payment_completed", "only_on_success", 1),
        ("payment_completed", "no_duplicates", 1),
        ("payment_completed", "exclusive_outcome", 1),
        ("payment_completed", "revenue_tolerance", 1),
    }


def test_exactly_once_check_reports_missing_and_duplicated_claims(run):
    rows = [claim_event("once")] * 2 + [claim_event("twice"), claim_event("twice")]
    rows += [event("submit_claim", claim_id="old")]
    backend_rows = [
        backend_claim("once", 0),
        backend_claim("old", None),
        backend_claim("twice", 7),
    ]
    backend_rows += [
        backend_claim("twice", 3),
        backend_claim("draft", 0, status="draft"),
    ]
    assert row_multiset(
        run(reconciliation.claims_exactly_once, rows, backend_claims=backend_rows)
    ) == {
        ("old", 0, "missing", None): 1,
        ("twice", 2, "duplicated", micros_after_noon(3)): 1,
    }


def test_conflicting_outcomes_resolve_to_failed_on_timestamp_tie(run):
    rows = [payment_event(key) for key in ("tie", "recovered", "fine", "")] + [
        payment_event("recovered", 11)
    ]
    rows += [
        event("payment_failed", 10, transaction_id=key)
        for key in ("tie", "recovered", "")
    ]
    assert set(row_multiset(run(facts.conflicting_outcomes, rows * 2))) == {
        ("tie", 1, 1, "failed"),
        ("recovered", 2, 1, "completed"),
    }


def test_payment_fact_takes_all_fields_from_earliest_event(run):
    rows = [
        payment_event("t", 5, amount=9.0, currency="EUR"),
        payment_event("t", 1, amount=1.005),
    ]
    rows += [
        payment_event("t", 1, amount=3.0),
        payment_event("u", amount=7),
        payment_event("", amount=1.0),
    ]
    result = run(facts.payment_facts, rows * 2)
    assert collect_by_key(
        result, "transaction_id", "event_id", "amount", "currency", "firings"
    ) == {
        "t": (rows[1]["event_id"], Decimal("1.01"), None, 3),
        "u": (rows[3]["event_id"], Decimal(7), None, 1),
    }


def test_revenue_counts_each_payment_and_refund_once(run):
    def refund_event(key, amount, currency):
        return event(
            "payment_refunded", transaction_id=key, amount=amount, currency=currency
        )

    payments = (("a", 10.1), ("a", 99.0), ("b", 0.2), ("c", float("nan")))
    rows = [
        payment_event(key, amount=amount, currency="EUR") for key, amount in payments
    ]
    rows += [
        refund_event("a", 4.0, "EUR"),
        refund_event("a", 4.0, "EUR"),
        refund_event("z", 3, "GBP"),
    ]
    assert set(row_multiset(run(facts.revenue_report, rows))) == {
        (YESTERDAY, "IOS", "EUR", 3, 1, Decimal("10.3"), Decimal(4), Decimal("6.3")),
        (YESTERDAY, "IOS", "GBP", 0, 1, Decimal(0), Decimal(3), Decimal(-3)),
    }


def test_duplicates_inflate_only_the_raw_conversion_rate(run):
    rows = [event("claim_started", claim_id=key) for key in ("a", "b", "", "")]
    rows += [
        claim_event("a"),
        claim_event("a", on="ios"),
        claim_event(""),
        claim_event("x", on="ANDROID"),
    ]
    assert set(row_multiset(run(facts.conversion_inflation, rows))) == {
        ("IOS", 4, 3, 4, 2, 75.0, 50.0),
        ("ANDROID", 0, 1, 0, 1, None, None),
    }


def test_lags_are_measured_from_the_first_success(run):
    rows = [claim_event("c", at - 1.5) for at in range(11)] * 2 + [
        claim_event("unconfirmed")
    ]
    backend_rows = [
        backend_claim("c", 0),
        backend_claim("c", 4),
        backend_claim("unconfirmed", None),
    ]
    lags = run(
        reconciliation.confirmation_lag_quantiles, rows, backend_claims=backend_rows
    )
    assert row_multiset(lags) == {
        ("claim_submitted", "IOS", "4.13.0", 11, 2, -0.5, 3.5, 7.5): 1
    }


def test_claim_id_must_be_unique_across_days_and_platforms(run):
    rows = [
        claim_event("c", day=days_ago(3)),
        claim_event("c", on="ANDROID"),
        claim_event("d", on="ANDROID"),
    ]
    results = run(rules.uniqueness_rules, [*rows, claim_event(""), claim_event("")])
    assert collect_by_key(
        results, "platform", "check_id", "total", "anomaly_count", "alert_status"
    ) == {
        "IOS": ("U-02", 1, 0, "OK"),
        "ANDROID": ("U-02", 2, 1, "CRITICAL"),
    }


def test_tracker_delivery_classifies_every_outcome(run):
    calls = [claim_call(1, claim_id="delivered"), claim_call(2, claim_id="lost")] * 2
    calls += [
        claim_call(4, claim_id="blocked", user_id=""),
        claim_call(3, claim_id="blocked", analytics_consent=None),
        claim_call(5, claim_id=""),
        payment_call(6, transaction_id="leaked", amount=0.0),
    ]
    rows = [
        event("submit_claim", claim_id="delivered"),
        event("payment_completed", txn="leaked"),
    ]
    result = run(
        admission.tracker_delivery,
        [*rows, *rows, claim_event("bypassed")],
        tracker_calls=calls,
        event_catalog=[
            catalog_entry(
                "submit_claim", deprecated=True, replaced_by="claim_submitted"
            )
        ],
        backend_claims=[
            backend_claim(key, 0) for key in ("lost", "leaked", "backend only")
        ],
    )
    assert collect_by_key(result, *result.columns[1:]) == {
        "delivered": (1, 0, 1, "delivered", None, False),
        "lost": (1, 0, 0, "lost", None, True),
        "blocked": (0, 2, 0, "blocked", "no_consent", False),
        "leaked": (0, 1, 1, "leaked", "invalid_amount", False),
        "bypassed": (0, 0, 1, "bypassed", None, False),
    }
