import pytest
from pyspark.sql import functions as F

from eventwarden.functions.params import param
from eventwarden.operators.rules import RowRule, Severity, evaluate_rules, rule_catalog
from tests.building import YESTERDAY, days_ago, event, create_df
from tests.comparing import row_multiset, collect_by_key

# Per rule: event name, parameter, valid value, invalid value, and status by violations per 100 rows.
THRESHOLDS = {
    "C-01": ("logout", "user_id", "u", "", {0: "OK", 1: "WARNING", 2: "CRITICAL"}),
    "C-02": ("payment_refunded", "transaction_id", "t", "", {0: "OK", 1: "CRITICAL"}),
    "C-03": ("claim_rejected", "claim_id", " ", None, {0: "OK", 1: "CRITICAL"}),
    "C-04": (
        "payment_completed",
        "amount",
        0.001,
        float("nan"),
        {0: "OK", 1: "CRITICAL"},
    ),
    "C-05": (
        "onboarding_step_completed",
        "step_index",
        6,
        7,
        {2: "OK", 3: "WARNING", 5: "WARNING", 6: "CRITICAL"},
    ),
    "C-06": (
        "signup_completed",
        "auth_method",
        "",
        None,
        {1: "OK", 2: "WARNING", 100: "WARNING"},
    ),
    "C-07": (
        "document_uploaded",
        "document_type",
        "photo",
        None,
        {3: "OK", 4: "WARNING"},
    ),
    "CF-03": ("any", "auth_method", "sms", "sms ", {0: "OK", 1: "WARNING"}),
    "CF-04": ("any", "error_type", "unknown", "", {5: "OK", 6: "WARNING"}),
    "CF-05": ("any", "claim_type", "travel", "Travel", {0: "OK", 1: "WARNING"}),
}


@pytest.mark.parametrize("rule_id", THRESHOLDS)
def test_statuses_on_both_sides_of_each_threshold(spark, rule_id):
    name, key, valid_value, invalid_value, statuses = THRESHOLDS[rule_id]
    rows = [
        event(
            name,
            on=f"{violations} bad",
            **{key: invalid_value if i < violations else valid_value},
        )
        for violations in statuses
        for i in range(100)
    ]
    results = evaluate_rules(create_df(spark, rows), rule_catalog([rule_id]))
    assert collect_by_key(results, "anomaly_count", "alert_status") == statuses


def test_names_and_platforms_are_validated_unless_null(spark):
    rows = [
        event("Pay Now", on="ios"),
        event("step_done"),
        event("a.é", on=None),
        event(None),
    ]
    results = evaluate_rules(
        create_df(spark, rows), rule_catalog(["CF-01", "CF-02", "CF-06"])
    )
    assert results.count() == 9
    assert set(
        row_multiset(results.filter("alert_status <> 'OK'"), "check_id", "event_name")
    ) == {
        ("CF-01", "Pay Now"),
        ("CF-06", "Pay Now"),
        ("CF-02", "step_done"),
    }


def test_duplicate_is_counted_on_its_own_event_date(spark):
    original = event("payment_completed", day=days_ago(2), transaction_id="a")
    rows = [
        original,
        *(event("payment_completed", transaction_id=k) for k in ("a", "b", "", None)),
    ]
    results = evaluate_rules(create_df(spark, rows), rule_catalog(["U-01"]))
    assert collect_by_key(
        results, "event_date", "total", "anomaly_count", "alert_status"
    ) == {
        days_ago(2): (1, 0, "OK"),
        YESTERDAY: (2, 1, "CRITICAL"),
    }


def test_composite_keys_do_not_collide(spark):
    steps = [("d1", 11), ("d11", 1), ("", 1), ("", 1), ("d2", None), ("d2", None)]
    rows = [
        event("onboarding_step_completed", device=d, step_index=step)
        for d, step in steps
    ]
    results = evaluate_rules(create_df(spark, rows), rule_catalog(["U-03"]))
    assert row_multiset(results, "total", "anomaly_count") == {(2, 0): 1}


def test_evaluates_custom_rule(spark):
    too_large = param("file_size_kb", "integer") > F.lit(5000)
    rule = RowRule(
        "SIZE", Severity("P2", warning_above=10), too_large, ["document_uploaded"]
    )
    rows = [event("document_uploaded", file_size_kb=size) for size in (10, 9000, None)]
    results = evaluate_rules(create_df(spark, rows), [rule])
    assert row_multiset(results, "check_id", "priority", "anomaly_rate_pct") == {
        ("SIZE", "P2", 50.0): 1
    }


@pytest.mark.usefixtures("spark")
def test_unknown_rule_ids_raise_value_error():
    with pytest.raises(ValueError, match="C-99"):
        rule_catalog(["C-01", "C-99"])
