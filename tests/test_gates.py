from eventwarden.operators import gates
from eventwarden.plans import admission
from tests.building import claim_call, create_df, payment_call, write_tables
from tests.comparing import row_multiset, column, collect_by_key


def test_first_failed_validation_sets_reject_reason(spark):
    calls = [
        payment_call(1, analytics_consent=None, amount=None, currency=""),
        payment_call(2, analytics_consent=None, amount=0.0),
        payment_call(3, amount=float("nan")),
        payment_call(4, analytics_consent=None),
        payment_call(5, user_id=" "),
    ]
    validated = gates.validate_payments(create_df(spark, calls, "tracker_calls"))
    assert collect_by_key(validated, "call_id", *gates.VERDICT_COLUMNS) == {
        1: (False, "missing_params", "amount, currency"),
        2: (False, "invalid_amount", None),
        3: (False, "invalid_amount", None),
        4: (False, "no_consent", None),
        5: (True, None, None),
    }


def test_payload_defaults_are_applied(spark):
    rows = [claim_call(1, environment="", amount=-1.0), payment_call(2)]
    calls = create_df(spark, rows, "tracker_calls")
    claim = row_multiset(
        gates.validate_claims(calls),
        "environment",
        "page_name",
        "has_documents",
        "accepted",
    )
    assert claim == {("production", "", "false", True): 1}
    assert column(gates.validate_payments(calls), "claim_id") == [""]


def test_accepted_and_rejected_calls_are_written_idempotently_to_separate_partitions(
    spark, tmp_path, output
):
    calls = [claim_call(1), claim_call(1), claim_call(2, claim_id=None)]
    source = write_tables(tmp_path, tracker_calls=calls)
    for _ in range(2):
        admission.admit_claims(spark, source, output=output)
    accepted = spark.read.parquet(f"{output}/claim_calls/route=accepted")
    quarantine = spark.read.parquet(f"{output}/claim_calls/route=quarantine")
    assert column(accepted, "call_id") == [1, 1]
    assert row_multiset(quarantine, "call_id", "reject_reason") == {
        (2, "missing_params"): 1
    }
