"""Validation checks that a tracker call must pass before it becomes an event.

Checks flag calls rather than dropping them, so rejected calls can be quarantined. A call keeps the
reject reason of the first check it fails. All checks are stateless and shuffle-free, so they work
for both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.events import has_event_name
from eventwarden.functions.logic import first_match, holds, translate
from eventwarden.functions.text import blank_to_null, is_blank
from eventwarden.operators.events import filter_events
from eventwarden.vocabulary import BUSINESS_KEYS, CLAIM, PAYMENT

# Required arguments for each call type, in the order they are reported when missing.
REQUIRED_ARGUMENTS = {
    CLAIM: ("user_id", "claim_id", "claim_type"),
    PAYMENT: ("user_id", "transaction_id", "amount", "currency", "payment_method"),
}

ENVELOPE_COLUMNS = ("call_id", "event", "environment", "page_name")
VERDICT_COLUMNS = ("accepted", "reject_reason", "missing_params")

# Values of the route column.
ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def _reject(calls: DataFrame, reason: str, condition: Column) -> DataFrame:
    existing_reason = (
        F.col("reject_reason") if "reject_reason" in calls.columns else F.lit(None)
    )
    first_reason = F.coalesce(existing_reason, F.when(condition, reason))
    return calls.withColumns(
        {"reject_reason": first_reason, "accepted": first_reason.isNull()}
    )


def require_params(
    calls: DataFrame, required: Mapping[str, Sequence[str]] = REQUIRED_ARGUMENTS
) -> DataFrame:
    """Reject calls with null or empty required arguments, listing them in ``missing_params``."""

    def list_missing(names: Sequence[str]) -> Column:
        missing_names = (
            F.when(is_blank(F.col(name).cast("string")), name) for name in names
        )
        return F.concat_ws(", ", *missing_names)

    missing_params = translate(
        "event_name", {event: list_missing(names) for event, names in required.items()}
    )
    checked_calls = calls.withColumn("missing_params", blank_to_null(missing_params))
    return _reject(checked_calls, "missing_params", F.col("missing_params").isNotNull())


def require_positive_amount(calls: DataFrame) -> DataFrame:
    """Reject payments whose amount is NaN, zero or negative."""
    is_invalid = F.isnan("amount") | (F.col("amount") <= 0)
    return _reject(calls, "invalid_amount", has_event_name(PAYMENT) & is_invalid)


def require_consent(
    calls: DataFrame, consent_column: str = "analytics_consent"
) -> DataFrame:
    """Reject calls unless the consent column is true. Null consent is treated as denied."""
    return _reject(calls, "no_consent", ~holds(consent_column))


def build_payload(calls: DataFrame) -> DataFrame:
    """Apply payload defaults and normalise values to the downstream format."""
    return calls.withColumns(
        {
            "event": F.col("event_name"),
            "business_key": translate(
                "event_name",
                {event: F.col(key) for event, key in BUSINESS_KEYS.items()},
            ),
            "environment": F.coalesce(
                blank_to_null("environment"), F.lit("production")
            ),
            "page_name": F.coalesce("page_name", F.lit("")),
            "claim_id": F.coalesce("claim_id", F.when(has_event_name(PAYMENT), "")),
            "has_documents": F.when(
                has_event_name(CLAIM), holds("has_documents").cast("string")
            ),
            "amount": F.when(~F.isnan("amount"), F.col("amount")),
        }
    )


def validate_calls(calls: DataFrame) -> DataFrame:
    """Run all checks on claim and payment calls and build their payloads."""
    supported_calls = filter_events(calls, list(REQUIRED_ARGUMENTS))
    return build_payload(
        require_consent(require_positive_amount(require_params(supported_calls)))
    )


def validate_claims(calls: DataFrame) -> DataFrame:
    """Return the payload and validation result for each claim call."""
    validated = validate_calls(calls.filter(has_event_name(CLAIM)))
    return validated.select(
        *ENVELOPE_COLUMNS, *REQUIRED_ARGUMENTS[CLAIM], "has_documents", *VERDICT_COLUMNS
    )


def validate_payments(calls: DataFrame) -> DataFrame:
    """Return the payload and validation result for each payment call."""
    validated = validate_calls(calls.filter(has_event_name(PAYMENT)))
    return validated.select(
        *ENVELOPE_COLUMNS, *REQUIRED_ARGUMENTS[PAYMENT], "claim_id", *VERDICT_COLUMNS
    )


def with_route(df: DataFrame, is_valid: Column) -> DataFrame:
    """Add ``route`` (``accepted`` or ``quarantine``) so a single write can produce both outputs."""
    return df.withColumn("route", first_match({ACCEPTED: is_valid}, QUARANTINE))
