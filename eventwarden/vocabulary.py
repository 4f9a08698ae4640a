"""Tracking plan names and keys shared across jobs."""

MOBILE_PLATFORMS = ("IOS", "ANDROID")

# Events collected automatically by the analytics SDK.
AUTOMATIC_EVENTS = ("first_open", "app_open", "session_start", "screen_view")

# System events, which do not require a catalog entry.
SYSTEM_EVENTS = ("user_engagement", "os_update", "app_update")

# The two responses to the consent prompt, and all events that record a consent choice.
PROMPT_ANSWERS = ("consent_granted", "consent_declined")
CONSENT_EVENTS = (*PROMPT_ANSWERS, "consent_updated")

# Deprecated event names that must not appear in production.
DEPRECATED_EVENTS = (
    "submit_claim",
    "notif_clicked",
    "documentUploaded",
    "payment_screen_view",
    "user_registered",
    "step_done",
)

# Deprecated parameter keys mapped to their replacements.
RENAMED_PARAMS = {
    "uid": "user_id",
    "txn": "transaction_id",
    "step": "step_index",
    "notif_id": "campaign_id",
}

# The two conversion events, their business key parameters and the events that open their flows.
PAYMENT = "payment_completed"
CLAIM = "claim_submitted"
CONVERSIONS = (PAYMENT, CLAIM)
BUSINESS_KEYS = {PAYMENT: "transaction_id", CLAIM: "claim_id"}
OPENING_EVENTS = {PAYMENT: "purchase_initiated", CLAIM: "claim_started"}

# The current and deprecated names of the claim submission event.
CLAIM_SUBMISSIONS = (CLAIM, "submit_claim")

# Signed-in events where a missing account ID breaks a core metric.
CORE_SIGNED_IN_EVENTS = (
    PAYMENT,
    CLAIM,
    "claim_approved",
    "login_success",
    "signup_completed",
)

# Values of the environment parameter that must not reach the production export.
NON_PRODUCTION = ("debug", "staging")

# Alert labels, most urgent first.
PRIORITIES = ("P0", "P1", "P2")
STATUSES = ("CRITICAL", "WARNING", "OK")
