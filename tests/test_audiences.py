from eventwarden.operators.audiences import reengagement_audience
from tests.building import RUN_DATE, days_ago, event, create_df
from tests.comparing import column, collect_by_key


def account_events(user, *actions, marketing="granted"):
    """Build a consent grant for the user's device plus one event per (name, days ago, params)."""
    rows = [
        event(
            "consent_granted",
            day=days_ago(40),
            device=user,
            consent_marketing=marketing,
        )
    ]
    return rows + [
        event(name, day=days_ago(age), device=user, **{"user_id": user, **params})
        for name, age, params in actions
    ]


def build_audience(spark, accounts, *extra_events):
    rows = [row for events in accounts.values() for row in events] + list(extra_events)
    crm_rows = [{"user_id": user} for user in accounts if user != "not in crm"]
    return reengagement_audience(
        create_df(spark, rows), create_df(spark, crm_rows * 2, "crm_users"), RUN_DATE
    )


def test_assigns_most_specific_trigger_per_account(spark):
    actions_by_user = {
        "open claim": [("claim_submitted", 30, {}), ("claim_started", 20, {})],
        "closed claim": [("claim_started", 5, {}), ("submit_claim", 4, {})],
        "stalled": [("step_done", 3, {"step": 4}), ("step_done", 3, {"step_index": 9})],
        "still onboarding": [("onboarding_started", 1, {})],
        "dormant": [
            ("onboarding_completed", 14, {}),
            ("logout", 1, {"environment": "debug"}),
        ],
        "clock ahead": [("logout", -300, {"shard": days_ago(20)})],
    }
    audience = build_audience(
        spark,
        {
            user: account_events(user, *actions)
            for user, actions in actions_by_user.items()
        },
    )
    assert collect_by_key(
        audience, "user_id", "trigger", "last_onboarding_step", "days_inactive"
    ) == {
        "open claim": ("claim_unfinished", None, 20),
        "stalled": ("onboarding_stalled", 4, 3),
        "dormant": ("dormant", None, 14),
        "clock ahead": ("dormant", None, 20),
    }


def test_audience_requires_current_consent_on_every_device(spark):
    users = ("reachable", "withdrew", "second device", "not in crm")
    accounts = {user: account_events(user, ("logout", 20, {})) for user in users}
    accounts["no marketing"] = account_events(
        "no marketing", ("logout", 20, {}), marketing="denied"
    )
    withdrawal = event(
        "consent_updated", day=RUN_DATE, device="withdrew", consent_analytics="granted"
    )
    no_consent_event = event(
        "logout", day=days_ago(25), device="tablet", user_id="second device"
    )
    assert column(
        build_audience(spark, accounts, withdrawal, no_consent_event), "user_id"
    ) == ["reachable"]


def test_claim_stays_open_until_matching_claim_id_is_submitted(spark):
    def start_claim(age, claim_id):
        return "claim_started", age, {"claim_id": claim_id}

    def submit_claim(age, claim_id):
        return "claim_submitted", age, {"claim_id": claim_id}

    actions_by_user = {
        "interleaved": [start_claim(9, "a"), start_claim(8, "b"), submit_claim(7, "a")],
        "submitted before its start": [start_claim(8, "c"), submit_claim(9, "c")],
        "submitted while signed out": [start_claim(8, "d")],
    }
    accounts = {
        user: account_events(user, *actions)
        for user, actions in actions_by_user.items()
    }
    audience = build_audience(
        spark, accounts, event("claim_submitted", device="kiosk", claim_id="d")
    )
    assert collect_by_key(audience, "user_id", "trigger") == {
        "interleaved": "claim_unfinished"
    }


def test_falls_back_to_shard_date_when_device_clock_is_years_behind(spark):
    rows = account_events("u", ("logout", 5000, {"shard": days_ago(16)}))
    grant = event("consent_granted", day=days_ago(5001), shard=days_ago(17), device="u")
    assert column(build_audience(spark, {"u": rows}, grant), "days_inactive") == [16]


def test_backfill_ignores_later_events_except_consent_withdrawals(spark):
    accounts = {
        "came back later": account_events(
            "came back later", ("logout", 20, {}), ("logout", -3, {})
        ),
        "withdrew": account_events(
            "withdrew", ("logout", 20, {}), ("consent_declined", -3, {})
        ),
        "granted later": account_events(
            "granted later", ("logout", 20, {}), marketing="denied"
        ),
    }
    grant_kwargs = {
        "day": days_ago(-3),
        "device": "granted later",
        "consent_marketing": "granted",
    }
    audience = build_audience(spark, accounts, event("consent_granted", **grant_kwargs))
    assert collect_by_key(audience, "user_id", "days_inactive") == {
        "came back later": 20
    }
