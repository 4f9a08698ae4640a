"""Generate small random input tables with frequent data quality issues.

Keys and timestamps are sampled from small pools, so ties, duplicates, blanks and boundary values are
common. All data, including the PII, is synthetic.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from eventwarden.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    midnight_micros,
)
from tests.building import days_ago, param_entry, write_tables

BLANKS = [None, "", " "]
COMMON_NAMES = """
    claim_started claim_step_completed claim_step_completed claim_step_completed document_uploaded
    claim_submitted claim_submitted purchase_initiated payment_completed payment_completed
    consent_granted consent_updated notification_opened
""".split()
RARE_NAMES = """
    first_open app_open session_start screen_view user_engagement os_update consent_declined
    login_started login_success logout signup_started signup_completed onboarding_started
    onboarding_step_completed onboarding_completed claim_approved claim_rejected payment_failed
    payment_refunded payment_method_selected error_occurred submit_claim notif_clicked step_done
    documentUploaded help_tapped old_help Pay-Now 9_lives déclaré
""".split() + ["logout\n", *BLANKS]
PLATFORMS = ["IOS", "ANDROID"] * 8 + ["ios", "Android", "IOS ", "WEB", *BLANKS]
RELEASES = ["4.11.2", "4.12.0", "4.13.0", "4.13.7", "5.0"]
VERSIONS = RELEASES * 4 + [
    "3.9",
    "4",
    "4.",
    ".13",
    "4.x",
    "x.12",
    "4.012.1",
    "10.2.0",
    "4.12\n",
]
VERSIONS += ["-4.1", "4.1234567890", "9" * 19 + ".1", "٤.١٢", *BLANKS]
DEVICES = ["hot"] * 12 + [f"d{number}" for number in range(24)] + BLANKS
USERS = [f"u{number}" for number in range(40)] + ["d1", "anonymous", *BLANKS]
VISITORS = [f"v{number}" for number in range(60)]
CLAIMS = ["undefined"] * 25 + [f"c{number}" for number in range(90)] + BLANKS * 4
TRANSACTIONS = (
    ["undefined"] * 60 + [f"t{number}" for number in range(400)] + BLANKS * 10
)
STATUSES = ["succeeded"] * 5 + ["failed", "pending", "SUCCEEDED", "", None]
CURRENCIES = ["EUR"] * 6 + ["GBP", "eur", "", None]
AMOUNTS = [
    10.0,
    10,
    990.0,
    1000,
    1010.0,
    1010.01,
    1.005,
    2.675,
    0.0,
    -5.5,
    1e16,
    10**17,
    "12",
]
AMOUNTS += [float("nan"), float("inf"), None]
SETTLED_AMOUNTS = [Decimal(10)] * 4 + [Decimal("9.99"), Decimal(0), Decimal(-3), None]
CONSENT_CHOICES = ["granted"] * 4 + ["denied", "GRANTED", "", None]
PARAMS = {
    "session_id": ["s1", "s1", "s2", "s3", *BLANKS, 7],
    "claim_id": CLAIMS,
    "transaction_id": TRANSACTIONS,
    "step_index": [1, 2, 3, 4] * 3 + [0, 5, 6, 7, "2", 2.0, None],
    "amount": AMOUNTS,
    "currency": CURRENCIES,
    "claim_type": ["health", "travel", "pet", "Été", "", None],
    "environment": ["production"] * 12 + ["debug", "staging", "Debug", "", None],
    "consent_analytics": CONSENT_CHOICES,
    "consent_marketing": CONSENT_CHOICES,
}
RARE_PARAMS = {
    "consent_personalization": CONSENT_CHOICES,
    "consent_source": ["settings", "first_launch", "", None],
    "platform": ["ios", "android", "iOS", ""],
    "app_version": VERSIONS,
    "auth_method": ["email", "sms", "sms ", "", None],
    "error_type": ["unknown", "server_error", "Oops", None],
    "document_type": ["photo", "", None],
    "payment_method": ["card", "cash", None],
    "has_documents": ["true", "false", 1],
    "is_retry": ["true", "false", "True", "", None],
    "step_count": [0, 1, 4, "4"],
    "time_to_submit_seconds": [0, 1, 30, -1],
    "campaign_id": ["spring", "winter", *BLANKS],
    "notif_id": ["spring", "legacy", *BLANKS],
    "uid": USERS,
    "txn": TRANSACTIONS,
    "step": [1, 2, "3"],
    "Email": ["a@b.example", "", 5],
    "note": [
        "a@b.c",
        "x@y.example +999 12-34567",
        "+1234567",
        "+12  345678",
        "Ann Example",
    ],
    "abTest": ["a"],
    "": ["blank key"],
    None: ["no key", 1],
}


def _random_timestamp(random: Random) -> int:
    age_days = random.choice(
        [1, 1, 1, 2, 3, 8, random.randint(-1, 45), random.randint(-1, 45)]
    )
    time_of_day = random.choice(
        [
            0,
            0,
            MICROS_PER_HOUR,
            12 * MICROS_PER_HOUR,
            12 * MICROS_PER_HOUR,
            MICROS_PER_DAY - 5 * MICROS_PER_MINUTE,
        ]
    )
    offset = random.choice(
        [
            0,
            0,
            -1,
            1,
            MICROS_PER_SECOND - 1,
            MICROS_PER_SECOND,
            30 * MICROS_PER_SECOND,
            5 * MICROS_PER_MINUTE,
            MICROS_PER_HOUR,
        ]
    )
    return (
        midnight_micros(days_ago(age_days))
        + time_of_day
        + offset
        + random.choice([0, 0, 1, 30 * MICROS_PER_SECOND])
    )


def _random_params(random: Random, device: str | None) -> list | None:
    if random.random() < 0.02:
        return random.choice([None, []])
    device_user_id = Random(str(device)).choice(USERS)
    entries = [
        param_entry(
            "user_id", random.choice([device_user_id] * 6 + [*BLANKS, "anonymous"])
        )
    ]
    if random.random() < 0.004:
        entries = [param_entry("user_id", random.choice(USERS))]
    for pools, probability in ((PARAMS, 0.9), (RARE_PARAMS, 0.2), (PARAMS, 0.03)):
        keys = [key for key in pools if random.random() < probability]
        entries += [param_entry(key, random.choice(pools[key])) for key in keys]
    random.shuffle(entries)
    corruption_draw = random.random()
    if corruption_draw < 0.03:
        entries[0] = None
    elif corruption_draw < 0.06:
        entries[0]["value"] = None
    elif corruption_draw < 0.15:
        entries[0]["value"] = {"int_value": 3, **entries[0]["value"]}
    return entries


def _random_event(random: Random, event_id: int) -> dict:
    micros = _random_timestamp(random)
    age_days = (midnight_micros(days_ago(0)) - micros) // MICROS_PER_DAY + 1
    shard_date = days_ago(age_days) + timedelta(
        days=random.choice([0] * 8 + [-1, 1, 2, 9])
    )
    if random.random() < 0.01:
        micros = random.choice(
            [-1, -31 * MICROS_PER_MINUTE, 0, micros + 400 * MICROS_PER_DAY]
        )
    device = random.choice(DEVICES)
    return {
        "event_id": event_id,
        "event_name": random.choice(
            COMMON_NAMES if random.random() < 0.7 else RARE_NAMES
        ),
        "event_timestamp": micros,
        "user_pseudo_id": device,
        "platform": random.choice(PLATFORMS + ["IOS"] * 8 * (age_days < 8)),
        "app_info": random.choice([{"version": random.choice(VERSIONS)}] * 30 + [None]),
        "device": random.choice([{"operating_system": random.choice(PLATFORMS)}, None]),
        "event_params": _random_params(random, device),
        "shard_date": shard_date,
    }


def _duplicate_event_bursts(random: Random, first_id: int) -> list[dict]:
    """Generate many duplicates of one event per day, with one day as a volume outlier."""
    rows = []
    for age_days, copies in enumerate(
        [130, 20, 150, 110, 120, 140, 100, 125, 135], start=1
    ):
        overrides = {
            "event_name": "payment_completed",
            "event_timestamp": midnight_micros(days_ago(age_days)) + MICROS_PER_HOUR,
            "platform": None,
            "shard_date": days_ago(age_days),
        }
        rows += [_random_event(random, first_id + age_days) | overrides] * copies
    return rows


def _consent_change_events(random: Random, first_id: int) -> list[dict]:
    """Generate hundreds of consent updates, five minutes apart, for the hot-key device."""
    start = midnight_micros(days_ago(3))
    overrides = {"event_name": "consent_updated", "user_pseudo_id": "hot"}
    return [
        _random_event(random, first_id + step)
        | overrides
        | {"event_timestamp": start + 5 * step * MICROS_PER_MINUTE}
        for step in range(513)
    ]


def _inactive_user_events(random: Random, first_id: int) -> list[dict]:
    """Generate events for single-device users who consent, send a few events and become inactive."""
    actions = ["claim_started", "submit_claim", "step_done", "onboarding_completed"]
    rows = []
    for visitor in VISITORS:
        day = days_ago(random.choice([1, 2, 13, 14]))
        for name in [
            "consent_granted",
            *random.choices([*actions, "consent_updated"], k=3),
        ]:
            row = _random_event(random, first_id + len(rows))
            row.update(
                event_name=name,
                event_timestamp=midnight_micros(day)
                + random.randint(1, 2) * (name in actions),
                user_pseudo_id=visitor,
                event_params=[
                    param_entry("user_id", visitor),
                    *(row["event_params"] or []),
                ],
                shard_date=day,
            )
            rows.append(row)
    return rows


def _random_tracker_call(random: Random, call_id: int) -> dict:
    pools = {
        "event_name": ["claim_submitted", "payment_completed"] * 5 + ["logout"],
        "user_pseudo_id": DEVICES,
        "analytics_consent": [True, True, False, None],
        "environment": ["debug", *BLANKS],
        "page_name": ["home", *BLANKS],
        "user_id": USERS,
        "claim_id": CLAIMS,
        "claim_type": PARAMS["claim_type"],
        "has_documents": [True, False, None],
        "transaction_id": TRANSACTIONS,
        "amount": [5.0, 5.0, 0.0, -0.0, -1.0, float("nan"), float("inf"), None],
        "currency": CURRENCIES,
        "payment_method": ["card"] * 6 + BLANKS,
    }
    sampled_fields = {name: random.choice(pool) for name, pool in pools.items()}
    return {
        "call_id": call_id,
        "called_micros": _random_timestamp(random),
        **sampled_fields,
    }


def _random_backend_row(random: Random, key_column: str, ids: list) -> dict:
    return {
        key_column: random.choice(ids) or "",
        "status": random.choice(STATUSES),
        "amount": random.choice(SETTLED_AMOUNTS),
        "currency": random.choice(CURRENCIES),
        "confirmed_micros": random.choice([_random_timestamp(random)] * 9 + [None]),
    }


def _random_catalog(random: Random) -> list[dict]:
    deprecated_events = {
        "submit_claim": "claim_submitted",
        "notif_clicked": "notification_opened",
        "old_help": "help_tapped",
        "help_tapped": "chat_opened",
        "step_done": None,
    }
    return [
        {
            "event_name": name,
            "category": "any",
            "priority": random.choice(["P0", "P1", "P2"]),
            "platforms": random.choice(
                ["iOS|Android"] * 4 + ["android|IOS|", "iOS", "iOS |Web"]
            ),
            "owner_team": random.choice(["Team A", None]),
            "deprecated": name in deprecated_events,
            "replaced_by": deprecated_events.get(name),
        }
        for name in dict.fromkeys(
            [*COMMON_NAMES, *RARE_NAMES[:20], "never_sent", *deprecated_events]
        )
    ]


def _param_dictionary() -> list[dict]:
    fields = (
        "event_name",
        "param",
        "value_type",
        "required",
        "allowed",
        "min_value",
        "max_value",
    )
    rows = [
        (None, "session_id", "string", True, None, None, None),
        (None, "user_id", "string", False, None, None, None),
        (
            None,
            "environment",
            "string",
            True,
            ["production", "debug", None],
            None,
            None,
        ),
        ("os_update", "session_id", "string", False, None, None, None),
        ("claim_submitted", "environment", "string", False, None, None, None),
        ("claim_submitted", "user_id", "string", True, None, None, None),
        (
            "claim_submitted",
            "claim_type",
            "string",
            True,
            ["health", "travel"],
            None,
            None,
        ),
        ("claim_step_completed", "step_index", "integer", True, None, 1, 4),
        ("payment_completed", "amount", "float", True, None, 0, 1000),
        ("payment_completed", "is_retry", "string", False, [], None, None),
        (
            "consent_granted",
            "consent_analytics",
            "string",
            True,
            ["granted"],
            None,
            None,
        ),
        ("login_success", "auth_method", "string", False, ["email", "sms"], None, None),
    ]
    return [dict(zip(fields, row, strict=True)) for row in rows]


def _random_finding(random: Random, finding_id: int) -> dict:
    return {
        "finding_id": finding_id,
        "event_name": random.choice([*COMMON_NAMES, "submit_claim", "never_sent"]),
        "platform": random.choice(["iOS", "Android", "both", "BOTH", "web"]),
        "issue_type": "any",
        "severity": "P1",
        "fix_version": random.choice(
            ["v4.9", "v4.12", "4.13.1", "vv4.12", "v5", "TBD", None]
        ),
    }


def _with_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + random.choices(rows, k=len(rows) // 10)
    random.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def write_dirty_tables(output_dir: Path, seed: int, num_events: int = 6000) -> str:
    """Write all input tables and return the output directory path."""
    random = Random(seed)
    events = [
        _random_event(random, event_id)
        for event_id in random.sample(range(-num_events, num_events), num_events)
    ]
    for generate_events in (
        _duplicate_event_bursts,
        _consent_change_events,
        _inactive_user_events,
    ):
        events += generate_events(random, first_id=num_events + len(events))
    user_ids = [
        user or "" for user in USERS + VISITORS if user not in ("anonymous", " ")
    ]
    noon = midnight_micros(days_ago(3)) + 12 * MICROS_PER_HOUR
    rollouts = [
        noon - 5 * MICROS_PER_DAY,
        noon,
        noon,
        noon + MICROS_PER_DAY + 1,
        noon + 90 * MICROS_PER_DAY,
    ]
    return write_tables(
        output_dir,
        app_events=_with_duplicates(random, events),
        tracker_calls=_with_duplicates(
            random, [_random_tracker_call(random, call_id) for call_id in range(400)]
        ),
        backend_payments=_with_duplicates(
            random,
            [
                _random_backend_row(random, "transaction_id", TRANSACTIONS)
                for _ in range(700)
            ],
        ),
        backend_claims=_with_duplicates(
            random,
            [
                _random_backend_row(random, "claim_id", CLAIMS + ["unseen"] * 5)
                for _ in range(150)
            ],
        ),
        crm_users=[
            {"user_id": user, "segment": random.choice(["family", "student", None])}
            for user in random.choices(user_ids, k=200)
        ],
        event_catalog=_random_catalog(random),
        param_dictionary=_param_dictionary(),
        audit_findings=[
            _random_finding(random, finding_id) for finding_id in range(25)
        ],
        app_releases=[
            {"app_version": version, "rollout_micros": micros}
            for version, micros in zip(RELEASES, rollouts, strict=True)
        ],
    )
