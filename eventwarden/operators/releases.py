"""Tracking quality per app release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventwarden.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date
from eventwarden.functions.events import (
    SESSION_KEYS,
    app_version,
    business_key,
    event_date,
    has_session_keys,
    has_event_name,
    platform_counts,
    upper_platform,
)
from eventwarden.functions.logic import (
    all_true,
    explode_structs,
    apply_to_columns,
    holds,
    make_struct,
    translate,
)
from eventwarden.functions.numbers import percent, abs_ratio_change_pct
from eventwarden.functions.params import param
from eventwarden.functions.text import blank_to_null
from eventwarden.operators.consent import consent_choices
from eventwarden.operators.conversions import CONVERSION_KEY
from eventwarden.operators.events import extract_params
from eventwarden.operators.keyed import MAX_BROADCAST_BYTES, broadcast_if_small
from eventwarden.operators.reconciliation import SIGNAL_EVENTS, reconcile_conversions
from eventwarden.operators.validity import validate_context, validate_payloads
from eventwarden.sources.scratch import materialize
from eventwarden.vocabulary import CLAIM, CONVERSIONS, MOBILE_PLATFORMS, PAYMENT

# A release is evaluated over its first two days, against a 30-day pre-rollout baseline.
OBSERVATION_WINDOW = 48 * MICROS_PER_HOUR
BASELINE_WINDOW = 720 * MICROS_PER_HOUR
PARITY_BELOW_PCT = 30

# Names of the conversion-level and release-level post-release checks.
NULL_KEY_CHECKS = {PAYMENT: "null_transaction_id", CLAIM: "null_claim_id"}
DUPLICATE_CHECKS = {PAYMENT: "duplicate_payments", CLAIM: "duplicate_claims"}
DEBUG_CHECK = "debug_events"
PARITY_CHECK = "platform_parity"


def _in_rollout_window(start_offset: int, end_offset: int) -> Column:
    timestamp = F.col("event_timestamp")
    rollout = F.col("rollout_micros")
    return (timestamp >= rollout + start_offset) & (timestamp < rollout + end_offset)


class Rollouts:
    """Releases to evaluate. Their time range is collected once and used to filter every scan."""

    def __init__(self, releases: DataFrame) -> None:
        rollout = F.col("rollout_micros")
        self.first, self.last = releases.agg(F.min(rollout), F.max(rollout)).first()
        # Lower the broadcast limit because baselines() explodes each release to one row per day.
        self.releases = broadcast_if_small(
            releases,
            MAX_BROADCAST_BYTES * MICROS_PER_DAY // (BASELINE_WINDOW + MICROS_PER_DAY),
        )

    def around(
        self, events: DataFrame, start_offset: int, end_offset: int
    ) -> DataFrame:
        """Return events from first rollout + ``start_offset`` to last rollout + ``end_offset``."""
        earliest = F.lit(self.first).cast("long")
        latest = F.lit(self.last).cast("long")
        return events.filter(
            F.col("event_timestamp").between(
                earliest + start_offset, latest + end_offset
            )
        )

    def observed(self, events: DataFrame) -> DataFrame:
        """Return events from each release's first two days, joined on ``app_version``."""
        release_events = self.around(events, 0, OBSERVATION_WINDOW).join(
            self.releases, "app_version"
        )
        return release_events.filter(_in_rollout_window(0, OBSERVATION_WINDOW))

    def baselines(self, events: DataFrame) -> DataFrame:
        """Count events by platform in each release's baseline window, across all app versions.

        Exploding the baseline window into dates turns the range join into an equi-join.
        """
        rollout = F.col("rollout_micros")
        dates = F.sequence(utc_date(rollout - BASELINE_WINDOW), utc_date(rollout))
        return (
            self.around(events, -BASELINE_WINDOW, 0)
            .select("platform", "event_timestamp", event_date())
            .join(
                self.releases.withColumn("event_date", F.explode(dates)), "event_date"
            )
            .filter(_in_rollout_window(-BASELINE_WINDOW, 0))
            .groupBy("app_version")
            .agg(*platform_counts("base_{}"))
        )


def post_release_checks(
    events: DataFrame,
    releases: DataFrame,
    parity_threshold_pct: float = PARITY_BELOW_PCT,
) -> DataFrame:
    """Run six checks on every release that sent events in its first two days.

    The missing key, duplicate and debug event checks pass when their count is 0. Platform parity
    measures the change in the iOS to Android ratio from baseline, and fails if it is undefined.
    """
    return _post_release_checks(events, Rollouts(releases), parity_threshold_pct)


def _post_release_checks(
    events: DataFrame, rollouts: Rollouts, parity_threshold_pct: float
) -> DataFrame:
    key_counts = (
        rollouts.observed(events.withColumn("app_version", app_version()))
        .groupBy(
            "app_version",
            "event_name",
            blank_to_null(business_key()).alias("business_key"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(param("environment") == "debug").alias("debug"),
            *platform_counts(),
        )
    )
    row_count = F.col("rows")
    has_key = F.col("business_key").isNotNull()
    violations = {DEBUG_CHECK: F.col("debug")}
    for name in CONVERSIONS:
        violations[NULL_KEY_CHECKS[name]] = F.when(
            has_event_name(name) & ~has_key, row_count
        ).otherwise(0)
        violations[DUPLICATE_CHECKS[name]] = F.when(
            has_event_name(name) & has_key, row_count - 1
        ).otherwise(0)
    totals = key_counts.groupBy("app_version").agg(
        *(
            F.sum(count).cast("double").alias(check)
            for check, count in violations.items()
        ),
        *apply_to_columns(F.sum, ("ios", "android")),
    )

    change_pct = abs_ratio_change_pct(("ios", "android"), ("base_ios", "base_android"))
    count_checks = [
        make_struct(check_name=check, observed=F.col(check), passed=F.col(check) == 0)
        for check in violations
    ]
    parity_check = make_struct(
        check_name=PARITY_CHECK,
        observed=change_pct,
        passed=holds(change_pct < parity_threshold_pct),
    )
    with_baselines = totals.join(rollouts.baselines(events), "app_version", "left")
    return with_baselines.select(
        "app_version", explode_structs([*count_checks, parity_check])
    )


def release_event_rates(
    events: DataFrame, releases: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compare each non-deprecated event's rate per session with the platform's previous release.

    Events that a build never sent get a zero count, so that dropped events can be detected.
    """
    build_keys = ["app_version", "platform"]
    release_events = (
        events.withColumn("app_version", app_version())
        .join(broadcast_if_small(releases), "app_version")
        .withColumn("platform", upper_platform())
        .filter(F.col("platform").isin(*MOBILE_PLATFORMS))
    )
    session_counts = (
        extract_params(release_events, {"session_id": "string"})
        .filter(has_session_keys())
        .groupBy(*build_keys, "rollout_micros")
        .agg(F.count_distinct(*SESSION_KEYS).alias("sessions"))
    )
    event_counts = release_events.groupBy(*build_keys, "event_name").agg(
        F.count("*").alias("events")
    )
    expected_events = catalog.filter(~F.col("deprecated")).select(
        "event_name", F.explode(F.lit(list(MOBILE_PLATFORMS))).alias("platform")
    )

    rate = percent("events", "sessions")
    release_window = Window.partitionBy("platform", "event_name").orderBy(
        "rollout_micros", *build_keys
    )
    return (
        session_counts.join(expected_events, "platform")
        .join(event_counts, [*build_keys, "event_name"], "left")
        .fillna({"events": 0})
        .select(
            *build_keys,
            "event_name",
            "sessions",
            "events",
            rate.alias("per_100_sessions"),
            F.lag("app_version").over(release_window).alias("previous_version"),
            F.try_divide(rate, F.lag(rate).over(release_window)).alias("rate_ratio"),
        )
    )


def _release_verdicts(checks: DataFrame) -> DataFrame:
    """Return whether all relevant checks passed for each release and conversion."""

    def build_result(event_name: str) -> Column:
        check_names = (
            NULL_KEY_CHECKS[event_name],
            DUPLICATE_CHECKS[event_name],
            DEBUG_CHECK,
            PARITY_CHECK,
        )
        passed = F.bool_and(
            F.when(F.col("check_name").isin(*check_names), F.col("passed"))
        )
        return make_struct(event_name=event_name, release_ok=passed)

    results = F.array(*map(build_result, CONVERSIONS)).alias("verdicts")
    return (
        checks.groupBy("app_version")
        .agg(results)
        .select("app_version", F.inline("verdicts"))
    )


def event_signoff(
    events: DataFrame, releases: DataFrame, dictionary: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return whether each conversion passes all five QA checks in each release's first two days.

    A single invalid event fails the payload, timing or consent check. Reconciliation fails if it
    failed on any date on which the release sent the conversion.
    """
    rollouts = Rollouts(releases)
    full_day_events = rollouts.around(
        events, -MICROS_PER_DAY, OBSERVATION_WINDOW + MICROS_PER_DAY
    )
    payloads = materialize(
        validate_payloads(full_day_events, dictionary, app_version())
    )
    outcomes = materialize(outcomes.select(*CONVERSION_KEY, "confirmed_micros"))
    reconciled = (
        reconcile_conversions(payloads, outcomes)
        .groupBy(translate("signal", SIGNAL_EVENTS).alias("event_name"), "event_date")
        .agg(F.bool_and("passed").alias("reconciliation_ok"))
    )
    signoff_keys = ["app_version", "event_name"]
    event_flags = ("payload_ok", "timing_ok", "consent_ok")
    flags = (*event_flags, "release_ok", "reconciliation_ok")
    return (
        validate_context(rollouts.observed(payloads), consent_choices(events), outcomes)
        .withColumn("payload_ok", F.col("params_ok") & F.col("user_ok"))
        .groupBy(*signoff_keys, event_date())
        .agg(F.count("*").alias("events"), *apply_to_columns(F.bool_and, event_flags))
        .join(reconciled, ["event_name", "event_date"])
        .join(
            _release_verdicts(_post_release_checks(events, rollouts, PARITY_BELOW_PCT)),
            signoff_keys,
        )
        .groupBy(*signoff_keys)
        .agg(F.sum("events").alias("events"), *apply_to_columns(F.bool_and, flags))
        .withColumn("signed_off", all_true(flags))
    )
