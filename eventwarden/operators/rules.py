"""Data quality rules for event completeness, uniqueness, conformity, timeliness and consistency.

Rules are declarative: each defines a scope, a violation condition and alert thresholds. Results are
alerts per UTC date, platform and event name. Unlike the daily checks, they include OK rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventwarden.functions.events import (
    EVENT_ORDER,
    app_version,
    event_date,
    has_event_name,
)
from eventwarden.functions.logic import (
    explode_structs,
    first_match,
    holds,
    make_struct,
    translate,
)
from eventwarden.functions.numbers import percent
from eventwarden.functions.params import number_param, param, unpacked_params
from eventwarden.functions.text import is_blank
from eventwarden.operators.alerts import as_alerts
from eventwarden.operators.events import filter_events
from eventwarden.operators.fences import select_with_barrier
from eventwarden.operators.keyed import union_by_name
from eventwarden.vocabulary import CLAIM, DEPRECATED_EVENTS, MOBILE_PLATFORMS, PAYMENT

# Allowed values for the enum parameters.
AUTH_METHODS = ("email", "google", "apple", "sms")
CLAIM_TYPES = ("property", "vehicle", "health", "travel")
ERROR_TYPES = (
    "auth_error",
    "network_timeout",
    "validation_failed",
    "server_error",
    "permission_denied",
    "session_expired",
    "file_too_large",
    "unsupported_format",
    "payment_declined",
    "unknown",
)

GROUP_KEYS = ("event_date", "platform", "event_name")

# Above this many rules, whole-stage codegen fuses the scan and the rules into a method too large
# for the JVM to compile. Unpacking the parameters in a separate step splits that method.
MAX_INLINE_RULES = 7


@dataclass(frozen=True)
class Severity:
    """A rule's priority and its warning and critical thresholds, as violation percentages."""

    priority: str
    warning_above: float = float("inf")
    critical_above: float = float("inf")

    def status(self, violation_pct: Column) -> Column:
        """Return the alert status for a violation percentage."""
        thresholds = {"CRITICAL": self.critical_above, "WARNING": self.warning_above}
        return first_match(
            {name: violation_pct > limit for name, limit in thresholds.items()}, "OK"
        )


NEVER_TOLERATED = Severity("P0", critical_above=0)
WARN_ON_ANY = Severity("P1", warning_above=0)


@dataclass(frozen=True, eq=False)
class RowRule:
    """A row-level rule, evaluated on each event independently.

    ``violation`` is true for an invalid event and null where the rule does not apply.
    ``events`` restricts the rule to the given event names; by default it applies to all events.
    """

    rule_id: str
    severity: Severity
    violation: Column
    events: Sequence[str] | None = None

    def verdict(self) -> Column:
        """Return the violation flag, or null for events outside the rule's scope."""
        return (
            F.when(has_event_name(*self.events), self.violation)
            if self.events
            else self.violation
        )


@dataclass(frozen=True, eq=False)
class UniqueRule:
    """A uniqueness constraint on a key for one event name. Keys with a blank part are skipped."""

    rule_id: str
    severity: Severity
    key: Sequence[Column]
    event: str

    def key_parts(self) -> Column:
        """Return the key as an array of strings, or null for other event names."""
        return F.when(
            has_event_name(self.event),
            F.array(*(part.cast("string") for part in self.key)),
        )


Rule = RowRule | UniqueRule


def completeness_rules() -> list[RowRule]:
    """Return rules checking that required IDs, amounts, step numbers and metadata are populated."""
    amount = F.nanvl(number_param("amount"), F.lit(0))
    return [
        RowRule(
            "C-01",
            Severity("P0", warning_above=0, critical_above=1),
            is_blank(param("user_id")),
            [PAYMENT, CLAIM, "login_success", "logout"],
        ),
        RowRule(
            "C-02",
            NEVER_TOLERATED,
            is_blank(param("transaction_id")),
            [PAYMENT, "payment_refunded"],
        ),
        RowRule(
            "C-03",
            NEVER_TOLERATED,
            is_blank(param("claim_id")),
            [CLAIM, "claim_approved", "claim_rejected"],
        ),
        RowRule("C-04", NEVER_TOLERATED, ~holds(amount > 0), [PAYMENT]),
        RowRule(
            "C-05",
            Severity("P1", warning_above=2, critical_above=5),
            ~holds(param("step_index", "integer").between(1, 6)),
            ["onboarding_step_completed"],
        ),
        RowRule(
            "C-06",
            Severity("P1", warning_above=1),
            param("auth_method").isNull(),
            ["login_success", "signup_completed"],
        ),
        RowRule(
            "C-07",
            Severity("P2", warning_above=3),
            param("document_type").isNull(),
            ["document_uploaded"],
        ),
    ]


def uniqueness_rules() -> list[UniqueRule]:
    """Return rules that detect duplicate transactions, claims and per-device onboarding steps."""
    return [
        UniqueRule("U-01", NEVER_TOLERATED, [param("transaction_id")], PAYMENT),
        UniqueRule("U-02", NEVER_TOLERATED, [param("claim_id")], CLAIM),
        UniqueRule(
            "U-03",
            Severity("P1", warning_above=1),
            [F.col("user_pseudo_id"), param("step_index", "integer")],
            "onboarding_step_completed",
        ),
    ]


def conformity_rules() -> list[RowRule]:
    """Return rules that validate event names, enum values and platforms against the taxonomy.

    Null values are skipped.
    """
    return [
        RowRule("CF-01", WARN_ON_ANY, ~F.col("event_name").rlike(r"\A[^A-Z -]*+\z")),
        RowRule("CF-02", WARN_ON_ANY, has_event_name(*DEPRECATED_EVENTS)),
        RowRule("CF-03", WARN_ON_ANY, ~param("auth_method").isin(*AUTH_METHODS)),
        RowRule(
            "CF-04",
            Severity("P2", warning_above=5),
            ~param("error_type").isin(*ERROR_TYPES),
        ),
        RowRule("CF-05", WARN_ON_ANY, ~param("claim_type").isin(*CLAIM_TYPES)),
        RowRule(
            "CF-06",
            Severity("P2", warning_above=0),
            ~F.col("platform").isin(*MOBILE_PLATFORMS),
        ),
    ]


def rule_catalog(rule_ids: Sequence[str] = ()) -> list[Rule]:
    """Return the rules with the given IDs, or all sixteen if no IDs are given."""
    rules = [*completeness_rules(), *uniqueness_rules(), *conformity_rules()]
    unknown_ids = set(rule_ids) - {rule.rule_id for rule in rules}
    if unknown_ids:
        raise ValueError(f"Unknown rules: {', '.join(sorted(unknown_ids))}")
    return [rule for rule in rules if not rule_ids or rule.rule_id in rule_ids]


def timeliness_consistency_rules(
    allowed_lag_days: int = 1, warning_above: float = 1, critical_above: float = 5
) -> list[RowRule]:
    """Return rules that detect late-arriving or future-dated events and inconsistent fields."""
    lag = F.datediff("shard_date", event_date())
    platform = F.upper("platform")
    p1_severity, p2_severity = (
        Severity(level, warning_above, critical_above) for level in ("P1", "P2")
    )
    return [
        RowRule("T-01", p1_severity, lag > allowed_lag_days),
        RowRule("T-02", p2_severity, lag < 0),
        RowRule("CS-01", p1_severity, F.upper(param("platform")) != platform),
        RowRule("CS-02", p2_severity, F.upper("device.operating_system") != platform),
        RowRule("CS-03", p1_severity, param("app_version") != app_version()),
    ]


def _count_row_violations(
    events: DataFrame, rules: Sequence[RowRule], group: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """Count violations for any number of row rules in a single scan and aggregation."""
    if all(rule.events for rule in rules):
        events = filter_events(
            events, sorted({name for rule in rules for name in rule.events})
        )
    rules_by_column = {f"verdict_{index}": rule for index, rule in enumerate(rules)}
    rule_counts = (
        make_struct(
            check_id=rule.rule_id, total=F.count(name), anomaly_count=F.count_if(name)
        )
        for name, rule in rules_by_column.items()
    )
    if len(rules) > MAX_INLINE_RULES:
        events = select_with_barrier(
            events, *events.drop("event_params").columns, unpacked_params()
        )
    return (
        events.withColumn("event_date", event_date())
        .select(
            *group,
            *(rule.verdict().alias(name) for name, rule in rules_by_column.items()),
        )
        .groupBy(*group)
        .agg(F.array(*rule_counts).alias("tallies"))
        .select(*group, F.inline("tallies"))
        .filter(F.col("total") > 0)
    )


def _count_unique_violations(
    events: DataFrame, rules: Sequence[UniqueRule]
) -> DataFrame:
    """Count duplicates after each key's first occurrence, across all dates and platforms.

    Rows are pre-aggregated by key and reporting group. Each window partition then has one row per
    date and platform, regardless of the number of duplicates, and the window only has to find the
    group containing the first occurrence.
    """
    key_window = Window.partitionBy("check_id", "key").orderBy("first_row")
    first_occurrence_count = (F.row_number().over(key_window) == 1).cast("long")
    keys = explode_structs(
        make_struct(check_id=rule.rule_id, key=rule.key_parts()) for rule in rules
    )
    return (
        filter_events(events, [rule.event for rule in rules])
        .withColumn("event_date", event_date())
        .select(*GROUP_KEYS, *EVENT_ORDER, keys)
        # The predicate is null if the key or any of its parts is null, so those rows are dropped.
        .filter(~F.array_contains("key", ""))
        .groupBy("check_id", "key", *GROUP_KEYS)
        .agg(
            F.count("*").alias("rows"), F.min(F.struct(*EVENT_ORDER)).alias("first_row")
        )
        .withColumn("repeats", F.col("rows") - first_occurrence_count)
        .groupBy("check_id", *GROUP_KEYS)
        .agg(F.sum("rows").alias("total"), F.sum("repeats").alias("anomaly_count"))
    )


def _with_alert_status(rule_counts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rate = F.col("anomaly_rate_pct")
    priorities = {rule.rule_id: rule.severity.priority for rule in rules}
    statuses = {rule.rule_id: rule.severity.status(rate) for rule in rules}
    return (
        rule_counts.withColumn("anomaly_rate_pct", percent("anomaly_count", "total"))
        .withColumn("priority", translate("check_id", priorities))
        .withColumn("alert_status", translate("check_id", statuses))
    )


def evaluate_by_shard(events: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Evaluate row rules by arrival date, which does not depend on the device clock."""
    group_cols = ("shard_date", "platform", "event_name")
    metric_cols = ("total", "anomaly_count", "anomaly_rate_pct")
    results = _with_alert_status(
        _count_row_violations(events, rules, group_cols), rules
    )
    return results.select(
        "check_id", *group_cols, "priority", *metric_cols, "alert_status"
    )


def evaluate_rules(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one alert row per rule, UTC date, platform and event name with events in scope."""
    rule_counts = []
    for rule_type, count_violations in (
        (RowRule, _count_row_violations),
        (UniqueRule, _count_unique_violations),
    ):
        matching_rules = [rule for rule in rules if isinstance(rule, rule_type)]
        if matching_rules:
            rule_counts.append(count_violations(events, matching_rules))
    return as_alerts(_with_alert_status(union_by_name(rule_counts), rules))


def rule_pass_rate(results: DataFrame) -> DataFrame:
    """Compute the daily percentage of rule results that are OK, unweighted by event count."""
    status = F.col("alert_status")
    passed_count = F.count_if(status == "OK")
    return results.groupBy("event_date").agg(
        F.count("*").alias("evaluations"),
        passed_count.alias("passed"),
        F.count_if(status == "WARNING").alias("warnings"),
        F.count_if(status == "CRITICAL").alias("criticals"),
        percent(passed_count, F.count("*")).alias("pass_rate_pct"),
        F.count_distinct(F.when(status != "OK", F.col("check_id"))).alias(
            "failing_rules"
        ),
    )
