"""Daily data quality rules, run in full or by category. Every job reads all closed shards."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventwarden.operators import rules
from eventwarden.operators.alerts import rank_alerts
from eventwarden.plans.common import DEFAULT_RUN_DATE
from eventwarden.sources.scratch import resolve_output_path
from eventwarden.sources.shards import Shards, scan_events
from eventwarden.sources.sinks import publish_report


def _evaluate(
    chosen: Sequence[rules.Rule], spark: SparkSession, source: str, run_date: date
) -> DataFrame:
    return rules.evaluate_rules(
        scan_events(spark, source, Shards.before(run_date)), chosen
    )


def rule_catalog_run(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Evaluate all sixteen rules and write the results to the history table for the run date."""
    results = _evaluate(rules.rule_catalog(), spark, source, run_date)
    stored = publish_report(
        results, resolve_output_path(spark, output, "rule_history"), run_date
    )
    return stored.select(F.lit(run_date).alias("run_date"), "*")


def completeness_rules(
    spark: SparkSession, source: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Check that identifiers, amounts, step numbers and metadata are populated (C-01 to C-07)."""
    return _evaluate(rules.completeness_rules(), spark, source, run_date)


def uniqueness_rules(
    spark: SparkSession, source: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Check transaction, claim and onboarding step uniqueness across all days (U-01 to U-03)."""
    return _evaluate(rules.uniqueness_rules(), spark, source, run_date)


def conformity_rules(
    spark: SparkSession, source: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Check that names, enum values and platforms conform to the taxonomy (CF-01 to CF-06)."""
    return _evaluate(rules.conformity_rules(), spark, source, run_date)


def rule_failures(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rule_ids: Sequence[str] = (),
) -> DataFrame:
    """Return non-OK rule results, most urgent first, optionally filtered to ``rule_ids``."""
    results = _evaluate(rules.rule_catalog(rule_ids), spark, source, run_date)
    return rank_alerts(results.filter(F.col("alert_status") != "OK"))


def rule_pass_rate(
    spark: SparkSession, source: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute the daily pass rate of rule evaluations, the primary data quality metric."""
    return rules.rule_pass_rate(
        _evaluate(rules.rule_catalog(), spark, source, run_date)
    )


def timeliness_consistency_rules(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    allowed_lag_days: int = 1,
    warning_above: float = 1,
    critical_above: float = 5,
    platform_column: str | None = None,
) -> DataFrame:
    """Check event timeliness and cross-field consistency, and publish a status per shard."""
    events = scan_events(spark, source, Shards.before(run_date), platform_column)
    rule_set = rules.timeliness_consistency_rules(
        allowed_lag_days, warning_above, critical_above
    )
    path = resolve_output_path(spark, output, "timeliness_consistency_history")
    return publish_report(rules.evaluate_by_shard(events, rule_set), path, run_date)
