"""Claim, onboarding and payment funnel jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventwarden.functions.params import param
from eventwarden.operators import claim_funnel, funnels, sessions
from eventwarden.plans.common import DEFAULT_RUN_DATE
from eventwarden.sources.scratch import resolve_output_path
from eventwarden.sources.shards import Shards, scan_events
from eventwarden.sources.sinks import publish_report

LOOKBACK_DAYS = 30


def funnel_attempts(
    spark: SparkSession, source: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return one row per signed-in claim attempt in the last 30 days, with its recorded stages."""
    events = scan_events(spark, source, Shards.before(run_date, LOOKBACK_DAYS))
    return claim_funnel.funnel_attempts(events)


def funnel_report(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    platform_column: str | None = None,
) -> DataFrame:
    """Publish the claim funnel per platform and claim type; return the most severe alerts first."""
    events = scan_events(
        spark, source, Shards.before(run_date, LOOKBACK_DAYS), platform_column
    )
    report = claim_funnel.funnel_report(claim_funnel.funnel_attempts(events))
    stored = publish_report(
        report, resolve_output_path(spark, output, "funnel_report"), run_date
    )
    return claim_funnel.rank_funnel(stored)


def funnel_counts(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    by: Sequence[str] = claim_funnel.SEGMENT,
) -> DataFrame:
    """Compute claim funnel stage counts, grouped by attempt columns such as ``app_version``."""
    return claim_funnel.funnel_counts(
        funnel_attempts(spark, source, run_date=run_date), by
    )


def funnel_rates(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    by: Sequence[str] = claim_funnel.SEGMENT,
) -> DataFrame:
    """Compute claim funnel conversion rates, grouped by the given attempt columns."""
    return claim_funnel.funnel_rates(
        funnel_attempts(spark, source, run_date=run_date), by
    )


def funnel_durations(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    by: Sequence[str] = claim_funnel.SEGMENT,
) -> DataFrame:
    """Compute time-to-submit percentiles for claims, grouped by the given attempt columns."""
    return claim_funnel.funnel_durations(
        funnel_attempts(spark, source, run_date=run_date), by
    )


def funnel_sanity(
    spark: SparkSession, source: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run post-release sanity checks on the claim funnel, overall and per platform."""
    return claim_funnel.funnel_sanity(funnel_attempts(spark, source, run_date=run_date))


def ordered_claim_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Compute the claim funnel in strict time order, so no stage count exceeds the previous one."""
    events = scan_events(spark, source)
    funnel = funnels.ordered_funnel(events, funnels.CLAIM_STAGES, param("claim_id"))
    return funnel.withColumnRenamed("reached", "claims")


def onboarding_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count devices per onboarding step, among those that started sign-up."""
    events = scan_events(spark, source)
    funnel = funnels.unordered_funnel(
        events, funnels.ONBOARDING_STAGES, F.col("user_pseudo_id")
    )
    return funnel.withColumnRenamed("reached", "devices")


def payment_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Summarise initiated, successful, failed and recovered payment sessions per build."""
    return funnels.payment_funnel(scan_events(spark, source))


def session_measures(spark: SparkSession, source: str) -> DataFrame:
    """Derive each conversion's duration, step count and retry flag from its session."""
    return sessions.session_measures(scan_events(spark, source))
