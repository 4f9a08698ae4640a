"""Aggregate claim attempts into counts, rates, durations and alert flags for the funnel dashboard."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from eventwarden.functions.dates import MICROS_PER_MINUTE
from eventwarden.functions.events import app_version, first_event_time, upper_platform
from eventwarden.functions.logic import (
    alias_columns,
    all_true,
    apply_to_columns,
    first_match,
    holds,
    label_sort_key,
)
from eventwarden.functions.numbers import percent, truncating_div
from eventwarden.functions.params import string_params
from eventwarden.operators.events import authenticated_only, exclude_versions
from eventwarden.operators.funnels import (
    CLAIM_STAGES,
    Stage,
    filter_stage_events,
    with_stage,
)
from eventwarden.vocabulary import PRIORITIES

SEGMENT = ("platform", "claim_type")

# Report columns for the stage counts and the conversion rates between consecutive stages.
COUNT_COLUMNS = (
    "started",
    "step_1",
    "step_2",
    "step_3",
    "step_4",
    "uploaded",
    "submitted",
)
RATE_COLUMNS = (
    "cvr_start_to_s1",
    "cvr_s1_to_s2",
    "cvr_s2_to_s3",
    "cvr_s3_to_s4",
    "cvr_s4_to_upload",
    "cvr_upload_to_submit",
)
DURATION_COLUMNS = {"p25_minutes": 0.25, "p50_minutes": 0.5, "p90_minutes": 0.9}


@dataclass(frozen=True)
class AlertThreshold:
    """The acceptable range for a report metric and the alert label for values outside it."""

    column: str
    label: str
    lowest: float = float("-inf")
    highest: float = float("inf")

    def crossed(self) -> Column:
        """True if the metric is strictly outside the range."""
        return ~F.col(self.column).between(self.lowest, self.highest)


# The validated overall conversion rate, in percent.
BASELINE_CONVERSION = 64

# Funnel alert thresholds and their labels, highest severity first.
CONVERSION_THRESHOLD = AlertThreshold(
    "overall_cvr", "P0 — overall conversion below 55% (baseline 64%)", 55
)
ALERT_THRESHOLDS = (
    CONVERSION_THRESHOLD,
    AlertThreshold(
        "cvr_s2_to_s3", "P1 — step 2→3 drop-off below 72% (baseline 82%)", 72
    ),
    AlertThreshold(
        "cvr_s3_to_s4", "P1 — step 3→4 drop-off below 74% (baseline 84%)", 74
    ),
    AlertThreshold(
        "cvr_upload_to_submit", "P1 — upload→submit drop below 85% (baseline 93%)", 85
    ),
    AlertThreshold(
        "p90_minutes",
        "P2 — p90 time-to-submit above 45 min (baseline 28 min)",
        highest=45,
    ),
)


def attempt_key(bucket_minutes: int = 30) -> Column:
    """Return ``claim_id``, falling back to device id and time bucket until the server issues one."""
    bucket = truncating_div(
        F.col("event_timestamp"), bucket_minutes * MICROS_PER_MINUTE
    )
    fallback_key = F.concat("user_pseudo_id", F.lit("-"), bucket.cast("string"))
    return F.coalesce("claim_id", fallback_key).alias("attempt_key")


def funnel_attempts(
    events: DataFrame, stages: Sequence[Stage] = CLAIM_STAGES
) -> DataFrame:
    """Return one row per signed-in claim attempt, with a 0/1 flag per stage regardless of order.

    Android builds with known claim tracking bugs are excluded.
    """
    stage_events = with_stage(
        authenticated_only(exclude_versions(filter_stage_events(events, stages))),
        stages,
        "user_pseudo_id",
        "user_id",
        "event_timestamp",
        "platform",
        app_version(),
        *string_params("claim_id", "claim_type"),
    )
    stage_conditions = [
        F.col("stage") == number for number in range(1, len(stages) + 1)
    ]
    return stage_events.groupBy(attempt_key()).agg(
        *apply_to_columns(F.max, ("user_id", "platform", "claim_id")),
        F.coalesce(F.max("claim_type"), F.lit("unknown")).alias("claim_type"),
        F.max("app_version").alias("app_version"),
        *(
            holds(F.bool_or(condition)).cast("int").alias(f"did_{stage.name}")
            for stage, condition in zip(stages, stage_conditions, strict=True)
        ),
        first_event_time(stage_conditions[0]).alias("ts_started"),
        first_event_time(stage_conditions[-1]).alias("ts_submitted"),
    )


def _group_started_attempts(attempts: DataFrame, by: Sequence[str]) -> GroupedData:
    started_attempts = attempts.filter(F.col("did_start") == 1)
    return started_attempts.withColumn("platform", upper_platform()).groupBy(*by)


def _rate(numerator: Column | str, denominator: Column | str) -> Column:
    return F.round(percent(numerator, denominator), 1)


def _count_aggs() -> dict[str, Column]:
    flag_columns = (f"did_{stage.name}" for stage in CLAIM_STAGES)
    return dict(zip(COUNT_COLUMNS, map(F.sum, flag_columns), strict=True))


def _rate_aggs() -> dict[str, Column]:
    counts = _count_aggs()
    stage_rates = (
        _rate(current, previous) for previous, current in pairwise(counts.values())
    )
    overall_rate = _rate(counts["submitted"], counts["started"])
    return {
        **dict(zip(RATE_COLUMNS, stage_rates, strict=True)),
        "overall_cvr": overall_rate,
    }


def _document_rate_aggs() -> dict[str, Column]:
    submitted_with_docs = F.sum(F.col("did_submit") * F.col("did_upload"))
    return {"pct_submitted_with_docs": _rate(submitted_with_docs, F.sum("did_submit"))}


def _duration_aggs() -> dict[str, Column]:
    duration_minutes = F.try_subtract("ts_submitted", "ts_started") / MICROS_PER_MINUTE
    quantiles = F.percentile_approx(duration_minutes, list(DURATION_COLUMNS.values()))
    return {
        name: F.round(quantiles[index], 1)
        for index, name in enumerate(DURATION_COLUMNS)
    }


def funnel_counts(attempts: DataFrame, by: Sequence[str] = SEGMENT) -> DataFrame:
    """Count the started attempts that recorded each stage, per segment."""
    return _group_started_attempts(attempts, by).agg(*alias_columns(_count_aggs()))


def funnel_rates(attempts: DataFrame, by: Sequence[str] = SEGMENT) -> DataFrame:
    """Compute stage-to-stage conversion rates per segment. Rates can exceed 100%."""
    return _group_started_attempts(attempts, by).agg(
        *alias_columns(_rate_aggs() | _document_rate_aggs())
    )


def funnel_durations(attempts: DataFrame, by: Sequence[str] = SEGMENT) -> DataFrame:
    """Estimate time-to-submit percentiles in minutes per segment, using a mergeable sketch."""
    return _group_started_attempts(attempts, by).agg(*alias_columns(_duration_aggs()))


def funnel_alerts(
    funnel: DataFrame, thresholds: Sequence[AlertThreshold] = ALERT_THRESHOLDS
) -> DataFrame:
    """Add ``alert_flag`` with the label of the first breached threshold, or null if there is none."""
    alert_flag = first_match(
        {threshold.label: threshold.crossed() for threshold in thresholds}
    )
    return funnel.withColumn("alert_flag", alert_flag)


def funnel_report(attempts: DataFrame, by: Sequence[str] = SEGMENT) -> DataFrame:
    """Compute counts, rates, durations and the alert flag per segment in a single aggregation."""
    metrics = _count_aggs() | _rate_aggs() | _duration_aggs() | _document_rate_aggs()
    return funnel_alerts(
        _group_started_attempts(attempts, by).agg(*alias_columns(metrics))
    )


def rank_funnel(report: DataFrame, by: Sequence[str] = SEGMENT) -> DataFrame:
    """Sort segments by alert severity, highest first, with unflagged segments last."""
    return report.orderBy(
        label_sort_key(F.substring_index("alert_flag", " ", 1), PRIORITIES), *by
    )


def funnel_sanity(
    attempts: DataFrame, baseline: float = BASELINE_CONVERSION, tolerance: float = 5
) -> DataFrame:
    """Run sanity checks on the funnel, overall and per platform.

    The conversion rate must be within ``tolerance`` percentage points of its baseline, no segment
    may breach the conversion threshold, and no earlier stage count may be below the submitted count.
    """
    overall_rate = _rate("submitted", "started")
    platform_rollup = (
        funnel_counts(attempts)
        .withColumn("overall_cvr", overall_rate)
        .rollup("platform")
        .agg(
            first_match({"all": F.grouping("platform") == 1}, "platform").alias(
                "scope"
            ),
            *apply_to_columns(F.sum, COUNT_COLUMNS),
            F.bool_or(CONVERSION_THRESHOLD.crossed()).alias("any_crossed"),
        )
    )
    checks = {
        "near_baseline": F.abs(overall_rate - baseline) <= tolerance,
        "no_p0_alert": ~F.col("any_crossed"),
        "upstream_ok": F.col("submitted") <= F.least(*COUNT_COLUMNS[:-1]),
    }
    return platform_rollup.select(
        "scope",
        "platform",
        "started",
        "submitted",
        *alias_columns(
            {"overall_cvr": overall_rate, **checks, "passed": all_true(checks.values())}
        ),
    )
