"""Build the tracking audit log from event data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventwarden.functions.events import (
    EVENT_ORDER,
    app_version,
    business_key,
    has_event_name,
    upper_platform,
)
from eventwarden.functions.logic import first_match, make_struct
from eventwarden.functions.numbers import percent
from eventwarden.functions.text import blank_to_null
from eventwarden.operators.catalog import approved_platforms, attach_catalog
from eventwarden.operators.consent import attach_consent, consent_choices
from eventwarden.operators.conversions import CONVERSION_KEY
from eventwarden.operators.dictionary import attach_expectations, is_missing
from eventwarden.operators.keyed import (
    broadcast_if_small,
    flag_first,
    lookup,
    union_by_name,
)
from eventwarden.sources.scratch import materialize
from eventwarden.vocabulary import CONSENT_EVENTS, MOBILE_PLATFORMS

AUDIT_KEYS = ("event_name", "platform")
PRE_CONSENT = "pre_consent_tracking"
APPROVED = "approved"


def _issues_by_build(
    events: DataFrame, catalog: DataFrame, dictionary: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Count total and affected events per current event name, platform, version and issue type."""
    projected = attach_expectations(events, dictionary).select(
        *EVENT_ORDER,
        "user_pseudo_id",
        "event_name",
        upper_platform(),
        app_version(),
        blank_to_null(business_key()).alias("business_key"),
        F.exists("required_params", is_missing).alias("lacks_param"),
    )
    with_consent = attach_consent(projected, consent_choices(events), distinct=True)
    enriched = materialize(with_consent.drop("user_pseudo_id", "analytics"))
    has_key = F.col("business_key").isNotNull()
    conversions = flag_first(enriched.filter(has_key), CONVERSION_KEY)
    enriched = union_by_name(
        [lookup(conversions, outcomes, CONVERSION_KEY), enriched.filter(~has_key)]
    )

    is_early = F.col("event_timestamp") < F.col("confirmed_micros")
    issue_conditions = {
        "naming_inconsistency": F.col("audited_name") != F.col("event_name"),
        "missing_parameter": F.col("lacks_param"),
        "event_duplication": ~F.col("is_first"),
        "trigger_timing": is_early | ~F.col("succeeded"),
        PRE_CONSENT: F.col("choice_micros").isNull() & ~has_event_name(*CONSENT_EVENTS),
    }
    issue_counts = (
        make_struct(issue_type=name, affected=F.count_if(cond))
        for name, cond in issue_conditions.items()
    )
    audited_names = F.array_distinct(
        F.array_compact(F.array("event_name", "replaced_by"))
    )
    return (
        attach_catalog(enriched, catalog, "replaced_by")
        .withColumn("audited_name", F.explode(audited_names))
        .groupBy("audited_name", "platform", "app_version")
        .agg(F.count("*").alias("events"), F.array(*issue_counts).alias("tallies"))
        .withColumnRenamed("audited_name", "event_name")
        .select(*AUDIT_KEYS, "app_version", "events", F.inline("tallies"))
    )


def _with_fix_versions(
    build_issues: DataFrame, releases: DataFrame, threshold_pct: float
) -> DataFrame:
    """Sum counts across builds and find each issue's last affected release and the one after it."""
    release = F.when(
        F.col("rollout_micros").isNotNull(), F.struct("rollout_micros", "app_version")
    )
    release_window = Window.partitionBy(*AUDIT_KEYS, "issue_type").orderBy(release)
    affected_release = F.when(percent("affected", "events") > threshold_pct, release)
    return (
        build_issues.join(broadcast_if_small(releases), "app_version", "left")
        .withColumn("next_version", F.lead("app_version").over(release_window))
        .groupBy(*AUDIT_KEYS, "issue_type")
        .agg(
            F.sum("events").alias("events"),
            F.sum("affected").alias("affected"),
            F.max_by("app_version", affected_release).alias("last_affected_version"),
            F.max_by("next_version", affected_release).alias("fix_version"),
        )
    )


def tracking_audit(
    events: DataFrame,
    catalog: DataFrame,
    dictionary: DataFrame,
    outcomes: DataFrame,
    releases: DataFrame,
    affected_threshold_pct: float = 1,
) -> DataFrame:
    """Return one row per non-deprecated event, approved platform and issue type.

    An event with no issues gets a single ``approved`` row. An event never received under its
    current or a deprecated name gets ``missing_implementation``. A release is affected by an issue
    if more than ``affected_threshold_pct`` of that release's events have it.
    """
    build_issues = _issues_by_build(events, catalog, dictionary, outcomes)
    issues = _with_fix_versions(build_issues, releases, affected_threshold_pct)
    issue_struct = F.struct(
        "issue_type", "affected", "last_affected_version", "fix_version"
    )
    observed = issues.groupBy(*AUDIT_KEYS, "events").agg(
        F.collect_list(F.when(F.col("affected") > 0, issue_struct)).alias("issues")
    )
    expected = (
        catalog.filter(~F.col("deprecated"))
        .withColumn("platform", F.explode(F.array_distinct(approved_platforms())))
        .filter(F.col("platform").isin(*MOBILE_PLATFORMS))
    )
    default_issue_type = first_match(
        {"missing_implementation": F.col("events").isNull()}, APPROVED
    )
    issue_type = F.coalesce("issue.issue_type", default_issue_type)
    severity_overrides = {"P0": issue_type == PRE_CONSENT, "P2": issue_type == APPROVED}
    return (
        expected.join(observed, list(AUDIT_KEYS), "left")
        .withColumn("issue", F.explode_outer("issues"))
        .select(
            *AUDIT_KEYS,
            issue_type.alias("issue_type"),
            first_match(severity_overrides, F.col("priority")).alias("severity"),
            "owner_team",
            F.coalesce("events", F.lit(0)).alias("events"),
            F.coalesce("issue.affected", F.lit(0)).alias("affected"),
            "issue.last_affected_version",
            "issue.fix_version",
        )
    )
