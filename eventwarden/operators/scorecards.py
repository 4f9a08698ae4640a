"""Summary metrics for tracking quality and the impact of fixes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.events import (
    EVENT_ORDER,
    app_version,
    event_date,
    event_date_between,
    has_invalid_name,
    has_event_name,
    platform_counts,
    upper_platform,
)
from eventwarden.functions.logic import (
    all_true,
    apply_to_columns,
    first_match,
    holds,
    make_struct,
)
from eventwarden.functions.numbers import percent
from eventwarden.functions.params import param, string_params
from eventwarden.functions.text import blank_to_null, is_blank, is_not_blank
from eventwarden.functions.versions import release_number
from eventwarden.operators.catalog import approved_platforms
from eventwarden.operators.events import filter_events
from eventwarden.operators.fences import select_with_barrier
from eventwarden.operators.keyed import broadcast_if_small, first_per_key
from eventwarden.vocabulary import (
    CLAIM,
    CLAIM_SUBMISSIONS,
    CORE_SIGNED_IN_EVENTS,
    MOBILE_PLATFORMS,
    PAYMENT,
)

# An inclusive (start, end) range of UTC dates.
Period = tuple[date, date]


def _scorecard_metrics(period: str) -> dict[str, Column]:
    """Build one period's four metrics as aggregates over counts per period and event name."""
    in_period = F.col("period") == period

    def rate_pct(numerator: str, denominator: str, *event_names: str) -> Column:
        in_scope = in_period & has_event_name(*event_names)
        return percent(
            F.sum(F.when(in_scope, F.col(numerator))),
            F.sum(F.when(in_scope, F.col(denominator))),
        )

    return {
        "transaction_id_null_pct": rate_pct("no_transaction", "rows", PAYMENT),
        "user_id_null_pct": rate_pct("no_user", "rows", *CORE_SIGNED_IN_EVENTS),
        "claim_duplicate_pct": rate_pct("repeats", "keyed", CLAIM),
        "noncompliant_names": F.count_if(in_period & has_invalid_name()).cast("double"),
    }


def before_after_scorecard(
    events: DataFrame, before: Period, after: Period
) -> DataFrame:
    """Compare null rates, duplicate claims and non-compliant names in two periods, per platform."""
    if before[1] >= after[0]:
        raise ValueError("The first period must end before the second begins.")
    periods = {
        "before": event_date_between(*before),
        "after": event_date_between(*after),
    }
    group_keys = ["platform", "period", "event_name"]
    signed_in = has_event_name(*CORE_SIGNED_IN_EVENTS)
    has_claim = F.col("claim_id").isNotNull()
    counts = (
        events.filter(periods["before"] | periods["after"])
        .withColumns({"platform": upper_platform(), "period": first_match(periods)})
        .groupBy(
            *group_keys,
            F.when(has_event_name(CLAIM), blank_to_null(param("claim_id"))).alias(
                "claim_id"
            ),
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(
                has_event_name(PAYMENT) & is_blank(param("transaction_id"))
            ).alias("no_transaction"),
            F.count_if(signed_in & is_blank(param("user_id"))).alias("no_user"),
        )
        .groupBy(*group_keys)
        .agg(
            *apply_to_columns(F.sum, ("rows", "no_transaction", "no_user")),
            F.sum(F.when(has_claim, F.col("rows"))).alias("keyed"),
            F.sum(F.when(has_claim, F.col("rows") - 1)).alias("repeats"),
        )
    )
    old, new = map(_scorecard_metrics, periods)
    metrics = (
        make_struct(metric=name, before_value=old[name], after_value=new[name])
        for name in new
    )
    scorecard = counts.groupBy("platform").agg(F.array(*metrics).alias("metrics"))
    return scorecard.select("platform", F.inline("metrics"))


def audit_exposure(events: DataFrame, findings: DataFrame) -> DataFrame:
    """Count events from pre-fix, fixed and unknown app versions for each audit finding.

    If ``fix_version`` is not a valid version, the finding is treated as unfixed, so all builds
    with a known version are exposed.
    """
    platforms = F.when(
        F.col("platform") == "both", F.lit(list(MOBILE_PLATFORMS))
    ).otherwise(F.array(F.upper("platform")))
    scopes = findings.select(
        "finding_id",
        "event_name",
        F.explode(platforms).alias("platform"),
        release_number(F.regexp_replace("fix_version", r"\Av", "")).alias("fixed_in"),
    )
    build = F.col("build")
    is_fixed = holds(build >= F.col("fixed_in"))
    is_exposed = build.isNotNull() & ~is_fixed
    exposed_device = F.when(is_exposed, blank_to_null("user_pseudo_id"))
    counts = (
        events.select("event_name", upper_platform(), app_version(), "user_pseudo_id")
        .join(broadcast_if_small(scopes), ["event_name", "platform"])
        .withColumn("build", release_number(F.col("app_version")))
        .groupBy("finding_id")
        .agg(
            F.count_if(is_exposed).alias("before_fix"),
            F.count_if(is_fixed).alias("after_fix"),
            F.count_if(build.isNull()).alias("unknown_version"),
            F.count_distinct(exposed_device).alias("exposed_devices"),
        )
    )
    return (
        findings.select("finding_id", "event_name")
        .join(counts, "finding_id", "left")
        .fillna(0)
    )


def event_parity_coverage(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report which platforms send each non-deprecated P0 or P1 event expected on both.

    Unlike the parity check, this detects events that one platform has never sent.
    """
    is_cross_platform = all_true(
        F.array_contains(approved_platforms(), name) for name in MOBILE_PLATFORMS
    )
    expected = catalog.filter(
        is_cross_platform & ~F.col("deprecated") & F.col("priority").isin("P0", "P1")
    )
    event_counts = events.groupBy("event_name").agg(*platform_counts("{}_events"))
    on_ios = F.col("ios_events") > 0
    on_android = F.col("android_events") > 0
    seen_on = {
        "both": on_ios & on_android,
        "ios_only": on_ios,
        "android_only": on_android,
    }
    coverage = (
        expected.select("event_name", "priority")
        .join(event_counts, "event_name", "left")
        .fillna(0)
        .withColumn("seen_on", first_match(seen_on, "neither"))
    )
    overall = coverage.agg(
        percent(F.count_if(F.col("seen_on") == "both"), F.count("*"))
    )
    return coverage.withColumn("coverage_pct", overall.scalar())


def upload_coverage(events: DataFrame) -> DataFrame:
    """Compute the percentage of claims with documents that have a tracked upload, per build.

    A claim is attributed to the build of its earliest submission. Uploads sent only under the
    deprecated event name are counted separately, since reports do not include them.
    """
    is_submission = has_event_name(*CLAIM_SUBMISSIONS)
    claim_events = select_with_barrier(
        filter_events(
            events, [*CLAIM_SUBMISSIONS, "document_uploaded", "documentUploaded"]
        ),
        *string_params("claim_id", "has_documents"),
        *EVENT_ORDER,
        "event_name",
        upper_platform(),
        app_version(),
    )
    claims = first_per_key(
        claim_events.filter(is_not_blank("claim_id")),
        ["claim_id"],
        order=[~is_submission, *EVENT_ORDER],
        has_upload=F.bool_or(has_event_name("document_uploaded")),
        has_retired_upload=F.bool_or(has_event_name("documentUploaded")),
    )
    return (
        claims.filter(is_submission & (F.col("has_documents") == "true"))
        .groupBy("platform", "app_version")
        .agg(
            F.count("*").alias("claims"),
            F.count_if("has_upload").alias("tracked"),
            F.count_if(F.col("has_retired_upload") & ~F.col("has_upload")).alias(
                "retired_only"
            ),
        )
        .withColumn("coverage_pct", percent("tracked", "claims"))
    )


def crm_match_rate(events: DataFrame, crm_users: DataFrame) -> DataFrame:
    """Compute the percentage of logins that match a CRM account, per date and platform."""
    # Pre-aggregate to avoid join skew: a placeholder id becomes one row per date and platform.
    logins = (
        events.filter(has_event_name("login_success"))
        .groupBy(
            event_date(), "platform", blank_to_null(param("user_id")).alias("user_id")
        )
        .count()
    )
    accounts = crm_users.select("user_id").distinct().withColumn("in_crm", F.lit(True))

    def count_logins_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        logins.join(accounts, "user_id", "left")
        .groupBy("event_date", "platform")
        .agg(
            F.sum("count").alias("logins"),
            count_logins_if(F.col("user_id").isNotNull()).alias("identified"),
            count_logins_if(holds("in_crm")).alias("matched"),
        )
        .withColumn("match_rate_pct", percent("matched", "logins"))
    )
