"""Tracking quality checks for app releases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventwarden.operators import releases
from eventwarden.plans.common import read_outcomes
from eventwarden.sources.shards import scan_events
from eventwarden.sources.tables import APP_RELEASES, EVENT_CATALOG, PARAM_DICTIONARY


def _read_releases(
    spark: SparkSession, source: str, versions: Sequence[str]
) -> DataFrame:
    releases_df = APP_RELEASES.read(spark, source)
    return (
        releases_df.filter(F.col("app_version").isin(*versions))
        if versions
        else releases_df
    )


def post_release_checks(
    spark: SparkSession, source: str, *, versions: Sequence[str] = ()
) -> DataFrame:
    """Run six checks on the first 48 hours of each release, optionally filtered to ``versions``."""
    releases_df = _read_releases(spark, source, versions)
    return releases.post_release_checks(scan_events(spark, source), releases_df)


def event_signoff(
    spark: SparkSession, source: str, *, versions: Sequence[str] = ()
) -> DataFrame:
    """Report QA status per conversion event and release, optionally filtered to ``versions``."""
    return releases.event_signoff(
        scan_events(spark, source),
        _read_releases(spark, source, versions),
        PARAM_DICTIONARY.read(spark, source),
        read_outcomes(spark, source),
    )


def release_event_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compare event rates across releases to find builds that drop or duplicate an event."""
    releases_df = APP_RELEASES.read(spark, source)
    catalog = EVENT_CATALOG.read(spark, source)
    return releases.release_event_rates(
        scan_events(spark, source), releases_df, catalog
    )
