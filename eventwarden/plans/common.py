"""Defaults and input readers shared across jobs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from eventwarden.operators.backend import backend_outcomes
from eventwarden.sources.shards import Shards
from eventwarden.sources.tables import BACKEND_CLAIMS, BACKEND_PAYMENTS

# Jobs never read the system clock. This default is for ad-hoc calls; the CLI requires a run date.
DEFAULT_RUN_DATE = date(2026, 3, 16)


def bootstrap_loads(run_date: date) -> tuple[Shards, ...]:
    """Return the shard ranges that backfill an empty upsert table through ``run_date``.

    History is loaded in one batch. The last two closed shards follow in the order daily runs would
    merge them: each in turn, then the older one again in case it was still being written. The open
    shard is loaded last.
    """
    two_days_ago, yesterday = (run_date - timedelta(days=offset) for offset in (2, 1))
    daily_loads = (Shards(day, day) for day in (two_days_ago, yesterday, two_days_ago))
    return (Shards.before(two_days_ago), *daily_loads, Shards(first=run_date))


DEFAULT_LOADS = bootstrap_loads(DEFAULT_RUN_DATE)


def read_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Read the outcome of each transaction and claim from the two backend tables."""
    payments = BACKEND_PAYMENTS.read(spark, source)
    claims = BACKEND_CLAIMS.read(spark, source)
    return backend_outcomes(payments, claims)
