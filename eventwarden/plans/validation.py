"""The daily validation suite and its alert history."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventwarden.functions.dates import date_range
from eventwarden.operators import alerts, checks, sequences
from eventwarden.plans.common import DEFAULT_RUN_DATE
from eventwarden.sources.scratch import materialize, resolve_output_path
from eventwarden.sources.shards import Shards, scan_events
from eventwarden.sources.sinks import RunHistory
from eventwarden.sources.tables import AUDIT_FINDINGS, EVENT_CATALOG

# Number of run dates a backfill computes from one scan of the event log before writing them.
BACKFILL_BATCH_DAYS = 7

# Exports may restate a shard for this many days, so runs of this age should be recomputed.
RESTATEMENT_DAYS = 3


class AlertHistory(RunHistory):
    """Alerts from all validation runs, stored under one output directory."""

    def __init__(self, spark: SparkSession, output: str | None) -> None:
        super().__init__(
            spark,
            resolve_output_path(spark, output, "alert_history"),
            alerts.ALERT_SCHEMA,
        )

    def append_alerts(self, found: DataFrame, run_dates: Sequence[date]) -> None:
        """Overwrite each run date's partition with its alerts, even if there are none."""
        if len(run_dates) > 1:
            found = materialize(found.hint("rebalance"))
        for run_date in run_dates:
            self.write(found.filter(F.col("run_date") == run_date), run_date)

    def feed(self, run_date: date, priority: str) -> DataFrame:
        """Return a run's alerts with the given priority, most urgent first."""
        return alerts.rank_alerts(
            self.read_run(run_date).filter(F.col("priority") == priority)
        )


def _run_check_for_date(
    check: Callable[[DataFrame, Sequence[date]], DataFrame],
    df: DataFrame,
    run_date: date,
) -> DataFrame:
    return check(df, [run_date]).drop("run_date")


def validation_suite(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    platform_column: str | None = None,
) -> DataFrame:
    """Run the five daily checks, store their alerts in the history and return them by urgency."""
    events = scan_events(spark, source, platform_column=platform_column)
    history = AlertHistory(spark, output)
    history.append_alerts(checks.run_checks(events, [run_date]), [run_date])
    return alerts.rank_alerts(history.read_run(run_date))


def alert_feed(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    priority: str = "P0",
    platform_column: str | None = None,
) -> DataFrame:
    """Return a run's P0 or P1 alerts, running the checks only if the run is not in the history."""
    history = AlertHistory(spark, output)
    if run_date not in history.run_dates():
        events = scan_events(spark, source, platform_column=platform_column)
        history.append_alerts(checks.run_checks(events, [run_date]), [run_date])
    return history.feed(run_date, priority)


def alert_history_backfill(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    first_run: date = DEFAULT_RUN_DATE - timedelta(days=6),
    last_run: date = DEFAULT_RUN_DATE,
    rerun: Sequence[date] | None = None,
    platform_column: str | None = None,
) -> DataFrame:
    """Backfill missing run dates in the alert history and return the full history.

    Committed runs are skipped, so repeating the call resumes an interrupted backfill. Dates in
    ``rerun`` that fall within the range are always recomputed afterwards. ``rerun`` defaults to
    the date three days before ``last_run``.
    """
    if rerun is None:
        rerun = [last_run - timedelta(days=RESTATEMENT_DAYS)]
    events = scan_events(spark, source, platform_column=platform_column)
    history = AlertHistory(spark, output)
    requested_dates = date_range(first_run, last_run)
    committed_dates = set(history.run_dates())
    missing_dates = [
        run_date for run_date in requested_dates if run_date not in committed_dates
    ]
    rerun_dates = [run_date for run_date in requested_dates if run_date in rerun]
    for run_dates in [
        *batched(missing_dates, BACKFILL_BATCH_DAYS),
        *batched(rerun_dates, BACKFILL_BATCH_DAYS),
    ]:
        history.append_alerts(checks.run_checks(events, run_dates), run_dates)
    return history.read()


def alert_triage(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    platform_column: str | None = None,
) -> DataFrame:
    """Return the day's alerts as incidents, with their owning team and known audit findings."""
    events = scan_events(spark, source, platform_column=platform_column)
    return alerts.triage_alerts(
        _run_check_for_date(checks.run_checks, events, run_date),
        EVENT_CATALOG.read(spark, source),
        AUDIT_FINDINGS.read(spark, source),
    )


def incident_durations(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    runs: int = 7,
    platform_column: str | None = None,
) -> DataFrame:
    """Compare the duration of each incident in the alert history with its resolution SLA.

    Any of the last ``runs`` daily runs missing from the history are backfilled first.
    """
    first_run = run_date - timedelta(days=runs - 1)
    history = alert_history_backfill(
        spark,
        source,
        output=output,
        first_run=first_run,
        last_run=run_date,
        rerun=[],
        platform_column=platform_column,
    )
    return alerts.incident_durations(history, run_date)


def check_null_identifiers(
    spark: SparkSession, source: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Flag app builds that sent key events with missing identifiers in the last 14 days."""
    return _run_check_for_date(
        checks.check_null_identifiers, scan_events(spark, source), run_date
    )


def check_duplicate_conversions(
    spark: SparkSession, source: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Flag days in the last week with more conversions than distinct business keys."""
    return _run_check_for_date(
        checks.check_duplicate_conversions, scan_events(spark, source), run_date
    )


def check_naming(
    spark: SparkSession, source: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Flag events sent with deprecated or malformed names in the last 30 days."""
    volumes = checks.shard_volumes(scan_events(spark, source))
    return _run_check_for_date(checks.check_naming, volumes, run_date)


def check_platform_parity(
    spark: SparkSession, source: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Flag events whose iOS-to-Android ratio in the last week deviates from its 30-day baseline."""
    volumes = checks.shard_volumes(scan_events(spark, source))
    return _run_check_for_date(checks.check_platform_parity, volumes, run_date)


def check_sequence(
    spark: SparkSession, source: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count conversions in the last week that have no preceding start event."""
    return _run_check_for_date(
        checks.check_sequence, scan_events(spark, source), run_date
    )


def parity_ratios(
    spark: SparkSession, source: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the parity check's counts and ratios, including events that raise no alert."""
    volumes = checks.shard_volumes(scan_events(spark, source))
    return _run_check_for_date(checks.parity_ratios, volumes, run_date)


def orphan_events(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = 7,
) -> DataFrame:
    """Return the individual conversions counted by the sequence check, for investigation."""
    return sequences.orphan_events(
        scan_events(spark, source, Shards.before(run_date, days))
    )
