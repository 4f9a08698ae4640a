"""Streams that emit verdicts immediately and revise them when late data arrives.

History is stored in tables rather than in per-key state, where a high-volume device would become
one huge value in a single task. Each micro-batch appends to the history, evaluates its own rows and
re-evaluates the stored rows affected by the new data. It reads the tables only as of its own batch
ID, so replays are deterministic.

Rows are partitioned by event-time week, and a batch reads only the partitions it can affect.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventwarden.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR
from eventwarden.functions.events import is_custom_event, has_event_name
from eventwarden.functions.logic import first_match, holds
from eventwarden.functions.numbers import truncating_div
from eventwarden.functions.params import string_params
from eventwarden.functions.text import is_not_blank
from eventwarden.operators.backend import successful_payments, match_confirmations
from eventwarden.operators.consent import attach_consent, is_granted
from eventwarden.operators.events import filter_events
from eventwarden.operators.fences import select_with_barrier
from eventwarden.operators.keyed import lookup, union_by_name
from eventwarden.operators.sequences import (
    FLOW_KEYS,
    closing_events,
    first_openings,
    flag_orphans,
)
from eventwarden.sources.incremental import BatchLog, Partitions, UpsertTable
from eventwarden.sources.scratch import materialize, scratch_scope
from eventwarden.sources.tables import APP_EVENTS, BACKEND_PAYMENTS
from eventwarden.streaming.job import StreamJob
from eventwarden.vocabulary import CONSENT_EVENTS, OPENING_EVENTS, PAYMENT

WEEK = 7 * MICROS_PER_DAY
# Timestamps before 1970 or after 2100 clamp to the first or last week to bound the partition count.
LAST_WEEK = 6800
DEVICE_BUCKETS = 8
CONFIRMATION_WINDOW = MICROS_PER_HOUR


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``df`` whose key appears in ``keys_df`` (a left semi join)."""
    return lookup(df, keys_df.select(*keys).distinct(), keys, "left_semi")


def _week(timestamp_col: str = "event_timestamp", shift: int = 0) -> Column:
    clamped_micros = F.greatest(
        F.least(timestamp_col, F.lit(LAST_WEEK * WEEK)), F.lit(0)
    )
    return truncating_div(clamped_micros + shift, WEEK).cast("int").alias("week")


def _device_bucket() -> Column:
    return F.pmod(F.hash("user_pseudo_id"), F.lit(DEVICE_BUCKETS)).alias("bucket")


def _collect_partition_ids(df: DataFrame, *columns: Column | str) -> set[int]:
    """Collect the distinct week or bucket IDs in the given columns."""
    return {
        value
        for (value,) in df.select(F.explode(F.array(*columns))).distinct().collect()
    }


class IncrementalJoinStream(StreamJob):
    """A stream that processes each micro-batch with batch joins against its stored tables."""

    @abstractmethod
    def select(self, *inputs: DataFrame) -> DataFrame:
        """Filter and project the inputs into the single stream that :meth:`process` consumes."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    def writer(self, *inputs: DataFrame) -> DataStreamWriter:
        return self.select(*inputs).writeStream.foreachBatch(self._process_batch)

    def _process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            with scratch_scope(self.spark):
                self.process(batch_df, batch_id)
        finally:
            batch_df.unpersist()


class ConsentGateStream(IncrementalJoinStream):
    """Accepts or blocks custom events based on the device's consent as of the event time.

    ``events`` stores each event with its initial verdict. ``corrections`` lists the events whose
    verdict was changed by a late consent choice, which consumers of the initial verdicts must
    retract or deliver. :meth:`accepted` and :meth:`blocked` apply these corrections. ``activity``
    records each device's event-time range per week, used to prune partitions for a late choice.
    """

    COLUMNS = ("event_id", "user_pseudo_id", "event_name", "event_timestamp")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.choices = BatchLog(
            spark,
            self.path("choices"),
            "user_pseudo_id string, event_timestamp bigint, analytics boolean, bucket int",
            partition_by=["bucket"],
        )
        self.activity = BatchLog(
            spark,
            self.path("activity"),
            "user_pseudo_id string, week int, first_micros bigint, last_micros bigint, bucket int",
            partition_by=["bucket"],
        )
        self.events = BatchLog(
            spark,
            self.path("events"),
            """
            event_id bigint, user_pseudo_id string, event_name string, event_timestamp bigint,
            week int, first_verdict string
            """,
            partition_by=["week", "first_verdict"],
        )
        self.corrections = UpsertTable(
            spark,
            self.path("corrections"),
            "event_id bigint, accepted boolean, week int",
            ["event_id"],
            partition_by=["week"],
        )

    def select(self, events: DataFrame) -> DataFrame:
        is_choice = has_event_name(*CONSENT_EVENTS)
        is_relevant = F.when(is_choice, is_not_blank("user_pseudo_id")).otherwise(
            is_custom_event()
        )
        analytics = F.when(is_choice, is_granted("analytics")).alias("analytics")
        return events.filter(is_relevant).select(
            *self.COLUMNS, analytics, _week(), _device_bucket()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        event_ts = F.col("event_timestamp")
        is_choice = F.col("analytics").isNotNull()
        consent_events = batch_df.filter(is_choice)
        events = batch_df.filter(~is_choice).drop("analytics")
        bounds = F.min(event_ts).alias("first_micros"), F.max(event_ts).alias(
            "last_micros"
        )
        self.activity.append(
            events.groupBy("user_pseudo_id", "week", "bucket").agg(*bounds), batch_id
        )
        self.choices.append(
            consent_events.drop("event_id", "event_name", "week").distinct(), batch_id
        )

        # Get the batch's buckets and devices from these two summaries to avoid rescanning it.
        buckets = self.activity.partitions(batch_id) | self.choices.partitions(batch_id)
        new_choices = self.choices.read_batch(batch_id)
        devices = union_by_name([self.activity.read_batch(batch_id), new_choices])
        choices = _filter_by_keys(
            self.choices.read(batch_id, buckets), devices, "user_pseudo_id"
        )
        affected_events = self.governed_by(new_choices, batch_id - 1, buckets)

        # The batch is already persisted, so only the lookup results need to be materialized.
        unused_cols = ("event_name", "week", "bucket")
        history = materialize(
            union_by_name([affected_events, choices]).drop(*unused_cols)
        )
        combined = union_by_name([events.drop(*unused_cols), history]).withColumn(
            "is_event", ~is_choice
        )

        # Keep only the overrides: new events that are blocked, and stored verdicts that changed.
        is_new = F.col("accepted").isNull().alias("is_new")
        overrides = materialize(
            attach_consent(combined, distinct=True, is_stored=True)
            .filter("is_event")
            .filter(F.col("analytics") != F.coalesce("accepted", F.lit(True)))
            .select("event_id", F.col("analytics").alias("accepted"), _week(), is_new)
        )
        self.corrections.upsert(
            overrides.filter(~F.col("is_new")).drop("is_new"), batch_id
        )

        verdict = first_match({"blocked": F.col("is_new")}, "accepted").alias(
            "first_verdict"
        )
        flagged_events = lookup(
            events, overrides.filter("is_new").drop("week"), ["event_id"]
        )
        self.events.append(
            flagged_events.select(*self.COLUMNS, "week", verdict), batch_id
        )

    def result(self) -> DataFrame:
        return self._corrected(self.events.read(), self.corrections.read())

    def accepted(self) -> DataFrame:
        """Return the events that had consent, with all corrections so far applied."""
        return self.result().filter("accepted")

    def blocked(self) -> DataFrame:
        """Return the events that had no consent, with all corrections so far applied."""
        return self.result().filter(~F.col("accepted"))

    def governed_by(
        self, new_choices: DataFrame, through: int, buckets: Partitions = None
    ) -> DataFrame:
        """Return the stored events that new consent choices may affect, with current verdicts.

        For each device and week, the affected period runs from the first new choice until the next
        stored choice after the last new one. Only week partitions in which the device was active
        during that period are read, so a choice that arrives on time, or comes from a clock that
        is years behind, usually reads none.
        """
        device_key = "user_pseudo_id"
        event_ts = F.col("event_timestamp")
        since, until = F.col("since"), F.col("until")
        bounds = F.min(event_ts).alias("since"), F.max(event_ts).alias("last")
        ranges = new_choices.groupBy(device_key, _week()).agg(*bounds).drop("week")
        stored_choices = self.choices.read(through, buckets)
        is_later = event_ts > F.col("last")
        later_choices = lookup(stored_choices, ranges, [device_key], "inner", is_later)
        period_ends = later_choices.groupBy(device_key, "since").agg(
            F.min(event_ts).alias("until")
        )
        periods = ranges.join(period_ends, [device_key, "since"], "left")

        overlaps = (F.col("last_micros") >= since) & ~holds(
            F.col("first_micros") >= until
        )
        active_weeks = lookup(
            self.activity.read(through, buckets),
            periods,
            [device_key],
            "inner",
            overlaps,
        )
        max_until = F.when(F.bool_and(until.isNotNull()), F.max(until)).alias("until")
        affected_ranges = active_weeks.groupBy(device_key, "week").agg(
            F.min(since).alias("since"), max_until
        )
        affected_ranges = materialize(affected_ranges)

        weeks = _collect_partition_ids(affected_ranges, "week")
        in_period = (event_ts >= since) & ~holds(event_ts >= until)
        events = self.events.read(through, weeks)
        events = lookup(
            events, affected_ranges, [device_key, "week"], "inner", in_period
        )
        return self._corrected(events, self.corrections.read(through, weeks))

    def _corrected(self, events: DataFrame, corrections: DataFrame) -> DataFrame:
        verdict = F.coalesce("accepted", F.col("first_verdict") == "accepted")
        corrected = lookup(events, corrections.drop("week"), ["event_id"])
        return corrected.select(*self.COLUMNS, verdict.alias("accepted"))


class PaymentConfirmationStream(IncrementalJoinStream):
    """Matches payment events to successful backend payments, regardless of arrival order."""

    streamed = (APP_EVENTS, BACKEND_PAYMENTS)

    PAYMENT_COLUMNS = ("event_id", "transaction_id", "event_timestamp", "week")
    SUCCESS_COLUMNS = ("transaction_id", "confirmed_micros", "week")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.successes = BatchLog(
            spark,
            self.path("successes"),
            "transaction_id string, confirmed_micros bigint, week int",
            partition_by=["week"],
        )
        self.verdicts = UpsertTable(
            spark,
            self.path("verdicts"),
            """
            event_id bigint, transaction_id string, event_timestamp bigint,
            confirmed_micros bigint, verdict string, week int
            """,
            ["event_id"],
            partition_by=["week"],
        )

    def select(self, events: DataFrame, backend_payments: DataFrame) -> DataFrame:
        payment_events = events.filter(has_event_name(PAYMENT))
        payments = select_with_barrier(
            payment_events,
            "event_id",
            *string_params("transaction_id"),
            "event_timestamp",
        )
        successes = successful_payments(backend_payments).select(
            "transaction_id",
            "confirmed_micros",
            F.col("confirmed_micros").alias("event_timestamp"),
        )
        return union_by_name(
            [payments.filter(is_not_blank("transaction_id")), successes]
        ).select("*", _week())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # A new backend success triggers re-evaluation of events in its own and adjacent time
        # windows, and each of those events searches one more window in either direction.
        margin = 4 * CONFIRMATION_WINDOW
        weeks = _collect_partition_ids(
            batch_df, _week(shift=-margin), _week(shift=margin)
        )
        is_event = F.col("event_id").isNotNull()
        new_successes = (
            batch_df.filter(~is_event).select(*self.SUCCESS_COLUMNS).distinct()
        )
        self.successes.append(new_successes, batch_id)

        def filter_affected(df: DataFrame) -> DataFrame:
            window_id = truncating_div(F.col("confirmed_micros"), CONFIRMATION_WINDOW)
            affected_windows = new_successes.withColumn(
                "window", F.explode(F.sequence(window_id - 1, window_id + 1))
            )
            event_window = truncating_div(
                F.col("event_timestamp"), CONFIRMATION_WINDOW
            ).alias("window")
            return _filter_by_keys(
                df.select("*", event_window),
                affected_windows,
                "transaction_id",
                "window",
            )

        affected_events = self.verdicts.read(batch_id - 1, weeks, only=filter_affected)
        payments = union_by_name([batch_df.filter(is_event), affected_events]).select(
            *self.PAYMENT_COLUMNS
        )
        successes = _filter_by_keys(
            self.successes.read(batch_id, weeks), batch_df, "transaction_id"
        )
        self.verdicts.upsert(
            match_confirmations(payments, successes, CONFIRMATION_WINDOW), batch_id
        )

    def result(self) -> DataFrame:
        return self.verdicts.read().drop("week")


class OrphanStream(IncrementalJoinStream):
    """Flags conversions that have no opening event, and clears the flag if one arrives late."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.openings = BatchLog(
            spark,
            self.path("openings"),
            """
            user_pseudo_id string, event_date date, opening_event string, opened_micros bigint,
            week int
            """,
            partition_by=["week"],
        )
        self.orphans = UpsertTable(
            spark,
            self.path("orphans"),
            """
            event_id bigint, event_name string, event_timestamp bigint, user_pseudo_id string,
            platform string, event_date date, opening_event string, is_orphan boolean, week int
            """,
            ["event_id"],
            partition_by=["week"],
        )

    def select(self, events: DataFrame) -> DataFrame:
        return filter_events(
            events, [*OPENING_EVENTS, *OPENING_EVENTS.values()]
        ).select(
            "event_id", "event_name", "event_timestamp", "user_pseudo_id", "platform"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        weeks = _collect_partition_ids(batch_df, _week())
        new_openings = first_openings(batch_df)
        conversions = closing_events(batch_df)
        self.openings.append(new_openings.select("*", _week("opened_micros")), batch_id)
        openings = (
            _filter_by_keys(
                self.openings.read(batch_id, weeks), conversions, *FLOW_KEYS
            )
            .groupBy(*FLOW_KEYS)
            .agg(F.min("opened_micros").alias("opened_micros"))
        )
        new_orphans = flag_orphans(conversions, openings).filter("is_orphan").distinct()
        stored_orphans = (
            self.orphans.read(batch_id - 1, weeks)
            .filter("is_orphan")
            .drop("is_orphan", "week")
        )
        resolved = flag_orphans(stored_orphans, new_openings).filter(
            ~F.col("is_orphan")
        )
        self.orphans.upsert(
            new_orphans.unionByName(resolved).select("*", _week()), batch_id
        )

    def result(self) -> DataFrame:
        current_orphans = self.orphans.read().filter("is_orphan")
        report = current_orphans.drop("is_orphan", "event_timestamp", "week")
        return report.withColumnRenamed("opening_event", "missing_event")
