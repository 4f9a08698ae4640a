"""UTC calendar arithmetic on epoch microseconds, independent of the session's time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from eventwarden.functions.numbers import floor_div

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(micros, MICROS_PER_DAY).cast("int"))


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def streak_id(date_col: str, group_cols: Sequence[str]) -> Column:
    """Assign an ID to each run of consecutive dates in a group (gaps and islands).

    Requires one row per date in each group. Within a run, the date and the row number advance
    together, so their difference is constant.
    """
    return F.date_sub(
        date_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(date_col))
    )


def midnight_micros(day: date) -> int:
    """Return the start of a UTC date in epoch microseconds."""
    return (day - date(1970, 1, 1)).days * MICROS_PER_DAY


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]
