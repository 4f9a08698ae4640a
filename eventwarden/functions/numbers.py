"""Arithmetic helpers that handle division by zero and stay exact at thresholds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def _to_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0.

    Dividing last makes 7 out of 100 exactly 7.0, so floating-point error does not push a value
    across a threshold or rounding boundary.
    """
    return F.try_divide(_to_double(numerator) * 100, _to_double(denominator))


def abs_ratio_change_pct(current: tuple[str, str], baseline: tuple[str, str]) -> Column:
    """Return the absolute percentage change from the baseline ratio to the current ratio.

    Each ratio is a (numerator, denominator) pair of count columns. Any zero divisor gives null.
    """
    num, denom = map(_to_double, current)
    base_num, base_denom = map(_to_double, baseline)
    change_pct = percent(F.abs(num * base_denom - base_num * denom), base_num * denom)
    return F.when(base_denom != 0, change_pct)


def truncating_div(value: Column, divisor: int) -> Column:
    """Perform integer division, truncating toward zero."""
    return F.call_function("div", value, F.lit(divisor).cast("long"))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer division, rounding down even for negative values."""
    return truncating_div(value, divisor) - (value % divisor < 0).cast("long")


def money_total(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)
