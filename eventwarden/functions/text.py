"""String validation helpers for identifiers and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(value: Column | str) -> Column:
    """Return true for null or an empty string. Whitespace does not count as blank."""
    return F.coalesce(value, F.lit("")) == ""


def is_not_blank(value: Column | str) -> Column:
    """Return the negation of :func:`is_blank`."""
    return ~is_blank(value)


def blank_to_null(value: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(value, F.lit(""))


def violates_snake_case(name: Column | str) -> Column:
    """Return true if the name contains any character other than ASCII a-z, 0-9 or underscore."""
    # One anchored match is several times faster than searching for an invalid character.
    return ~F.rlike(name, F.lit(r"\A[a-z0-9_]*+\z"))
