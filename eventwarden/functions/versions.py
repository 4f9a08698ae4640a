"""Helpers for parsing dotted app versions such as ``4.13.7``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def major_minor(version: Column) -> Column:
    """Return the ``major.minor`` prefix, or null if the version has only one component."""
    return F.when(version.contains("."), F.substring_index(version, ".", 2))


def version_pieces(version: Column) -> list[Column]:
    """Return the major and minor components as strings."""
    return [
        F.substring_index(version, ".", 1),
        F.substring_index(major_minor(version), ".", -1),
    ]


def version_numbers(version: Column, max_digits: int = 18) -> list[Column]:
    """Parse major and minor as integers, each null unless it is 1 to ``max_digits`` ASCII digits."""
    pattern = rf"\A[0-9]{{1,{max_digits}}}\z"
    return [
        F.when(part.rlike(pattern), part.try_cast("long"))
        for part in version_pieces(version)
    ]


def release_number(version: Column) -> Column:
    """Encode major and minor as one sortable integer, so that 4.9 sorts before 4.12."""
    max_digits = 9
    major, minor = version_numbers(version, max_digits)
    return major * 10**max_digits + minor
