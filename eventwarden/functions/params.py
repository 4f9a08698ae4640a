"""Accessors for the ``event_params`` array.

Lookups use the first entry with a matching key. Each entry has string, integer and double value
fields. A missing array, key, value or field returns null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventwarden.functions.logic import make_struct
from eventwarden.functions.numbers import MONEY_TYPE
from eventwarden.functions.text import is_not_blank

# Maps each type declared in the parameter dictionary to its value field.
VALUE_FIELDS = {
    "string": "string_value",
    "integer": "int_value",
    "float": "double_value",
}


def param(key: Column | str, value_type: str = "string") -> Column:
    """Return a parameter's value field for ``value_type``. ``key`` is a literal or a column.

    Looking up the key by position, instead of filtering the array with a lambda, keeps the
    expression eligible for codegen and lets the Parquet reader prune unused value fields.
    """
    position = F.array_position("event_params.key", F.lit(key)).cast("int")
    return F.get(f"event_params.value.{VALUE_FIELDS[value_type]}", position - 1)


def unpacked_params() -> Column:
    """Convert ``event_params`` to a struct of arrays: one for keys and one per value field.

    Field paths are unchanged, so this module's accessors also work on the result. Use this when
    looking up many keys to extract the arrays once instead of once per key.
    """
    value_arrays = (
        F.col(f"event_params.value.{field}").alias(field)
        for field in VALUE_FIELDS.values()
    )
    return make_struct(
        key=F.col("event_params.key"), value=F.struct(*value_arrays)
    ).alias("event_params")


def filter_params(*keys: str) -> Column:
    """Keep only the first entry for each of ``keys``, with a null entry for each missing key."""
    positions = (F.array_position("event_params.key", key).cast("int") for key in keys)
    entries = (F.get("event_params", position - 1) for position in positions)
    return F.array(*entries).alias("event_params")


def string_params(*keys: str) -> list[Column]:
    """Extract each string parameter into a column named after its key."""
    return [param(key).alias(key) for key in keys]


def has_value(key: Column | str) -> Column:
    """Return true if any of the parameter's value fields holds a non-empty string or a number."""
    string_value, int_value, double_value = (
        param(key, value_type) for value_type in VALUE_FIELDS
    )
    return is_not_blank(string_value) | int_value.isNotNull() | double_value.isNotNull()


def number_param(key: str) -> Column:
    """Return the parameter's double value, falling back to its integer value."""
    return F.coalesce(param(key, "float"), param(key, "integer"))


def amount_param() -> Column:
    """Return the ``amount`` parameter to two decimal places, or null on NaN or overflow."""
    double_value = param("amount", "float")
    int_value = param("amount", "integer")
    return F.when(double_value.isNull(), int_value.try_cast(MONEY_TYPE)).otherwise(
        double_value.try_cast(MONEY_TYPE)
    )
