"""Parameter dictionary lookups and validation predicates.

An event-specific parameter definition takes precedence. Without one, custom events fall back to
the universal definition, which the dictionary stores under a null event name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.events import is_custom_event
from eventwarden.functions.logic import holds
from eventwarden.functions.params import VALUE_FIELDS, has_value, param, unpacked_params
from eventwarden.operators.keyed import broadcast_if_small


def param_entries(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode ``event_params`` into rows of ``columns``, the key as ``param`` and value fields."""
    entries = events.select(*columns, F.explode("event_params").alias("entry"))
    value_columns = (F.col(f"entry.value.{field}") for field in VALUE_FIELDS.values())
    return entries.select("*", F.col("entry.key").alias("param"), *value_columns).drop(
        "entry"
    )


def attach_definition(entries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Look up the ``definition`` struct by ``event_name`` and ``param``; null if undocumented."""
    definition = F.struct("value_type", "required", "allowed", "min_value", "max_value")
    dictionary = broadcast_if_small(dictionary)
    event_definitions = dictionary.select(
        "event_name", "param", definition.alias("own")
    )
    universal_definitions = dictionary.filter(F.col("event_name").isNull()).select(
        "param", definition.alias("universal")
    )
    resolved_definition = F.coalesce(
        "own", F.when(is_custom_event(), F.col("universal"))
    )
    return (
        entries.join(event_definitions, ["event_name", "param"], "left")
        .join(universal_definitions, "param", "left")
        .select(*entries.columns, resolved_definition.alias("definition"))
    )


def filter_param_keys(dictionary: DataFrame, condition: Column) -> DataFrame:
    """Return the distinct keys whose definition matches ``condition`` for at least one event."""
    return broadcast_if_small(dictionary.filter(condition).select("param")).distinct()


def _with_universal(df: DataFrame, rules_by_event: DataFrame, column: str) -> DataFrame:
    """Add ``column`` from the null-name rules row as ``universal``, for custom events only."""
    is_universal = F.col("event_name").isNull()
    universal_rules = rules_by_event.filter(is_universal).select(
        is_universal.alias("for_custom"), F.col(column).alias("universal")
    )
    return df.join(
        universal_rules, is_custom_event() == F.col("for_custom"), "left"
    ).drop("for_custom")


def _expectations(dictionary: DataFrame) -> DataFrame:
    """Collect the required and enum parameters per event name, including universal definitions."""
    rules_by_event = dictionary.groupBy("event_name").agg(
        F.collect_list(F.struct("param", "required", "allowed")).alias("own")
    )
    inherited_rules = F.filter(
        "universal", lambda rule: ~F.array_contains("own.param", rule.param)
    )
    rules = F.concat("own", F.coalesce(inherited_rules, F.array()))
    expectations = F.struct(
        F.filter(rules, lambda rule: rule.required).param.alias("required_params"),
        F.filter(rules, lambda rule: rule.allowed.isNotNull()).alias("enum_params"),
    )
    return _with_universal(rules_by_event, rules_by_event, "own").select(
        "event_name", expectations.alias("expected")
    )


def attach_expectations(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Join each event to its dictionary rules without row fan-out. Supports streaming input.

    ``required_params`` lists keys, and ``enum_params`` lists ``param`` with its ``allowed``
    values. Both are null if no definition applies to the event. ``event_params`` is returned
    unpacked so that :func:`is_missing` and :func:`breaks_enum` can validate the event against
    the elements of these arrays.
    """
    rules_by_event = broadcast_if_small(_expectations(dictionary))
    joined = _with_universal(
        events.join(rules_by_event, "event_name", "left"), rules_by_event, "expected"
    )
    resolved = joined.withColumn("expected", F.coalesce("expected", "universal"))
    return resolved.select(*events.columns, "expected.*").withColumn(
        "event_params", unpacked_params()
    )


def is_missing(key: Column) -> Column:
    """Return whether the event has no value for an element of ``required_params``."""
    return ~has_value(key)


def breaks_enum(rule: Column) -> Column:
    """Return whether the event's string value for an element of ``enum_params`` is not allowed."""
    return is_unlisted(param(rule.param), rule.allowed)


def is_unlisted(value: Column, allowed: Column) -> Column:
    """Return whether ``value`` is absent from ``allowed``, or false if either is null."""
    return (
        allowed.isNotNull()
        & ~holds(F.array_contains(allowed, value))
        & value.isNotNull()
    )
