"""Detect PII in event parameters. Findings are counts per event and key, never raw values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.events import shard_range_columns
from eventwarden.functions.logic import holds
from eventwarden.functions.text import is_not_blank
from eventwarden.operators.dictionary import param_entries

# Denylist of parameter keys that carry PII and must never be sent.
DENIED_KEYS = (
    "name",
    "full_name",
    "email",
    "phone",
    "address",
    "query",
    "search_query",
)

EMAIL = r"[A-Za-z0-9]@[A-Za-z0-9.-]+\.[A-Za-z]{2}"
PHONE = r"\+[0-9](?:[ -]?[0-9]){7}"


def has_key(keys: tuple[str, ...]) -> Column:
    """Check whether the lowercased parameter key is in ``keys``. Never evaluates to null."""
    return holds(F.lower("param").isin(*keys))


def explode_matched_kinds(conditions: Mapping[str, Column]) -> Column:
    """Emit one row per matching condition, with its name in the ``kind`` column."""
    matched_kinds = F.array_compact(
        F.array(*(F.when(condition, kind) for kind, condition in conditions.items()))
    )
    return F.explode(matched_kinds).alias("kind")


def pii_in_params(events: DataFrame) -> DataFrame:
    """Count email addresses, phone numbers and denied keys per event, key and kind of finding."""
    value = F.col("string_value")
    conditions = {
        "denied_key": has_key(DENIED_KEYS),
        "email": value.contains("@") & value.rlike(EMAIL),
        "phone": value.contains("+") & value.rlike(PHONE),
    }
    return (
        param_entries(events, "event_name", "shard_date")
        .filter(is_not_blank(value) & F.greatest(*conditions.values()))
        .select("event_name", "param", "shard_date", explode_matched_kinds(conditions))
        .groupBy("event_name", "param", "kind")
        .agg(F.count("*").alias("entries"), *shard_range_columns())
    )
