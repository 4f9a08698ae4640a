"""Tracking plan validation for event payloads: required keys, types, values, names, environments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.dates import MICROS_PER_MINUTE
from eventwarden.functions.events import (
    app_version,
    count_devices,
    event_date,
    has_event_name,
    platform_counts,
)
from eventwarden.functions.logic import apply_to_columns, first_match, translate
from eventwarden.functions.numbers import floor_div, percent
from eventwarden.functions.params import VALUE_FIELDS, param
from eventwarden.functions.text import violates_snake_case, is_blank
from eventwarden.operators.catalog import attach_catalog, is_system_event
from eventwarden.operators.dictionary import (
    attach_definition,
    attach_expectations,
    breaks_enum,
    is_missing,
    is_unlisted,
    filter_param_keys,
    param_entries,
)
from eventwarden.operators.events import extract_params
from eventwarden.operators.keyed import lookup, union_by_name
from eventwarden.sources.scratch import materialize
from eventwarden.vocabulary import (
    CONVERSIONS,
    MOBILE_PLATFORMS,
    NON_PRODUCTION,
    RENAMED_PARAMS,
)


def missing_required_params(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count required parameters that are absent or have no value, per event, platform and key."""
    return (
        attach_expectations(events, dictionary)
        .select("*", F.explode("required_params").alias("param"))
        .groupBy("event_name", "platform", "param")
        .agg(
            F.count("*").alias("total"),
            F.count_if(is_missing(F.col("param"))).alias("missing"),
        )
        .filter(F.col("missing") > 0)
        .withColumn("missing_pct", percent("missing", "total"))
    )


def param_type_violations(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count values sent in the wrong field for their declared type, which reports read as null."""
    has_value_by_type = {
        value_type: F.col(f"has_{value_type}") for value_type in VALUE_FIELDS
    }
    type_counts = (
        param_entries(events, "event_name", "platform")
        .groupBy(
            "event_name",
            "platform",
            "param",
            *(
                F.col(field).isNotNull().alias(f"has_{name}")
                for name, field in VALUE_FIELDS.items()
            ),
        )
        .count()
    )
    return (
        attach_definition(type_counts, dictionary)
        .withColumns(
            {
                "found_type": first_match(has_value_by_type),
                "declared_type": F.col("definition.value_type"),
            }
        )
        .filter(
            F.col("found_type").isNotNull()
            & ~translate("declared_type", has_value_by_type)
        )
        .groupBy("event_name", "platform", "param", "found_type", "declared_type")
        .agg(F.sum("count").alias("entries"))
    )


def param_value_violations(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count correctly typed values that are outside their allowed list or range."""
    string_value, int_value, double_value = map(F.col, VALUE_FIELDS.values())
    min_value = F.col("definition.min_value")
    max_value = F.col("definition.max_value")
    checks_by_type = {
        "string": {
            "not_allowed": is_unlisted(string_value, F.col("definition.allowed"))
        },
        "integer": {
            "below_min": int_value < min_value,
            "above_max": int_value > max_value,
        },
        "float": {
            "not_a_number": F.isnan(double_value),
            "below_min": double_value < min_value,
            "above_max": double_value > max_value,
        },
    }
    violation_by_type = {
        value_type: first_match(checks) for value_type, checks in checks_by_type.items()
    }
    bad_value = F.when(F.col("problem") == "not_allowed", string_value)
    # Constrained keys have low cardinality, so aggregate first and validate each value once.
    is_constrained = F.col("allowed").isNotNull() | (F.col("value_type") != "string")
    value_counts = (
        param_entries(events, "event_name")
        .join(filter_param_keys(dictionary, is_constrained), "param", "left_semi")
        .groupBy("event_name", "param", *VALUE_FIELDS.values())
        .count()
    )
    return (
        attach_definition(value_counts, dictionary)
        .withColumn("problem", translate("definition.value_type", violation_by_type))
        .dropna(subset="problem")
        .groupBy("event_name", "param", "problem", bad_value.alias("bad_value"))
        .agg(F.sum("count").alias("entries"))
    )


def param_name_violations(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Find keys that are not snake case, are deprecated or are undocumented for their event."""
    key_counts = (
        events.select("event_name", F.explode("event_params.key").alias("param"))
        .groupBy("event_name", "param")
        .agg(F.count("*").alias("entries"))
    )
    replacement = translate("param", RENAMED_PARAMS)
    violation = first_match(
        {
            "not_snake_case": is_blank("param") | violates_snake_case("param"),
            "deprecated": replacement.isNotNull(),
            "undocumented": F.col("definition").isNull(),
        }
    )
    return (
        attach_definition(key_counts, dictionary)
        .withColumns({"problem": violation, "replaced_by": replacement})
        .dropna(subset="problem")
        .select("event_name", "param", "problem", "replaced_by", "entries")
    )


def param_platform_parity(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Find keys and enum values seen on only one mobile platform, for events sent from both.

    Values are compared only for keys that both platforms send.
    """
    mobile_events = events.filter(F.upper("platform").isin(*MOBILE_PLATFORMS))
    ios_count = F.col("ios")
    android_count = F.col("android")
    on_both_platforms = (ios_count > 0) & (android_count > 0)

    # Group by value only for enums, so high-cardinality identifiers do not inflate the shuffle.
    enum_keys = filter_param_keys(dictionary, F.col("allowed").isNotNull()).withColumn(
        "is_enum", F.lit(True)
    )
    enum_value = F.when(F.col("is_enum"), F.col("string_value")).alias("param_value")
    value_counts = materialize(
        param_entries(mobile_events, "event_name", "platform")
        .dropna(subset=["event_name", "param"])
        .join(enum_keys, "param", "left")
        .groupBy("event_name", "param", enum_value)
        .agg(*platform_counts())
    )
    key_counts = value_counts.groupBy("event_name", "param").agg(
        *apply_to_columns(F.sum, ["ios", "android"])
    )
    shared_events = (
        mobile_events.groupBy("event_name")
        .agg(*platform_counts())
        .filter(on_both_platforms)
    )

    unmatched_keys = lookup(
        key_counts.filter(~on_both_platforms),
        shared_events,
        ["event_name"],
        "left_semi",
    )
    unmatched_values = lookup(
        attach_definition(value_counts.filter(~on_both_platforms), dictionary).dropna(
            subset=["param_value", "definition.allowed"]
        ),
        key_counts.filter(on_both_platforms),
        ["event_name", "param"],
        "left_semi",
    )
    return union_by_name([unmatched_values, unmatched_keys]).select(
        "event_name",
        "param",
        "param_value",
        first_match({"IOS": ios_count > 0}, "ANDROID").alias("only_on"),
        (ios_count + android_count).alias("entries"),
    )


def non_production_events(events: DataFrame) -> DataFrame:
    """Summarize debug and staging traffic in the production export, per date and build."""
    return (
        extract_params(events, {"environment": "string"})
        .filter(F.col("environment").isin(*NON_PRODUCTION))
        .groupBy(event_date(), "platform", app_version(), "environment")
        .agg(
            F.count("*").alias("events"),
            count_devices(),
            F.count_if(has_event_name(*CONVERSIONS)).alias("conversions"),
        )
    )


def envelope_consistency(events: DataFrame) -> DataFrame:
    """Count events per build whose parameters or device OS contradict their platform or version."""
    platform = F.upper("platform")
    mismatches = {
        "platform_mismatches": F.upper(param("platform")) != platform,
        "os_mismatches": F.upper("device.operating_system") != platform,
        "version_mismatches": param("app_version") != app_version(),
    }
    return (
        events.withColumns(mismatches)
        .groupBy("platform", app_version())
        .agg(F.count("*").alias("events"), *apply_to_columns(F.count_if, mismatches))
    )


def payload_qa(
    events: DataFrame,
    catalog: DataFrame,
    dictionary: DataFrame,
    window_minutes: int = 30,
) -> DataFrame:
    """Count the events that fail each QA check, per tumbling window. Supports streaming input."""
    failures = {
        "unapproved": ~F.col("in_catalog") & ~is_system_event(),
        "not_snake_case": violates_snake_case("event_name"),
        "deprecated": F.col("deprecated"),
        "missing_required": F.exists("required_params", is_missing),
        "bad_enum": F.exists("enum_params", breaks_enum),
    }
    window_micros = window_minutes * MICROS_PER_MINUTE
    window_start = F.try_multiply(
        floor_div(F.col("event_timestamp"), window_micros), F.lit(window_micros)
    )
    return (
        attach_expectations(attach_catalog(events, catalog, "deprecated"), dictionary)
        .withColumns(failures)
        .groupBy(window_start.alias("window_start_micros"))
        .agg(F.count("*").alias("events"), *apply_to_columns(F.count_if, failures))
    )
