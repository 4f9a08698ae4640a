from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from eventwarden.functions.dates import MICROS_PER_DAY, utc_date, week_start
from eventwarden.functions.events import assign_priority, business_key, is_custom_event
from eventwarden.functions.numbers import percent
from eventwarden.functions.params import amount_param, has_value, param, unpacked_params
from eventwarden.functions.versions import release_number
from eventwarden.operators.events import (
    extract_params,
    filter_events,
    parse_app_version,
)
from tests.building import param_entry, event, create_df
from tests.comparing import column, collect_per_event


def evaluate(spark, rows, expression):
    return collect_per_event(
        create_df(spark, rows).withColumn("result", expression), rows, "result"
    )


def test_param_returns_first_entry_with_matching_key(spark):
    rows = [
        event("x", entries=[param_entry("k", "first")], k="second"),
        event("x", entries=[param_entry("k", None)], k="second"),
        event("x", entries=[None, param_entry(None, "keyless")], k="after nulls"),
        event("x", k=7),
        event("x", K="other case"),
        {**event("x"), "event_params": None},
    ]
    assert evaluate(spark, rows, param("k")) == [
        "first",
        None,
        "after nulls",
        None,
        None,
        None,
    ]


def test_extract_params_supports_unpacked_params(spark):
    rows = [
        event("x", entries=[None], a="text", b=2),
        {**event("x"), "event_params": None},
    ]
    unpacked = create_df(spark, rows).withColumn("event_params", unpacked_params())
    extracted = extract_params(unpacked, {"a": "string", "b": "integer"})
    assert collect_per_event(extracted, rows, "a", "b") == [("text", 2), (None, None)]


def test_has_value_accepts_zero_and_whitespace(spark):
    rows = [event("x", k=value) for value in (0, 0.0, " ", "", None)] + [event("x")]
    assert evaluate(spark, rows, has_value("k")) == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]


def test_amounts_are_rounded_to_cents_or_null_if_invalid(spark):
    expected = {
        1.005: "1.01",
        -2.675: "-2.68",
        58.029998779296875: "58.03",
        4999: "4999.00",
    }
    invalid_amounts = [float("nan"), float("inf"), 1e16, 10**16, "12.00"]
    double_and_int_entry = {
        "key": "amount",
        "value": {"double_value": float("nan"), "int_value": 5},
    }
    rows = [event("x", amount=value) for value in [*expected, *invalid_amounts]]
    rows.append(event("x", entries=[double_and_int_entry]))
    assert evaluate(spark, rows, amount_param()) == [
        *map(Decimal, expected.values()),
        *[None] * 6,
    ]


def test_utc_date_and_week_start_handle_pre_epoch_timestamps(spark):
    timestamps = spark.createDataFrame(
        [(-1,), (0,), (4 * MICROS_PER_DAY - 1,), (4 * MICROS_PER_DAY,)], "micros bigint"
    )
    day = utc_date(F.col("micros"))
    result = timestamps.select(day.alias("day"), week_start(day).alias("monday"))
    assert column(result, "day") == [
        date(1969, 12, 31),
        *(date(1970, 1, d) for d in (1, 4, 5)),
    ]
    assert column(result, "monday") == [date(1969, 12, 29)] * 3 + [date(1970, 1, 5)]


def test_rounded_percentages_match_integer_arithmetic(spark):
    ratios = spark.range(400 * 2000).selectExpr(
        "id % 400 AS part", "id DIV 400 + 1 AS whole"
    )
    expected = F.expr("((20000 * part + whole) DIV (2 * whole)) / 100")
    assert ratios.filter(F.round(percent("part", "whole"), 2) != expected).isEmpty()


def test_parses_app_version_into_major_and_minor(spark):
    expected = {
        "4.13.7": (4, 13, "4.13"),
        "4.012.1": (4, 12, "4.012"),
        "4": (4, None, None),
        "4.x": (4, None, "4.x"),
        "-4.1\n": (None, None, "-4.1\n"),
        "": (None, None, None),
        None: (None, None, None),
    }
    rows = [event("x", version=version) for version in expected]
    parsed = parse_app_version(create_df(spark, rows))
    columns = ("version_major", "version_minor", "major_minor")
    assert collect_per_event(parsed, rows, *columns) == list(expected.values())


def test_release_numbers_sort_numerically(spark):
    rows = [event("x", version=version) for version in ("4.9.1", "4.12", "10.2.0")]
    first, second, third = evaluate(
        spark, rows, release_number(F.col("app_info.version"))
    )
    assert first < second < third


def test_event_name_determines_business_key_priority_and_custom_flag(spark):
    names = [
        "payment_completed",
        "claim_submitted",
        "consent_updated",
        "screen_view",
        None,
    ]
    rows = [event(name, transaction_id="t", claim_id="") for name in names]
    priority = assign_priority({"P0": names[:1], "P1": names[:2]}, "P2")
    assert evaluate(spark, rows, business_key()) == ["t", "", None, None, None]
    assert evaluate(spark, rows, priority) == ["P0", "P1", "P2", "P2", "P2"]
    assert evaluate(spark, rows, is_custom_event()) == [True, True, True, False, False]


def test_include_and_exclude_filters_drop_null_event_names(spark):
    events = create_df(spark, [event("a"), event("b"), event(None)])
    assert column(filter_events(events, include=["a"]), "event_name") == ["a"]
    assert column(filter_events(events, exclude=["a"]), "event_name") == ["b"]
    assert filter_events(events, exclude=[]).count() == 2
