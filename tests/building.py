"""Test data builders for small input tables."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from eventwarden.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    midnight_micros,
)

RUN_DATE = date(2026, 3, 16)
YESTERDAY = date(2026, 3, 15)

_TEXT = pa.string()
_LONG = pa.int64()
_FLAG = pa.bool_()
_DATE = pa.date32()
_PARAM_VALUE_TYPE = pa.struct(
    {"string_value": _TEXT, "int_value": _LONG, "double_value": pa.float64()}
)


def _string_fields(names: str) -> dict:
    return dict.fromkeys(names.split(), _TEXT)


SCHEMAS = {
    "app_events": {
        "event_id": _LONG,
        "event_name": _TEXT,
        "event_timestamp": _LONG,
        **_string_fields("user_pseudo_id platform"),
        "app_info": pa.struct(_string_fields("version")),
        "device": pa.struct(_string_fields("operating_system")),
        "event_params": pa.list_(pa.struct({"key": _TEXT, "value": _PARAM_VALUE_TYPE})),
        "shard_date": _DATE,
    },
    "tracker_calls": {
        "call_id": _LONG,
        "called_micros": _LONG,
        "analytics_consent": _FLAG,
        "has_documents": _FLAG,
        "amount": pa.float64(),
        **_string_fields(
            "event_name user_pseudo_id environment page_name user_id claim_id claim_type"
        ),
        **_string_fields("transaction_id currency payment_method"),
    },
    "backend_payments": {
        **_string_fields("transaction_id status currency"),
        "amount": pa.decimal128(18, 2),
        "confirmed_micros": _LONG,
    },
    "backend_claims": {**_string_fields("claim_id status"), "confirmed_micros": _LONG},
    "crm_users": {**_string_fields("user_id segment"), "created_date": _DATE},
    "event_catalog": {
        **_string_fields(
            "event_name category priority platforms trigger_text owner_team added_version"
        ),
        "deprecated": _FLAG,
        "replaced_by": _TEXT,
    },
    "param_dictionary": {
        **_string_fields("event_name param value_type"),
        "required": _FLAG,
        "allowed": pa.list_(_TEXT),
        "min_value": _LONG,
        "max_value": _LONG,
    },
    "audit_findings": {
        "finding_id": _LONG,
        **_string_fields(
            "event_name platform issue_type severity description owner_team status"
        ),
        "fix_version": _TEXT,
    },
    "app_releases": {"app_version": _TEXT, "rollout_micros": _LONG},
}

_event_ids = count(1)


def days_ago(days: int) -> date:
    return RUN_DATE - timedelta(days=days)


def micros_after_noon(seconds: float = 0, day: date = YESTERDAY) -> int:
    """Return the epoch microseconds for ``seconds`` after noon UTC on ``day``."""
    return (
        midnight_micros(day) + MICROS_PER_DAY // 2 + round(seconds * MICROS_PER_SECOND)
    )


def param_entry(key, value) -> dict:
    """Build an ``event_params`` entry, storing the value in the field for its type."""
    field_by_type = {str: "string_value", int: "int_value", float: "double_value"}
    return {
        "key": key,
        "value": {} if value is None else {field_by_type[type(value)]: value},
    }


def event(
    name,
    at=0,
    *,
    day=YESTERDAY,
    shard=None,
    device="d1",
    on="IOS",
    version="4.13.0",
    entries=(),
    **params,
) -> dict:
    """Build an event with a unique ID, ``at`` seconds after noon. Extra kwargs become params."""
    return {
        "event_id": next(_event_ids),
        "event_name": name,
        "event_timestamp": micros_after_noon(at, day),
        "user_pseudo_id": device,
        "platform": on,
        "app_info": {"version": version},
        "device": {"operating_system": on},
        "event_params": [
            *entries,
            *(param_entry(key, value) for key, value in params.items()),
        ],
        "shard_date": shard or day,
    }


def claim_call(call_id: int, **overrides) -> dict:
    """Build a valid tracker call for a claim, with optional field overrides."""
    defaults = {"user_id": "u", "claim_id": "c", "claim_type": "health"}
    return _tracker_call(call_id, "claim_submitted") | defaults | overrides


def payment_call(call_id: int, **overrides) -> dict:
    """Build a valid tracker call for a payment, with optional field overrides."""
    defaults = {
        "user_id": "u",
        "transaction_id": "t",
        "currency": "EUR",
        "payment_method": "card",
    }
    return (
        _tracker_call(call_id, "payment_completed")
        | defaults
        | {"amount": 5.0}
        | overrides
    )


def _tracker_call(call_id: int, name: str) -> dict:
    return {
        "call_id": call_id,
        "event_name": name,
        "called_micros": 0,
        "analytics_consent": True,
    }


def backend_payment(
    transaction_id, at, *, day=YESTERDAY, status="succeeded", amount=None
) -> dict:
    """Build a payment status record ``at`` seconds after noon. ``None`` gives a null timestamp."""
    micros = None if at is None else micros_after_noon(at, day)
    return {
        "transaction_id": transaction_id,
        "status": status,
        "amount": amount,
        "confirmed_micros": micros,
    }


def backend_claim(claim_id, at, *, day=YESTERDAY, status="succeeded") -> dict:
    """Build a claim status record ``at`` seconds after noon. ``None`` gives a null timestamp."""
    return backend_payment(claim_id, at, day=day, status=status) | {
        "claim_id": claim_id
    }


def catalog_entry(name, **overrides) -> dict:
    """Build a catalog entry, defaulting to a non-deprecated P1 event on both platforms."""
    defaults = {
        "priority": "P1",
        "platforms": "iOS|Android",
        "owner_team": "app",
        "deprecated": False,
    }
    return {"event_name": name} | defaults | overrides


def required(name, key, **overrides) -> dict:
    """Build a parameter dictionary entry, defaulting to a required string parameter."""
    return {
        "event_name": name,
        "param": key,
        "value_type": "string",
        "required": True,
    } | overrides


def arrow_table(rows, table="app_events") -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema=pa.schema(SCHEMAS[table]))


def create_df(spark, rows, table="app_events"):
    return spark.createDataFrame(arrow_table(rows, table))


def write_tables(source_dir: Path, **rows) -> str:
    """Write the input tables to a source directory. Unspecified tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            arrow_table(rows.get(table, []), table), source_dir / f"{table}.parquet"
        )
    return str(source_dir)


def write_stream_file(source_dir: Path, rows, table="app_events") -> None:
    """Atomically add a file to a streaming source table so a partial write is never read."""
    table_dir = source_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(arrow_table(rows, table), table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)
