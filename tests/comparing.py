"""Helpers for collecting results and comparing job output with its SQL specification."""

from __future__ import annotations

from collections import Counter

import duckdb

from eventwarden.plans.sql import build_query
from tests.building import SCHEMAS

# DuckDB type names mapped to their Spark equivalents, where they differ.
SPARK_TYPES = {"VARCHAR": "string", "VARCHAR[]": "array<string>", "INTEGER": "int"}


def column(df, name) -> list:
    """Collect one column's values in row order."""
    return [row[name] for row in df.collect()]


def row_multiset(df, *cols) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only ``cols``."""
    return _to_multiset(df.select(*(cols or ["*"])).collect())


def collect_by_key(df, key, *cols) -> dict:
    """Map each key to a column value, or a tuple for several columns. Keys must be unique."""
    rows = df.collect()
    values = (
        tuple(row[name] for name in cols) if cols[1:] else row[cols[0]] for row in rows
    )
    mapping = dict(zip((row[key] for row in rows), values, strict=True))
    assert len(mapping) == len(rows)
    return mapping


def collect_per_event(df, events, *cols) -> list:
    """Collect the given columns for each event, in the order of ``events``."""
    values_by_id = collect_by_key(df, "event_id", *cols)
    return [values_by_id[event["event_id"]] for event in events]


def _to_multiset(rows) -> Counter:
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def run_sql(source, query):
    """Run a DuckDB query and return its (column name, Spark type) pairs and its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.sql(f"CREATE VIEW {table} AS FROM '{source}/{table}.parquet'")
        relation = connection.sql(query)
        types = (
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        )
        return list(zip(relation.columns, types, strict=True)), relation.fetchall()


def assert_matches_spec(df, spec_name, source) -> int:
    """Assert that the schema and rows exactly match the SQL spec, and return the row count."""
    expected_dtypes, expected_rows = run_sql(source, build_query(spec_name))
    assert df.dtypes == expected_dtypes
    actual = row_multiset(df)
    expected = _to_multiset(expected_rows)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (sorted(unexpected, key=str)[:3], sorted(missing, key=str)[:3]) == ([], [])
    return len(expected_rows)
