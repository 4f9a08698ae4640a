"""Skew-tolerant joins and per-key row selection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.events import EVENT_ORDER
from eventwarden.functions.logic import alias_columns

MAX_BROADCAST_BYTES = 16 * 1024 * 1024


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Measure a manually maintained table and add a broadcast hint if it fits in ``max_bytes``."""
    size_bytes = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (size_bytes or 0) <= max_bytes else df


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table of any size with one or a few rows per key.

    ``condition`` is an additional join condition.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, which a table just aggregated by the join keys does not. Also joining on the hash of
    the keys forces that shuffle.
    """
    lookup_keys = {key: f"_table_{key}" for key in keys}
    join_conditions = [F.xxhash64(*keys) == F.xxhash64(*lookup_keys.values())]
    join_conditions += [
        F.col(key) == F.col(lookup_key) for key, lookup_key in lookup_keys.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return df.join(
        lookup_df.withColumnsRenamed(lookup_keys), join_conditions, how
    ).drop(*lookup_keys.values())


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str] = EVENT_ORDER,
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key by ``order``, plus any ``aggregates`` over all of the key's rows.

    Uses an aggregation rather than a window, so a hot key is reduced to one row per task before
    the shuffle. Nulls in ``order`` sort first.
    """
    value_columns = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_columns), F.struct(*order))
    aggregated = df.groupBy(*keys).agg(
        first_row.alias("_first"), *alias_columns(aggregates)
    )
    return aggregated.select(*keys, "_first.*", *aggregates)


def flag_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Add ``is_first``, true if no row with the same key sorts earlier and null if the key is null."""
    sort_key = F.struct(*order)
    min_sort_keys = df.groupBy(*keys).agg(F.min(sort_key).alias("_first"))
    is_first = sort_key == F.col("_first")
    return lookup(df, min_sort_keys, keys).select(
        *df.columns, is_first.alias("is_first")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
