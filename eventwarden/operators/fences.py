"""Optimization barriers that prevent redundant computation.

Spark pushes predicates down through projections and aggregations, but not through a generator. A
single-row generator therefore blocks predicate pushdown with negligible overhead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_with_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns``, evaluating each expression exactly once per row.

    Spark inlines an expression into every downstream filter on its result, including those inferred
    from joins. For a parameter lookup, this rescans the array each time with no benefit, as the
    filter cannot be pushed down to Parquet. Columns passed by name bypass the barrier, so filters
    on them are still pushed down to the scan.
    """
    projected = df.select(*columns)
    names = projected.columns
    passthrough = [
        name
        for name, column in zip(names, columns, strict=True)
        if isinstance(column, str)
    ]
    computed = F.struct(*(name for name in names if name not in passthrough))
    return projected.select(*passthrough, F.inline(F.array(computed))).select(*names)


def with_shuffle_reuse(aggregated: DataFrame) -> DataFrame:
    """Add a barrier so that branches of a query share an aggregation's scan and shuffle.

    Spark reuses an exchange only if the subplans are identical. Pushing down each branch's filters
    would make them differ.
    """
    return select_with_barrier(aggregated, *map(F.col, aggregated.columns))
