"""Helpers for building conditions, labels and column lists."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def holds(condition: Column | str) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def all_true(conditions: Iterable[Column | str]) -> Column:
    """Return whether every condition is true, treating null as false."""
    return reduce(operator.and_, map(holds, conditions))


def first_match(cases: Mapping[Any, Column], default: Any = None) -> Column:
    """Return the first label whose condition is true, or ``default`` if none matches."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def translate(column: str, mapping: Mapping[str, Any]) -> Column:
    """Map a column's values to literals or columns. Unmapped values become null."""
    return F.coalesce(
        *(F.when(F.col(column) == key, value) for key, value in mapping.items())
    )


def label_sort_key(label: Column | str, order: Sequence[str]) -> Column:
    """Build a sort key that follows ``order``, with unlisted labels and nulls last."""
    label = F.col(label) if isinstance(label, str) else label
    return first_match(
        {rank: label == name for rank, name in enumerate(order)}, len(order)
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def apply_to_columns(
    func: Callable[[str], Column], names: Iterable[str]
) -> list[Column]:
    """Apply a function or aggregate to each named column, preserving its name."""
    return [func(name).alias(name) for name in names]


def make_struct(**fields: Any) -> Column:
    """Build a struct from named columns or literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode each input row into one row per struct, with the struct fields as columns."""
    return F.inline(F.array(*structs))
