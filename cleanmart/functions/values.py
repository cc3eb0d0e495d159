"""Whole-value substitutions, and helpers shared by the other column functions."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, candidate: str, *other_dfs: DataFrame) -> str:
    """Append underscores to ``candidate`` until it matches no input column, ignoring case."""
    existing_names = {
        name.lower() for table in (df, *other_dfs) for name in table.columns
    }
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal that stays a single query plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def encode_values(
    column: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map values using a literal ``mapping``. Unmapped values and nulls become ``default``."""
    value = as_column(column)
    case_expr = None
    for old, new in mapping.items():
        case_expr = (F.when if case_expr is None else case_expr.when)(value == old, new)
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def replace_values(column: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Replace the values listed in ``mapping`` and keep the rest. Replacements do not chain."""
    return encode_values(column, mapping, default=as_column(column))


def coalesce_as_type(
    column: ColumnOrName, fallback: ColumnOrName, data_type: str = "string"
) -> Column:
    """Cast both columns to ``data_type`` and return the first non-null value."""
    return F.coalesce(
        as_column(column).cast(data_type), as_column(fallback).cast(data_type)
    )
