"""Projections and filters. All are narrow transformations that require no shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cleanmart.functions.text import is_blank
from cleanmart.functions.values import any_of, quoted


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so names can be swapped. Missing columns are ignored."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip and upper-case the column names."""
    return df.toDF(*(name.strip().upper() for name in df.columns))


def project_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    drop_containing: str | None = None,
) -> DataFrame:
    """Select the ``keep`` columns (all by default), then drop columns by name or substring."""
    selected = df if keep is None else df.select(*keep)
    substring_matches = [
        name for name in selected.columns if drop_containing and drop_containing in name
    ]
    return selected.drop(*drop, *substring_matches)


def ensure_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    quoted_columns = {name: quoted(name) for name in df.columns}
    casts = [
        f"CAST({quoted_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()})"
        for field in schema
    ]
    return df.selectExpr(*casts).toDF(*schema.names)


def tag_source(df: DataFrame, column: str, value: str) -> DataFrame:
    """Add a constant column that identifies the source of the rows."""
    return df.withColumn(column, F.lit(value))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop the rows with a null in any column, or in any of ``subset``."""
    return df.filter(~is_incomplete(subset or df.columns))


def is_incomplete(columns: Sequence[str]) -> Column:
    """Return true where at least one of ``columns`` is null."""
    return any_of(F.isnull(name) for name in columns)


def filter_missing(
    df: DataFrame, columns: Sequence[str] | None = None, blank: bool = False
) -> DataFrame:
    """Keep the rows where any of ``columns`` is null or, if ``blank`` is set, a blank string.

    The added ``null_columns`` and ``blank_columns`` list the affected columns, comma-separated.
    """
    columns = columns or df.columns
    checks = {
        "null_columns": F.isnull,
        **({"blank_columns": is_blank} if blank else {}),
    }
    affected_columns = {
        label: F.concat_ws(",", *(F.when(check(name), name) for name in columns))
        for label, check in checks.items()
    }
    has_missing = any_of(check(name) for check in checks.values() for name in columns)
    return df.filter(has_missing).withColumns(affected_columns)


def filter_in(df: DataFrame, column: str, values: Iterable[Any]) -> DataFrame:
    """Keep the rows whose value is in a literal list."""
    return df.filter(F.col(column).isin(list(values)))


def update_where(
    df: DataFrame, condition: Column, column: str, value: Column
) -> DataFrame:
    """Set ``column`` to ``value`` on the rows that meet ``condition``."""
    return df.withColumn(column, F.when(condition, value).otherwise(F.col(column)))


def audit_changes(
    df: DataFrame, keys: Sequence[str], before: str, after: str
) -> DataFrame:
    """Return the rows whose value changed, including changes to or from null."""
    return df.filter(~F.col(before).eqNullSafe(F.col(after))).select(
        *keys, before, after
    )
