"""Exact-match lookups that never duplicate rows and tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.checkpoints import MeasuredDataFrame, measure
from cleanmart.concurrency import run_in_parallel
from cleanmart.functions.values import coalesce_as_type
from cleanmart.operators.frequencies import group_first, value_counts
from cleanmart.operators.ordering import dedup_by_key
from cleanmart.operators.skew import lookup, lookup_within

# Builds the correction table for one column of a DataFrame.
CorrectionBuilder = Callable[[DataFrame, str], DataFrame]


def apply_corrections(
    df: DataFrame,
    column: str,
    corrections: DataFrame | MeasuredDataFrame,
    flag: str | None = None,
    within: Sequence[str] = (),
    **salt_options: Any,
) -> DataFrame:
    """Update ``column`` from a correction table: one row per ``value``, with its ``replacement``.

    Every repair in this library builds such a table from distinct values, so it can be inspected,
    stored or edited before it is applied. Replacements do not chain, and may be null. ``flag``
    names a new column that is true where a correction was applied. ``salt_options`` are passed to
    ``lookup``. If each value occurs in one known group of rows, pass the grouping columns, which
    both tables must have, as ``within``; see ``lookup_within``.
    """
    lookup_table = measure(corrections).project(
        *within, **{column: "value"}, _replacement="replacement", _corrected=F.lit(True)
    )
    is_corrected = F.col("_corrected").isNotNull()
    updates = {
        column: F.when(is_corrected, F.col("_replacement")).otherwise(F.col(column))
    }
    if flag:
        updates[flag] = is_corrected
    lookup_fn = partial(lookup_within, within=within) if within else lookup
    joined = lookup_fn(df, lookup_table, column, **salt_options)
    return joined.withColumns(updates).drop("_replacement", "_corrected")


def drop_noop_corrections(corrections: DataFrame) -> DataFrame:
    """Drop the corrections that map a value to itself."""
    return corrections.select("value", "replacement").filter(
        "NOT (value <=> replacement)"
    )


def repair_columns(
    df: DataFrame, repairs: Mapping[str, CorrectionBuilder], salt_by: str | None = None
) -> DataFrame:
    """Build each column's correction table from ``df`` in parallel, then apply them all."""

    def build_corrections(column: str) -> MeasuredDataFrame:
        return measure(drop_noop_corrections(repairs[column](df, column)))

    tables = run_in_parallel(
        df.sparkSession, *(partial(build_corrections, column) for column in repairs)
    )
    repaired = df
    for column, corrections in zip(repairs, tables, strict=True):
        repaired = apply_corrections(
            repaired, column, corrections, salt_by=salt_by, keys_from=df
        )
    return repaired


def lookup_values(
    df: DataFrame,
    key: str,
    mapping: DataFrame | MeasuredDataFrame,
    into: str,
    salt_by: str | None = None,
) -> DataFrame:
    """Add ``into`` from a two-column ``mapping`` with unique keys. Unmatched rows get null."""
    if isinstance(mapping, MeasuredDataFrame):
        lookup_table = replace(mapping, df=mapping.df.toDF(key, into))
    else:
        lookup_table = mapping.toDF(key, into)
    return lookup(df, lookup_table, key, salt_by=salt_by)


def join_master(
    df: DataFrame, master: DataFrame, left_on: str, right_on: str, order: str
) -> DataFrame:
    """Left join ``df`` to ``master``, deduplicated to the first row per join key."""
    deduplicated = dedup_by_key(master, [right_on], order).drop(order)
    return lookup(df, deduplicated.withColumnRenamed(right_on, left_on), left_on)


def enrich_by_lookup(
    df: DataFrame, other: DataFrame, left_on: str, right_on: str, value: str, order: str
) -> DataFrame:
    """Replace ``left_on`` with the first matching ``value`` in ``other``, or else keep it as text.

    A lookup table too large to broadcast is first filtered to the keys in ``df``, so that ``df`` is
    shuffled only if the filtered table is still too large.
    """
    first_values = measure(
        group_first(other, right_on, value, order).toDF(left_on, "_found")
    )
    if not first_values.is_small:
        first_values = measure(
            filter_by_membership(first_values.df, left_on, df.select(left_on))
        )
    joined = lookup_values(df, left_on, first_values, "_found")
    return joined.withColumn(left_on, coalesce_as_type("_found", left_on)).drop(
        "_found"
    )


def filter_by_membership(
    df: DataFrame, column: str, keys: DataFrame, negate: bool = False
) -> DataFrame:
    """Semi-join ``df`` to the one-column table ``keys``, or anti-join if ``negate`` is set.

    Null values never match.
    """
    return lookup(
        df, keys.toDF(column).distinct(), column, "left_anti" if negate else "left_semi"
    )


def find_unmatched_keys(
    df: DataFrame, column: str, keys: DataFrame, *by: str
) -> DataFrame:
    """Return the distinct values missing from the one-column table ``keys``, counted per ``by``."""
    unmatched = value_counts(df, *by, column).join(
        keys.toDF(column), column, "left_anti"
    )
    return unmatched.select(*by, column, "row_count")
