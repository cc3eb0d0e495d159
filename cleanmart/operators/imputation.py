"""Impute or repair values using other rows with the same key."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.checkpoints import checkpoint
from cleanmart.operators.frequencies import (
    group_first,
    group_mode,
    most_frequent_from_counts,
    singleton_values,
    value_counts,
)
from cleanmart.operators.joins import apply_corrections, lookup_values
from cleanmart.operators.skew import lookup

OnMiss = Literal["keep", "null"]


def impute_by_mode(
    df: DataFrame,
    column: str,
    key: str,
    flag: str | None = None,
    salt_by: str | None = None,
) -> DataFrame:
    """Fill nulls with the key's most frequent value, breaking ties by smallest value.

    ``flag`` names a new column that is true where a null was filled. For ``salt_by``, see
    ``skew.lookup``.
    """
    return _fill_from_lookup(
        df, column, key, group_mode(df, key, column), flag, salt_by
    )


def impute_by_first(
    df: DataFrame, column: str, key: str, order: str, flag: str | None = None
) -> DataFrame:
    """Fill nulls with the key's first non-null value, which may come from a later row."""
    return _fill_from_lookup(
        df, column, key, group_first(df, key, column, order), flag, order
    )


def singleton_corrections(
    df: DataFrame,
    column: str,
    key: str,
    order: str,
    on_miss: OnMiss = "keep",
    carried: Sequence[str] = (),
) -> DataFrame:
    """Build a correction table that maps each value occurring only once to its key's mode.

    The mode considers only values that occur more than once in the whole table, with ties broken
    by first occurrence. If a key has no such value, ``on_miss`` determines whether the singleton is
    kept or set to null. The table also includes the ``carried`` columns of each singleton's row.
    """
    if on_miss not in ("keep", "null"):
        raise ValueError(f"on_miss must be 'keep' or 'null', not {on_miss!r}")
    rows = df.select(key, column, order, *carried).toDF(
        "key", "value", "position", *carried
    )
    singletons = checkpoint(singleton_values(rows, "value", "key", *carried))
    counts = value_counts(rows, "key", "value", order="position")
    non_singletons = counts.join(singletons, ["key", "value"], "left_anti")
    modes = most_frequent_from_counts(
        non_singletons, "key", "value", "first_seen"
    ).toDF("key", "replacement")
    return lookup(
        singletons, modes, "key", "inner" if on_miss == "keep" else "left"
    ).drop("key")


def repair_singletons(
    df: DataFrame,
    column: str,
    key: str,
    order: str,
    on_miss: OnMiss = "keep",
    flag: str | None = None,
) -> DataFrame:
    """Apply ``singleton_corrections``."""
    corrections = singleton_corrections(df, column, key, order, on_miss)
    return apply_corrections(df, column, corrections, flag, salt_by=order)


def _fill_from_lookup(
    df: DataFrame,
    column: str,
    key: str,
    fill_values: DataFrame,
    flag: str | None,
    salt_by: str | None,
) -> DataFrame:
    updates = {column: F.coalesce(column, "_donated")}
    if flag:
        updates[flag] = F.isnull(column) & F.isnotnull("_donated")
    return (
        lookup_values(df, key, fill_values, "_donated", salt_by)
        .withColumns(updates)
        .drop("_donated")
    )
