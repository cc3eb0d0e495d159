"""Value frequencies and per-key modes. Null values and null keys are never counted.

All operations use partial aggregation, so no task has to hold all rows or values of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.checkpoints import checkpoint
from cleanmart.operators.columns import is_incomplete
from cleanmart.operators.skew import lookup


def value_counts(df: DataFrame, *columns: str, order: str | None = None) -> DataFrame:
    """Return ``row_count`` per value or combination, plus ``first_seen`` if ``order`` is given."""
    first_seen = [F.min(order).alias("first_seen")] if order else []
    # Drop nulls after aggregation, where their count is 0. A filter on the columns would be pushed
    # down below the expressions that compute them, evaluating those twice per row.
    non_null_count = F.count_if(~is_incomplete(columns)).alias("row_count")
    return df.groupBy(*columns).agg(non_null_count, *first_seen).filter("row_count > 0")


def frequent_values(df: DataFrame, column: str, min_count: int) -> DataFrame:
    """Return the values that occur more than ``min_count`` times, with their ``row_count``."""
    return value_counts(df, column).filter(F.col("row_count") > min_count)


def singleton_values(df: DataFrame, column: str, *extra_columns: str) -> DataFrame:
    """Return the values that occur in exactly one row, with that row's ``extra_columns``."""
    extra_aggs = [F.min(name).alias(name) for name in extra_columns]
    counts = df.groupBy(column).agg(F.count(column).alias("row_count"), *extra_aggs)
    return counts.filter(F.col("row_count") == 1).drop("row_count")


def distinct_values(
    df: DataFrame, *columns: str, order: str | None = None
) -> DataFrame:
    """Return the distinct values or combinations, plus ``first_seen`` if ``order`` is given."""
    return value_counts(df, *columns, order=order).drop("row_count")


def group_mode(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the most frequent value per key, breaking ties by smallest value."""
    return most_frequent_from_counts(
        value_counts(df, key, column), key, column, tie_break=column
    )


def group_most_frequent(df: DataFrame, key: str, column: str, order: str) -> DataFrame:
    """Return the most frequent value per key, breaking ties by first occurrence."""
    return most_frequent_from_counts(
        value_counts(df, key, column, order=order), key, column, "first_seen"
    )


def group_first(df: DataFrame, key: str, column: str, order: str) -> DataFrame:
    """Return the first non-null value per key."""
    values = distinct_values(df, key, column, order=order)
    return values.groupBy(key).agg(F.min_by(column, "first_seen").alias(column))


def most_frequent_from_counts(
    counts: DataFrame, key: str, column: str, tie_break: str
) -> DataFrame:
    """Return the mode per key from ``value_counts``, breaking ties by lowest ``tie_break``."""
    mode = F.min_by(column, F.struct(-F.col("row_count"), tie_break))
    return counts.groupBy(key).agg(mode.alias(column))


def find_conflicts(
    df: DataFrame, keys: Sequence[str], column: str, order: str
) -> DataFrame:
    """Return one row per key and value for the keys that have multiple distinct values.

    The result has the columns of ``value_counts`` plus ``value_count``, the key's distinct count.
    """
    counts = checkpoint(value_counts(df, *keys, column, order=order))
    distinct_counts = counts.groupBy(*keys).agg(F.count("*").alias("value_count"))
    return lookup(
        counts, distinct_counts.filter(F.col("value_count") > 1), keys, "inner"
    )
