"""Operators that depend on row order.

DataFrames are unordered, so "first" always refers to an explicit ``order`` column whose values are
unique and non-null. Row numbering is distributed across range partitions; only one subtotal per
partition and group is collected to the driver.
"""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.checkpoints import checkpoint
from cleanmart.concurrency import run_in_parallel
from cleanmart.functions.values import (
    ColumnOrName,
    array_literal,
    as_column,
    quoted,
    unique_column_name,
)

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_PLACE_BITS = 33


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``. Null keys compare as equal.

    Partial aggregation removes duplicates of a hot key before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if len(value_cols) > 1 and any(
        name in value_cols and dtype == "string" for name, dtype in df.dtypes
    ):
        # Strings already prevent hash aggregation, and a struct needs only one copy of ``order``.
        first_row_col = unique_column_name(df, "_first")
        deduped_df = df.groupBy(*keys).agg(
            F.min_by(F.struct(*value_cols), order).alias(first_row_col)
        )
        return deduped_df.select(*keys, f"{first_row_col}.*").select(*df.columns)
    first_values = [F.min_by(name, order).alias(name) for name in value_cols]
    return (
        df.groupBy(*keys).agg(*first_values).select(*df.columns)
        if first_values
        else df.distinct()
    )


def dedup_except_id(
    df: DataFrame, order: str, id_column: str | None = None
) -> DataFrame:
    """Deduplicate on all columns except ``id_column`` and ``order``, keeping the first row."""
    return dedup_by_key(
        df, [name for name in df.columns if name not in (order, id_column)], order
    )


def preview(df: DataFrame, order: str, rows: int = 5) -> DataFrame:
    """Return the first ``rows`` rows, sorted by ``order``."""
    return df.orderBy(order).limit(rows)


def union_sources(*sources: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
    )


def stack_and_number(
    sources: Sequence[DataFrame], order: str, name: str = "id"
) -> DataFrame:
    """Union ``sources`` and number the rows 1 to N, first by source and then by ``order``.

    Each source is sorted separately because Spark sorts much faster by one column than by two when
    the leading column has low cardinality.
    """
    tasks = [partial(assign_ids, source, [order], name) for source in sources]
    numbered_dfs = run_in_parallel(sources[0].sparkSession, *tasks)
    offsets = itertools.accumulate((df.count() for df in numbered_dfs[:-1]), initial=0)
    shifted_dfs = [
        df.withColumn(name, F.col(name) + offset)
        for df, offset in zip(numbered_dfs, offsets)
    ]
    return union_sources(*shifted_dfs)


def assign_ids(
    df: DataFrame, order: Sequence[ColumnOrName], name: str = "id", start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive IDs in the given order, beginning at ``start``."""
    ranked_df = rank_within(df, order, name).withColumn(name, F.col(name) + (start - 1))
    return ranked_df.select(name, *map(quoted, df.columns))


def rank_within(
    df: DataFrame, order: Sequence[ColumnOrName], name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number by ``order``, grouped by the low-cardinality ``within`` columns.

    Unlike a window function, this distributes a large group across many tasks. It shuffles once.
    """
    indexed_df, position_col = _range_partition_with_index(df, [*within, *order])
    offset = _partition_offset(indexed_df, position_col, F.lit(1), within)
    return indexed_df.withColumn(name, offset + F.col(position_col)["place"] + 1).drop(
        position_col
    )


def running_total(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    amount: ColumnOrName,
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative integer sum of ``amount``, grouped as in ``rank_within``."""
    amounts_df = df.withColumn(
        name, F.coalesce(as_column(amount).cast("bigint"), F.lit(0))
    )
    indexed_df, position_col = _range_partition_with_index(
        amounts_df, [*within, *order]
    )

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            sums = pc.cumulative_sum_checked(batch[name], start=total)
            total = sums[-1].as_py()
            yield batch.set_column(batch.schema.get_field_index(name), name, sums)

    offset = _partition_offset(indexed_df, position_col, F.col(name), within)
    local_sums_df = indexed_df.mapInArrow(accumulate, indexed_df.schema.toNullable())
    return local_sums_df.withColumn(name, offset + F.col(name)).drop(position_col)


def row_index_in_partition() -> Column:
    """Return each row's 0-based index within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(2**_PLACE_BITS - 1)


def _range_partition_with_index(
    df: DataFrame, order: Sequence[ColumnOrName]
) -> tuple[DataFrame, str]:
    """Sort and add a struct column with the partition ID (``part``) and row index (``place``).

    Return the DataFrame and the struct column's name. Range boundaries are sampled, so the result
    is checkpointed to keep them stable.
    """
    position_col = unique_column_name(df, "at")
    position = F.struct(
        F.spark_partition_id().alias("part"), row_index_in_partition().alias("place")
    )
    return (
        checkpoint(df.orderBy(*order).withColumn(position_col, position)),
        position_col,
    )


def _partition_offset(
    indexed_df: DataFrame, position_col: str, amount: Column, within: Sequence[str]
) -> Column:
    """Return the offset from a partition's running sum of ``amount`` to the group's running sum."""
    partition_id = F.col(position_col)["part"]
    row_index = F.col(position_col)["place"]
    subtotals = indexed_df.groupBy(
        partition_id.alias("part"), F.struct(F.lit(0), *within).alias("group")
    ).agg(F.min(row_index).alias("first"), F.sum(amount).alias("amount"))
    offsets = defaultdict(list)
    partition_totals = Counter()
    group_totals = Counter()
    for row in sorted(subtotals.collect(), key=lambda row: (row.part, row.first)):
        offsets[row.part].append(
            [row.first, group_totals[row.group] - partition_totals[row.part]]
        )
        partition_totals[row.part] += row.amount
        group_totals[row.group] += row.amount

    offset_table = [
        offsets[partition] for partition in range(max(offsets, default=0) + 1)
    ]
    partition_offsets = array_literal(offset_table, "array<array<bigint>>")[
        partition_id
    ]
    candidates = (
        F.filter(partition_offsets, lambda entry: entry[0] <= row_index)
        if within
        else partition_offsets
    )
    return F.element_at(candidates, -1)[1]
