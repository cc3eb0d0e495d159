"""Equi-joins that handle data skew, where one key holds a large share of the rows.

The joins broadcast a side only after checking its size, and salt the hot keys otherwise. Salts are
hashes of row contents, so partitioning is deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanmart.checkpoints import (
    BYTES_PER_FIELD,
    MeasuredDataFrame,
    fits_broadcast,
    measure,
)
from cleanmart.functions.values import array_literal, quoted, unique_column_name

# Sample fraction for detecting hot keys. It affects the query plan, never the result.
HOT_KEY_SAMPLE = 0.01
# Hot keys are salted so that each salt holds at most 1/PIECES_PER_TASK of the mean rows per task.
PIECES_PER_TASK = 4
# Approximate number of rows from each side in one tile of a many-to-many join.
TILE_ROWS = 2048

# A key's sampled count must exceed this threshold to distinguish skew from sampling noise.
_MIN_SAMPLED = 2


def lookup(
    rows: DataFrame,
    table: DataFrame | MeasuredDataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    salt_by: str | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``table`` with one or a few rows per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. The columns of ``rows`` keep
    their order, followed by those of ``table``. A small table is broadcast, and a large one uses
    ``salted_join``. See that function for ``salt_by`` and ``keys_from``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    table = measure(table)
    if table.is_small:
        joined_df = rows.join(F.broadcast(table.df), join_keys, how)
    else:
        joined_df = salted_join(
            rows, table.df, join_keys, how, salt_by=salt_by, keys_from=keys_from
        )
    return joined_df.selectExpr(
        *map(quoted, dict.fromkeys([*rows.columns, *joined_df.columns]))
    )


def lookup_within(
    rows: DataFrame,
    table: MeasuredDataFrame,
    on: str,
    within: Sequence[str],
    *,
    salt_by: str | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a left ``lookup`` of unique, non-null keys that each occur in one group of ``rows``.

    The ``within`` columns of ``table`` identify that group. A large table is co-partitioned with
    ``rows`` by these columns, so a downstream grouping that includes them needs no extra shuffle.
    Falls back to a plain ``lookup`` if any group is too large.
    """
    if table.is_small or _salt_counts_by_key_hash(
        rows if keys_from is None else keys_from, [*within]
    ):
        lookup_df = table.project(
            *(name for name in table.df.columns if name not in within)
        )
        return lookup(rows, lookup_df, on, salt_by=salt_by, keys_from=keys_from)
    entry_col, match_col = (
        unique_column_name(rows, base_name) for base_name in ("_entry", "_found")
    )
    value_struct = F.struct(
        *(name for name in table.df.columns if name not in (on, *within))
    )
    lookup_df = table.df.select(*within, on, value_struct.alias(entry_col))
    # A join would force a shuffle on the join key too; a window reuses the existing partitioning.
    combined_df = rows.unionByName(lookup_df, allowMissingColumns=True).repartition(
        *within
    )
    entry_first_window = Window.partitionBy(*within, on).orderBy(F.isnull(entry_col))
    running_window = entry_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    matched_df = combined_df.withColumn(
        match_col, F.first(entry_col).over(running_window)
    ).filter(F.isnull(entry_col))
    return matched_df.select(*map(quoted, rows.columns), f"{match_col}.*")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: list[str],
    how: str,
    *,
    salt_by: str | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a sort-merge join, salting every hot key of ``rows``.

    Pass a unique column as ``salt_by`` if there is one: otherwise the salt is a hash of all
    columns, which prevents column pruning. Detecting hot keys takes an extra scan of the keys. If
    ``rows`` is expensive to compute, pass a materialized table with the same keys as ``keys_from``.
    """
    salt_counts = _salt_counts_by_key_hash(
        rows if keys_from is None else keys_from, join_keys
    )
    if not salt_counts:
        return rows.join(table.hint("merge"), join_keys, how)
    base_names = "_hot", "_salts", "_salt"
    key_hash_col, salt_count_col, salt_col = (
        unique_column_name(rows, base_name, table) for base_name in base_names
    )
    hot_key_records = [
        {key_hash_col: key_hash, salt_count_col: count}
        for key_hash, count in salt_counts.items()
    ]
    hot_key_array = array_literal(
        hot_key_records, f"struct<{key_hash_col}: bigint, {salt_count_col}: int>"
    )
    hot_keys_df = F.broadcast(rows.sparkSession.tvf.inline(hot_key_array))
    is_hot_key = F.xxhash64(*join_keys) == F.col(key_hash_col)
    salt_count = F.coalesce(salt_count_col, F.lit(1))
    # Equal keys only hash to the same value if their data types match.
    cast_keys = [F.col(key).try_cast(rows.schema[key].dataType) for key in join_keys]
    row_salt = F.pmod(F.hash(salt_by) if salt_by else _row_hash(rows), salt_count)
    salted_df = rows.join(hot_keys_df, is_hot_key, "left").withColumn(
        salt_col, row_salt
    )
    replicated_df = table.join(
        hot_keys_df, F.xxhash64(*cast_keys) == F.col(key_hash_col), "left"
    ).withColumn(salt_col, F.explode(F.sequence(F.lit(0), salt_count - 1)))
    salted_df, replicated_df = (
        side.drop(key_hash_col, salt_count_col) for side in (salted_df, replicated_df)
    )
    return salted_df.join(
        replicated_df.hint("merge"), [*join_keys, salt_col], how
    ).drop(salt_col)


@dataclass(frozen=True)
class Expansion:
    """A materialized table, a row-wise expansion function, and an upper bound on output rows."""

    source: DataFrame
    expand: Callable[[DataFrame], DataFrame]
    max_rows: int


def bucket_join(
    index: Expansion, probes: Expansion, on: str, condition: Column
) -> DataFrame:
    """Join the expanded rows that share the 64-bit bucket ID ``on`` and satisfy ``condition``.

    Both sides must have fixed-width columns only, and each is expanded just once. Unless one of
    them is small, a hot bucket is split into tiles of about ``TILE_ROWS`` by ``TILE_ROWS`` rows,
    so that no task holds a whole bucket of either side. The result's ``on`` then holds the tile ID.
    """
    index_df = index.expand(index.source)
    probe_df = probes.expand(probes.source)
    # Sorting keeps each bucket's rows contiguous in the broadcast hash table.
    if _fits_broadcast(index_df, index.max_rows):
        return probe_df.join(F.broadcast(index_df.sortWithinPartitions(on)), on).filter(
            condition
        )
    if _fits_broadcast(probe_df, probes.max_rows):
        return index_df.join(F.broadcast(probe_df.sortWithinPartitions(on)), on).filter(
            condition
        )

    samples = [
        side.expand(side.source.sample(HOT_KEY_SAMPLE, seed=0))
        for side in (index, probes)
    ]
    tile_grids = measure(_compute_tile_grids(*samples, on))
    if tile_grids.rows:
        index_df = _replicate_to_tiles(
            index_df, tile_grids, on, own="_index_slice", other="_probe_slice"
        )
        probe_df = _replicate_to_tiles(
            probe_df, tile_grids, on, own="_probe_slice", other="_index_slice"
        )
    return probe_df.join(index_df.hint("merge"), on).filter(condition)


def _salt_counts_by_key_hash(rows: DataFrame, join_keys: list[str]) -> dict[int, int]:
    """Return the salt count for each hot key's hash. At most ``num_splits`` keys can be hot."""
    num_splits = PIECES_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_df = rows.select(F.xxhash64(*join_keys).alias("key_hash")).sample(
        HOT_KEY_SAMPLE, seed=0
    )
    top_keys_df = (
        sample_df.rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .limit(num_splits + 1)
    )
    key_counts = dict(top_keys_df.collect())
    rows_per_salt = max(key_counts.pop(None, 0) / num_splits, _MIN_SAMPLED)
    return {
        key_hash: math.ceil(count / rows_per_salt)
        for key_hash, count in key_counts.items()
        if count > rows_per_salt
    }


def _compute_tile_grids(index_df: DataFrame, probe_df: DataFrame, on: str) -> DataFrame:
    """Return the number of index and probe slices for each hot bucket."""
    combined_df = index_df.select(on, F.lit(True).alias("indexed")).union(
        probe_df.select(on, F.lit(False))
    )

    def count_slices(side: Column) -> Column:
        return F.floor(F.count_if(side) / (TILE_ROWS * HOT_KEY_SAMPLE)) + 1

    tile_grids = combined_df.groupBy(on).agg(
        count_slices(F.col("indexed")).alias("_index_slices"),
        count_slices(~F.col("indexed")).alias("_probe_slices"),
    )
    return tile_grids.filter(F.greatest("_index_slices", "_probe_slices") > 1)


def _replicate_to_tiles(
    side: DataFrame, tile_grids: MeasuredDataFrame, on: str, own: str, other: str
) -> DataFrame:
    """Hash each row to one slice of its own side, and replicate it to every slice of the other."""
    return (
        lookup(side, tile_grids, on)
        .fillna(1, ["_index_slices", "_probe_slices"])
        .withColumn(own, F.pmod(_row_hash(side), F.col(f"{own}s")))
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
        .withColumn(on, F.xxhash64(on, "_index_slice", "_probe_slice"))
        .select(*side.columns)
    )


def _row_hash(df: DataFrame) -> Column:
    hashable_cols = [
        quoted(field.name)
        for field in df.schema
        if "map<" not in field.dataType.simpleString()
    ]
    return F.hash(F.lit(0), *hashable_cols)


def _fits_broadcast(df: DataFrame, rows: int) -> bool:
    return fits_broadcast(df.sparkSession, rows * len(df.columns) * BYTES_PER_FIELD)
