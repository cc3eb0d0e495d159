"""Range-partition a table into shards of nearly equal size, using sampled splitters.

Keys are sampled with weights proportional to row size, and the sample's quantiles split the key
space into many small ranges. Their exact sizes are then computed, oversized ranges are resampled
and split again, and adjacent ranges are merged into partitions, a few of which make up a shard.
Balance therefore depends on exact sums rather than on sampling accuracy. Rows are shuffled once,
directly to their partition. The amount of data collected to the driver scales with the number of
partitions, not the number of rows.
"""

from __future__ import annotations

import itertools
from collections import Counter
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cleanmart.checkpoints import scratch_scope, scratch_table
from cleanmart.functions.values import (
    ColumnOrName,
    array_literal,
    as_column,
    unique_column_name,
)
from cleanmart.operators.ordering import row_index_in_partition

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 8
# A range is oversized above this fraction of the target shard size. Also bounds shard imbalance.
TOLERANCE = 0.04
# Maximum total size that a single task sorts and writes.
MAX_PART_SIZE = 1 << 30

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

# A position in the global sort order: the key, plus a tie-breaker hash for rows with equal keys.
Point = tuple[Any, int]


class _ShardPart(NamedTuple):
    first_point: Point
    shard: int
    first_slot: int


def assign_shards(
    df: DataFrame,
    key: ColumnOrName,
    size: ColumnOrName,
    shards: int,
    tie_breaker: ColumnOrName = "doc_id",
) -> DataFrame:
    """Add ``shard``, increasing with ``key``, and ``slot``, the 0-based row index in the shard.

    Integer keys sort numerically and other keys as strings, with nulls first. Rows with the same
    key stay together unless they alone exceed the range size limit, in which case they are split
    by ``tie_breaker``. Rows equal in both are never split, and their slot order is undefined. A
    size that is null or below 1 counts as 1. Shards may be empty if rows are very few or very
    large. Existing ``shard`` and ``slot`` columns are overwritten; all others are preserved. Empty
    input returns no rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    is_integer_key = isinstance(df.select(key).schema[0].dataType, IntegralType)
    key_type, min_key = ("bigint", _LOWEST) if is_integer_key else ("string", "")
    point_type = f"struct<key: {key_type}, tie: bigint>"
    sort_cols = [
        F.coalesce(as_column(key).cast(key_type), F.lit(min_key)),
        F.xxhash64(tie_breaker),
    ]
    point = F.struct(*sort_cols).cast(point_type)
    weight = F.greatest(as_column(size).cast("bigint"), F.lit(1))
    with scratch_scope():
        points = scratch_table(
            df.select(point.alias("point"), weight.alias("size")), "points"
        )
        ranges = _balanced_ranges(points, shards, point_type)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    partitions = _merge_ranges(ranges, shards, tasks=4 * parallelism)

    partition_col = unique_column_name(df, "part")
    splitters = [part.first_point for part in partitions[1:]]
    shard = array_literal([part.shard for part in partitions], "int")[
        F.col(partition_col)
    ]
    first_slot = array_literal([part.first_slot for part in partitions], "bigint")[
        F.col(partition_col)
    ]
    return (
        df.withColumn(partition_col, _find_range_index(point, splitters, point_type))
        .repartitionById(len(splitters) + 1, partition_col)
        .sortWithinPartitions(*sort_cols)
        .withColumns({"shard": shard, "slot": first_slot + row_index_in_partition()})
        .drop(partition_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as Parquet, partitioned by shard and sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _balanced_ranges(points: DataFrame, shards: int, point_type: str) -> list[Row]:
    """Split ranges until no splittable range is oversized, and return their exact statistics."""
    splitters: list[Point] = []
    for iteration in itertools.count():
        points_with_range = points.withColumn(
            "range", _find_range_index(F.col("point"), splitters, point_type)
        )
        range_stats = points_with_range.groupBy("range").agg(
            F.sum("size").alias("size"),
            F.count("*").alias("rows"),
            F.min("point").alias("first"),
            F.max("point").alias("last"),
        )
        ranges = sorted(range_stats.collect())
        size_limit = min(
            TOLERANCE * sum(stats.size for stats in ranges) / shards, MAX_PART_SIZE
        )
        splittable = (stats for stats in ranges if stats.first != stats.last)
        oversized = {
            stats.range: stats for stats in splittable if stats.size > size_limit
        }
        if not oversized:
            return ranges

        # Also split at the last point, so every iteration is sure to split each oversized range.
        split_points = [(range_id, stats.last) for range_id, stats in oversized.items()]
        points_to_sample = points_with_range.filter(F.col("range").isin(*oversized))
        split_points += _sampled_quantiles(
            points_to_sample,
            size_limit / (TOLERANCE * RANGES_PER_SHARD),
            seed=iteration,
        )
        splits_per_key = Counter(key for _, (key, _) in split_points)
        for range_id, (key, tie_hash) in split_points:
            if oversized[range_id].first.key == oversized[range_id].last.key:
                splitters.append((key, tie_hash))
            elif splits_per_key[key] > 1:
                # Isolate a hot key in its own range first, as it may then fit without being split.
                splitters += [(key, _LOWEST), (key, _HIGHEST)]
            else:
                splitters.append((key, _LOWEST))
        splitters = sorted(set(splitters))


def _sampled_quantiles(
    points_with_range: DataFrame, step: float, seed: int
) -> list[tuple[int, Point]]:
    """Return (range id, point) pairs spaced about ``step`` apart in cumulative size."""
    size_per_sample = step / SAMPLES_PER_RANGE
    uniform_draw = F.pmod(F.xxhash64("point", F.lit(seed)), F.lit(2**40)) / 2**40
    sample = (
        points_with_range.filter(uniform_draw * size_per_sample < F.col("size"))
        .groupBy("range", "point")
        .agg(F.sum(F.greatest("size", F.lit(size_per_sample))))
    )
    quantiles, accumulated_weight = [], 0.0
    for range_id, point, weight in sorted(sample.collect()):
        if accumulated_weight + weight > step:
            quantiles.append((range_id, point))
            accumulated_weight = 0.0
        accumulated_weight += weight
    return quantiles


def _merge_ranges(ranges: list[Row], shards: int, tasks: int) -> list[_ShardPart]:
    """Assign each range to the shard containing its midpoint; split large shards into partitions."""
    total_size = sum(stats.size for stats in ranges)
    partition_size = min(total_size / tasks, MAX_PART_SIZE)
    partitions: list[_ShardPart] = []
    cumulative_size = partition_start = slot = 0
    for stats in ranges:
        shard = (2 * cumulative_size + stats.size) * shards // (2 * total_size)
        if not partitions or partitions[-1].shard != shard:
            slot = 0
        if slot == 0 or cumulative_size + stats.size - partition_start > partition_size:
            partitions.append(_ShardPart(tuple(stats.first), shard, slot))
            partition_start = cumulative_size
        cumulative_size += stats.size
        slot += stats.rows
    return partitions


def _find_range_index(point: Column, splitters: list[Point], point_type: str) -> Column:
    """Count the sorted ``splitters`` less than or equal to ``point``, using binary search."""
    splitter_array = array_literal(
        [{"key": key, "tie": tie_hash} for key, tie_hash in splitters], point_type
    )
    strides = [1 << bit for bit in reversed(range(len(splitters).bit_length()))]

    def advance_index(index: Column, stride: Column) -> Column:
        can_advance = F.get(splitter_array, index + stride - 1) <= point
        return F.when(can_advance, index + stride).otherwise(index)

    return F.aggregate(array_literal(strides, "int"), F.lit(0), advance_index)
