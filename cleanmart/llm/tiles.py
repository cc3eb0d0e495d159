"""Run pairwise comparisons within buckets in tiles, so no task holds an entire hot bucket.

Each bucket's members are hash-partitioned into slices. A tile is a pair of slices, or a slice
paired with itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.llm.arrays import run_offsets, group_indices_by_key

SLICE_ROWS = 256

_ITEMS_AT_A_TIME = 8192
_TILE = ["bucket", "low_slice", "high_slice"]
PLACE_IN_TILE = [*_TILE, "slice"]


class Tile(NamedTuple):
    """Two row ranges of a batch to compare. If they are the same, each pair appears twice."""

    left: slice
    right: slice

    @property
    def rows(self) -> slice:
        """The row range covering both sides."""
        return slice(self.left.start, self.right.stop)

    def in_common(self, items: np.ndarray, item_rows: np.ndarray) -> np.ndarray:
        """Count the ``items`` shared by each (left, right) row pair. Items must be unique per row."""
        _, column, counts = np.unique(items, return_inverse=True, return_counts=True)
        is_shared = (counts > 1)[column]
        column = (np.cumsum(counts > 1) - 1)[column[is_shared]]
        row = item_rows[is_shared] - self.left.start
        n_left, n_right = (side.stop - side.start for side in self)
        intersection_sizes = np.zeros((n_left, n_right), np.int64)
        for _, entries in group_indices_by_key(column // _ITEMS_AT_A_TIME):
            columns = column[entries] % _ITEMS_AT_A_TIME
            incidence = np.zeros(
                (self.right.stop - self.left.start, columns.max() + 1), np.float32
            )
            incidence[row[entries], columns] = 1
            intersection_sizes += (incidence[:n_left] @ incidence[-n_right:].T).astype(
                np.int64
            )
        return intersection_sizes


def assign_tiles(members: DataFrame, id_col: str) -> DataFrame:
    """Replicate each member to its tiles, so each pair in a bucket is compared in exactly one tile.

    ``members`` must have ``bucket``, the ``settled`` flag, and the per-bucket member counts
    ``n_settled`` and ``n_open``. Pairs in which both members are ``settled`` are skipped.
    """

    def slice_count(count_col: str) -> Column:
        return F.ceil(F.col(count_col) / SLICE_ROWS).cast("int")

    def hash_to_slice(count_col: str) -> Column:
        return F.pmod(F.hash(id_col), slice_count(count_col))

    is_settled = F.col("settled")
    slice_id = F.when(
        is_settled, slice_count("n_open") + hash_to_slice("n_settled")
    ).otherwise(hash_to_slice("n_open"))
    n_partners = slice_count("n_open") + F.when(is_settled, 0).otherwise(
        slice_count("n_settled")
    )
    return (
        members.withColumn("slice", slice_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumn("low_slice", F.least("slice", "partner"))
        .withColumn("high_slice", F.greatest("slice", "partner"))
        .drop("partner", "settled", "n_settled", "n_open")
    )


def compare_tiles(
    tiled: DataFrame,
    compare: Callable[[pa.RecordBatch, list[Tile]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``compare`` on batches of complete tiles. ``tiled`` needs the ``PLACE_IN_TILE`` columns."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            if tiles := _split_into_tiles(batch):
                yield compare(batch, tiles)

    return (
        tiled.repartition(*_TILE)
        .sortWithinPartitions(*PLACE_IN_TILE)
        .mapInArrow(compare_partition, schema)
    )


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return run_offsets(*(batch[name].to_numpy() for name in _TILE))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align batches to tiles by buffering each batch's last tile, which may continue in the next."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*buffered, batch])
        last_tile_start = _tile_offsets(batch)[-2]
        yield batch[:last_tile_start]
        buffered = [batch[last_tile_start:]]
    yield from buffered


def _split_into_tiles(batch: pa.RecordBatch) -> list[Tile]:
    offsets = _tile_offsets(batch)
    starts, ends = offsets[:-1], offsets[1:]
    slice_ids, low, high = (
        batch[name].to_numpy() for name in ("slice", "low_slice", "high_slice")
    )
    side_sizes = [
        np.add.reduceat(slice_ids == side, starts).tolist() for side in (low, high)
    ]
    return [
        Tile(slice(start, start + n_left), slice(end - n_right, end))
        for start, end, n_left, n_right in zip(
            starts.tolist(), ends.tolist(), *side_sizes
        )
        if n_left and n_right
    ]
