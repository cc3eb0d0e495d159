"""Similarity join for two large tables that shuffles texts instead of their signatures.

A name has hundreds of signatures but can only match names of about a dozen lengths. Texts are
therefore grouped into tiles, one per pair of length bands, and large bands are split into slices.
Signatures and candidate pairs stay local to each tile's task, which emits only the matches.
Each slice is replicated to many tiles, so it is compressed once and shuffled as blocks, not rows.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cleanmart.functions.tile_matching import find_tile_matches
from cleanmart.operators.candidates import PreparedTexts
from cleanmart.sources.tables import literal_table

# Approximate maximum number of characters on each side of a tile. Bounds task memory.
TILE_CHARACTERS = 6_000_000
TASKS_PER_CORE = 2

# Per-row overhead, in characters, added to each text's length.
_ROW_CHARACTERS = 8
# Each length below 64 has its own band. From 64 up, each power-of-two range has eight bands.
_BAND = (
    "IF(length < 64, length, length - length % shiftleft(1L, length(bin(length)) - 4))"
)
_GRID = "left_band bigint, right_band bigint, left_slices int, right_slices int"
_TILE = ["left_band", "right_band", "left_slice", "right_slice"]
_BLOCK_FORMAT = {
    "compression": "zstd",
    "column_encoding": {"id": "DELTA_BINARY_PACKED", "text": "DELTA_LENGTH_BYTE_ARRAY"},
    "use_dictionary": False,
    "write_statistics": False,
    "store_schema": False,
}


def find_matches_by_tile(
    left_texts: PreparedTexts, right_texts: PreparedTexts, cutoff: float
) -> DataFrame:
    """Return ``(left_id, right_id, score)`` for all matches. A self-join returns each pair once."""
    spark = left_texts.table.df.sparkSession
    is_self_join = left_texts is right_texts
    left_bands = _collect_length_bands(left_texts)
    right_bands = left_bands if is_self_join else _collect_length_bands(right_texts)
    band_pairs = [
        (left, right)
        for left, right in itertools.product(left_bands, right_bands)
        if _may_match(left, right, cutoff)
        and not (is_self_join and left.band < right.band)
    ]
    grid_rows = [
        (left.band, right.band, _slices(left), _slices(right))
        for left, right in band_pairs
    ]
    grid = F.broadcast(literal_table(spark, grid_rows, _GRID))
    shuffle_size = sum(
        left.size * _slices(right) + right.size * _slices(left)
        for left, right in band_pairs
    )
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = max(
        TASKS_PER_CORE * num_cores,
        min(shuffle_size // TILE_CHARACTERS, left_texts.table.rows),
    )

    def match_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        left = _decompress_blocks(tile, is_right=False)
        is_diagonal = is_self_join and tile["diagonal"][0].as_py()
        right = left if is_diagonal else _decompress_blocks(tile, is_right=True)
        if left and right:
            yield from find_tile_matches(left, right, cutoff, is_diagonal)

    left_blocks = _replicate_blocks(
        _build_blocks(left_texts, left_bands), grid, "left", "right"
    )
    blocks = left_blocks.union(
        _replicate_blocks(
            _build_blocks(right_texts, right_bands), grid, "right", "left"
        )
    )
    if is_self_join:
        # Compare each pair of slices in a band only once. Diagonal tiles need only the left side.
        blocks = blocks.filter("NOT mirrored AND NOT (diagonal AND is_right)")
    tiles = blocks.repartition(num_partitions, "tile").groupBy("tile")
    return tiles.applyInArrow(
        match_tile, "left_id bigint, right_id bigint, score double"
    ).distinct()


def _collect_length_bands(texts: PreparedTexts) -> list[Row]:
    """Collect each band's length range and size. There are at most a few hundred bands."""
    return (
        texts.table.df.groupBy(F.expr(_BAND).alias("band"))
        .agg(
            F.min("length").alias("shortest"),
            F.max("length").alias("longest"),
            F.sum(F.col("length") + _ROW_CHARACTERS).alias("size"),
        )
        .collect()
    )


def _may_match(left: Row, right: Row, cutoff: float) -> bool:
    shorter = min(left.longest, right.longest)
    longer = max(left.shortest, right.shortest)
    return 200 * shorter >= math.floor(cutoff) * (shorter + longer)


def _slices(band: Row) -> int:
    return math.ceil(band.size / TILE_CHARACTERS)


def _build_blocks(texts: PreparedTexts, bands: list[Row]) -> DataFrame:
    """Hash each text's ID to a slice of its band and compress each slice into a few blocks."""
    df = texts.table.df
    slice_counts = [(band.band, _slices(band)) for band in bands]
    slice_counts_df = F.broadcast(
        literal_table(df.sparkSession, slice_counts, "band bigint, slices int")
    )
    return (
        df.select("id", "text", F.expr(_BAND).alias("band"))
        .join(slice_counts_df, "band")
        .select(
            "band", F.pmod(F.hash("id"), F.col("slices")).alias("slice"), "id", "text"
        )
        .sortWithinPartitions("band", "slice", "id")
        .mapInArrow(_compress_blocks, "band bigint, slice int, block binary")
    )


def _compress_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode one Parquet block per slice in each batch. Input must be sorted by band and slice."""
    for batch in batches:
        table, blocks = pa.table(batch), []
        groups = table.group_by(["band", "slice"], use_threads=False).aggregate(
            [("id", "count")]
        )
        groups = groups.sort_by([("band", "ascending"), ("slice", "ascending")])
        offsets = itertools.accumulate(groups["id_count"].to_pylist(), initial=0)
        for start, end in itertools.pairwise(offsets):
            sink = pa.BufferOutputStream()
            pq.write_table(
                table.select(["id", "text"])[start:end], sink, **_BLOCK_FORMAT
            )
            blocks.append(sink.getvalue().to_pybytes())
        compressed = groups.select(["band", "slice"]).append_column(
            "block", pa.array(blocks, "binary")
        )
        yield from compressed.to_batches()


def _decompress_blocks(tile: pa.Table, is_right: bool) -> pa.Table | None:
    """Decode ``id`` and ``text`` for one side of a tile, or return None if that side is empty."""
    blocks = tile["block"].filter(tile["is_right"].to_numpy() == is_right)
    files = [pq.ParquetFile(pa.BufferReader(block.as_buffer())) for block in blocks]
    return (
        pa.concat_tables(file.read(use_threads=False) for file in files)
        if files
        else None
    )


def _replicate_blocks(
    blocks: DataFrame, grid: DataFrame, own: str, other: str
) -> DataFrame:
    """Replicate each block once for every slice on the other side that it could match."""
    return (
        blocks.toDF(f"{own}_band", f"{own}_slice", "block")
        .join(grid, f"{own}_band")
        .withColumn(
            f"{other}_slice",
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_slices") - 1)),
        )
        .select(
            F.xxhash64(*_TILE).alias("tile"),
            F.expr("left_band = right_band AND left_slice = right_slice").alias(
                "diagonal"
            ),
            F.expr("left_band = right_band AND left_slice > right_slice").alias(
                "mirrored"
            ),
            F.lit(own == "right").alias("is_right"),
            "block",
        )
    )
