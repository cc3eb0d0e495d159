"""Cluster near-duplicate embeddings by cosine similarity using spherical-cap filters.

Identical vectors are first deduplicated into one weighted vector. Each is list-decoded to every
filter whose threshold it exceeds. Vectors that share a filter are candidate pairs, and their cosine
similarity is computed in double precision. A pair is counted only in its lowest shared filter.
Pairs are never shuffled: each task returns per-vector counts and a spanning forest, so the output
for a large cluster of near-duplicates is proportional to its number of tiles.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.checkpoints import with_scratch_scope, scratch_table
from cleanmart.llm.arrays import spans
from cleanmart.llm.components import find_local_components, find_connected_components
from cleanmart.llm.product_codes import ProductCodes, design_codes, assign_filters
from cleanmart.llm.tiles import Tile, compare_tiles, assign_tiles
from cleanmart.operators.skew import lookup

THRESHOLD = 0.93
# Probability that a pair exactly at the threshold shares no filter. It drops steeply for more
# similar pairs.
MISS_RATE = 1e-4

_DECODE_ROWS = 1024
# Most tiles are too small to justify the overhead of a separate matrix multiplication.
_SMALL_TILE_ROWS = 6
_SMALL_TILES_PER_BATCH = 256


@with_scratch_scope("near-embeddings")
def near_duplicate_embeddings(
    embeddings: DataFrame, threshold: float = THRESHOLD, miss_rate: float = MISS_RATE
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity >= ``threshold``.

    Returns each row's ``vec_id``, ``n_links`` (number of other rows linked directly),
    ``component_id`` (lowest id in its connected component) and ``kept``. A row has no links if its
    id or label is null, or its vector is null, empty, zero, or contains a null or non-finite value.
    Vectors of different lengths are never linked. Duplicate rows link to each other, and rows with
    the same id belong to the same component. Other columns are ignored, and empty input returns no
    rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    content = F.to_json(F.struct("label", "embedding"))
    keyed_df = embeddings.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.when(_is_valid_embedding(), F.unhex(F.md5(content))).alias("key"),
        F.xxhash64("label", F.size("embedding")).alias("kind"),
        "embedding",
    )
    vectors_df = scratch_table(keyed_df, "vectors")
    distinct_df = scratch_table(
        vectors_df.filter("key IS NOT NULL")
        .groupBy("key", "kind", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    candidates_df = _assign_to_filters(distinct_df, threshold, miss_rate)
    verified_df = scratch_table(
        _verify_candidates(candidates_df, threshold), "verified"
    )

    neighbor_counts_df = verified_df.groupBy("node").agg(
        F.sum("partners").alias("partners")
    )
    n_links = F.coalesce("partners", F.lit(0)) + F.col("copies") - 1
    key_degrees_df = distinct_df.join(neighbor_counts_df, "node", "left").select(
        "key", "first_id", n_links.alias("n")
    )
    degrees_df = lookup(
        vectors_df.select("vec_id", "key"), key_degrees_df.filter("n > 0"), "key"
    )
    degrees_df = scratch_table(degrees_df.drop("key"), "counted")
    edges_df = verified_df.select("first_id", "reaches").union(
        degrees_df.select("vec_id", "first_id")
    )
    components = find_connected_components(edges_df).project("component", vec_id="node")
    component_id = F.coalesce("component", "vec_id")
    return lookup(degrees_df, components, "vec_id").select(
        "vec_id",
        F.coalesce("n", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & is_nonzero
    )


def _to_matrix(embeddings: pa.Array, dimensions: int = 0) -> np.ndarray:
    """Convert the vectors to a zero-padded matrix with one row per vector.

    Each row is scaled by a power of two to avoid overflow or underflow when squaring.
    """
    lengths = pc.list_value_length(embeddings).to_numpy()
    value_mask = np.arange(max(dimensions, lengths.max())) < lengths[:, None]
    matrix = np.zeros(value_mask.shape)
    matrix[value_mask] = embeddings.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _assign_to_filters(
    distinct_df: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    """Return one row per vector and shared filter.

    Filters with a single member are dropped before the embeddings are joined back.
    """
    group_stats_df = distinct_df.groupBy("kind").agg(
        F.count("*"), F.max(F.size("embedding"))
    )
    max_group_size, dimensions = (
        group_stats_df.toDF("kind", "n", "size").agg(F.max("n"), F.max("size")).first()
    )
    dimensions = max(dimensions or 0, 2)
    codes = design_codes(dimensions, max_group_size or 0, threshold, miss_rate)
    broadcast_codes = distinct_df.sparkSession.sparkContext.broadcast(tuple(codes))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for start in range(0, len(input_batch), _DECODE_ROWS):
                batch = input_batch.slice(start, _DECODE_ROWS)
                vectors = _to_matrix(batch["embedding"], dimensions)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                row_idx, keys = assign_filters(
                    ProductCodes(*broadcast_codes.value), vectors
                )
                buckets = keys.view(np.int64) ^ batch["kind"].to_numpy()[row_idx]
                yield pa.record_batch(
                    {"node": batch["node"].take(row_idx), "bucket": buckets}
                )

    vectors_df = distinct_df.select("node", "kind", "embedding")
    filters_df = scratch_table(
        vectors_df.mapInArrow(decode, "node bigint, bucket bigint"), "filters"
    )
    bucket_sizes_df = (
        filters_df.groupBy("bucket")
        .agg(F.count("*").alias("n_open"))
        .filter("n_open > 1")
    )
    return (
        lookup(filters_df, bucket_sizes_df, "bucket", "inner")
        .groupBy("node")
        .agg(F.collect_set(F.struct("bucket", "n_open")).alias("shared"))
        .join(distinct_df.drop("key"), "node")
        .select("*", F.col("shared.bucket").alias("buckets"), F.inline("shared"))
        .withColumns({"settled": F.lit(False), "n_settled": F.lit(0)})
        .drop("shared")
    )


def _verify_candidates(candidates_df: DataFrame, threshold: float) -> DataFrame:
    """Verify candidate pairs by cosine similarity, returning one row per batch and linked vector.

    ``partners`` is the vector's neighbor count in that batch, and ``reaches`` is the id of its
    local component root.
    """

    def compare(batch: pa.RecordBatch, tiles: list[Tile]) -> pa.RecordBatch:
        node, first_id, copies, kind, bucket = (
            batch[name].to_numpy()
            for name in ("node", "first_id", "copies", "kind", "bucket")
        )
        vectors = _to_matrix(batch["embedding"])
        norms = np.linalg.norm(vectors, axis=1)
        bucket_ids = batch["buckets"].flatten().to_numpy()
        parent_idx = pc.list_parent_indices(batch["buckets"]).to_numpy()
        is_earlier = bucket_ids < bucket[parent_idx]
        bucket_ids = bucket_ids[is_earlier]
        parent_idx = parent_idx[is_earlier]
        offsets = np.searchsorted(parent_idx, np.arange(len(batch) + 1))

        unique_nodes, first_idx, node_idx = np.unique(
            node, return_index=True, return_inverse=True
        )
        pairs = [np.empty((2, 0), np.int64)]
        small_tiles = []
        for tile in tiles:
            left, right = tile
            if right.stop - left.start <= _SMALL_TILE_ROWS:
                small_tiles.append(tile)
                continue
            cosines = (
                vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            )
            is_match = np.triu(cosines >= threshold, left.start - right.start + 1)
            if is_match.any():
                entries = slice(offsets[left.start], offsets[right.stop])
                is_match &= (
                    tile.in_common(bucket_ids[entries], parent_idx[entries]) == 0
                )
                is_match &= kind[left, None] == kind[right]
                pairs.append(
                    np.add(np.nonzero(is_match), [[left.start], [right.start]])
                )
        for a, b in map(
            _enumerate_tile_pairs,
            itertools.batched(small_tiles, _SMALL_TILES_PER_BATCH),
        ):
            cosines = np.vecdot(vectors[a], vectors[b]) / (norms[a] * norms[b])
            similar_pairs = np.stack([a, b])[
                :, (cosines >= threshold) & (kind[a] == kind[b])
            ]
            pairs.append(
                _drop_already_compared_pairs(similar_pairs, bucket_ids, offsets)
            )
        a, b = np.concatenate(pairs, axis=1)

        neighbor_counts = np.zeros(len(unique_nodes), np.int64)
        np.add.at(neighbor_counts, node_idx[a], copies[b])
        np.add.at(neighbor_counts, node_idx[b], copies[a])
        roots = find_local_components(node_idx[a], node_idx[b], len(unique_nodes))
        columns = [
            unique_nodes,
            first_id[first_idx],
            neighbor_counts,
            first_id[first_idx[roots]],
        ]
        names = ["node", "first_id", "partners", "reaches"]
        return pa.record_batch(columns, names).filter(neighbor_counts > 0)

    schema = "node bigint, first_id bigint, partners bigint, reaches bigint"
    return compare_tiles(assign_tiles(candidates_df, "node"), compare, schema)


def _enumerate_tile_pairs(tiles: Sequence[Tile]) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and higher row index of every candidate pair in ``tiles``."""
    bounds = [
        (left.start, left.stop - left.start, right.start, right.stop)
        for left, right in tiles
    ]
    starts, lengths, right_starts, right_stops = np.array(bounds).T
    left_idx = spans(starts, lengths)
    first_right_idx = np.maximum(np.repeat(right_starts, lengths), left_idx + 1)
    pair_counts = np.repeat(right_stops, lengths) - first_right_idx
    return np.repeat(left_idx, pair_counts), spans(first_right_idx, pair_counts)


def _drop_already_compared_pairs(
    pairs: np.ndarray, earlier_buckets: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Drop the ``pairs`` whose two rows have any of their ``earlier_buckets`` in common."""
    row_idx = pairs.ravel()
    lengths = offsets[row_idx + 1] - offsets[row_idx]
    buckets, bucket_idx = np.unique(
        earlier_buckets[spans(offsets[row_idx], lengths)], return_inverse=True
    )
    pair_idx = np.repeat(np.tile(np.arange(pairs.shape[1]), 2), lengths)
    entries, counts = np.unique(
        pair_idx * len(buckets) + bucket_idx, return_counts=True
    )
    return np.delete(pairs, entries[counts > 1] // len(buckets), axis=1)
