"""Bloom filters over 64-bit hashes, split into shards that tasks can build independently.

All bits for a key are stored in one 64-bit word, so a probe needs one memory access (Putze, Sanders
and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.llm.arrays import mix64, lengths_to_offsets

# These settings give a false positive rate of about 1 in 80.
BITS_PER_KEY = 12
_BITS_SET_PER_KEY = 5

_CHUNK_BYTES = 8 << 20


class ShardedArray(NamedTuple):
    """Concatenated per-shard arrays and their offsets."""

    values: np.ndarray
    offsets: np.ndarray


def get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return each key's shard id by range-partitioning the unsigned keys in ascending order."""
    return ((keys >> np.uint64(33)) * np.uint64(shards) >> np.uint64(31)).view(np.int64)


def build_filter(keys: np.ndarray) -> np.ndarray:
    """Build the Bloom filter for one shard as an array of 64-bit words."""
    words = np.zeros(max(len(keys) * BITS_PER_KEY // 64, 1), np.uint64)
    word_indices, masks = _word_and_bits(keys, np.int64(len(words)))
    np.bitwise_or.at(words, word_indices, masks)
    return words


def may_contain(
    bloom: ShardedArray, shard_ids: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return whether each key may be in its shard. There are no false negatives."""
    if not len(bloom.values):
        return np.zeros(len(keys), bool)
    shard_sizes = np.diff(bloom.offsets)[shard_ids]
    word_indices, masks = _word_and_bits(keys, shard_sizes)
    words = bloom.values.take(bloom.offsets[shard_ids] + word_indices, mode="clip")
    return (words & masks == masks) & (shard_sizes > 0)


@contextmanager
def broadcast_column(
    table: DataFrame, column: str, shards: int, dtype: type = np.uint64
) -> Iterator[Callable[[], ShardedArray]]:
    """Broadcast a binary ``column`` for the duration of a ``with`` block and yield its loader.

    ``table`` must be materialised, with one row per ``shard``. The data is broadcast in chunks, so
    the driver never holds all of it. Workers call the loader to get the full array. The caller must
    ensure that it fits in worker memory.
    """
    shard_sizes = np.zeros(shards, np.int64)
    for shard, size in table.select("shard", F.octet_length(column)).collect():
        shard_sizes[shard] = size
    offsets = lengths_to_offsets(shard_sizes)
    chunk_offsets = np.arange(0, offsets[-1], _CHUNK_BYTES)
    start_shards = np.unique(np.searchsorted(offsets[1:], chunk_offsets)).tolist()

    sc, chunks = table.sparkSession.sparkContext, []
    for start, end in zip(start_shards, [*start_shards[1:], shards]):
        rows = (
            table.filter(F.col("shard").between(start, end - 1))
            .select("shard", column)
            .collect()
        )
        payload = b"".join(row[column] for row in sorted(rows))
        chunks.append((slice(offsets[start], offsets[end]), sc.broadcast([payload])))
    cache = sc.broadcast([])

    def load() -> ShardedArray:
        if not cache.value:
            data = np.empty(offsets[-1], np.uint8)
            for span, chunk in chunks:
                data[span] = np.frombuffer(chunk.value[0], np.uint8)
                # Replace the chunk with a view so that the worker holds only one copy of its bytes.
                chunk.value[0] = data[span]
            cache.value.append(
                ShardedArray(data.view(dtype), offsets // np.dtype(dtype).itemsize)
            )
        return cache.value[0]

    try:
        yield load
    finally:
        for broadcast in [cache, *(chunk for _, chunk in chunks)]:
            broadcast.destroy()


def _word_and_bits(
    keys: np.ndarray, num_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys)
    masks = np.zeros(len(keys), np.uint64)
    for _ in range(_BITS_SET_PER_KEY):
        masks |= np.uint64(1) << (hashes & np.uint64(63))
        hashes >>= np.uint64(6)
    return hashes.view(np.int64) * num_words >> (64 - 6 * _BITS_SET_PER_KEY), masks
