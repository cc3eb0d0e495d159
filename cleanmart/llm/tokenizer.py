"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

The library takes microseconds per word, even for words it has already seen. A byte-level tokenizer
never merges across certain boundaries, so texts are split there and each worker caches the ids of
the resulting fragments. Only cache misses go to the library, and the ids match its output exactly.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cleanmart.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    read_uint64_prefixes,
    lengths_to_offsets,
    raw_bytes,
    spans,
)
from cleanmart.llm.words import WHITE_SPACE

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Each worker caches up to 2 ** CACHE_BITS fragments, at 33 bytes each for a 16-bit vocabulary.
CACHE_BITS = 21

_KEY_BYTES = 15
_CACHED_IDS = 8
_PUNCTUATION = ".,"

EncodedBatch = tuple[np.ndarray, np.ndarray]


def default_tokenizer_path() -> str:
    """Return the path of the default byte-level tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None, end_id: int
) -> Callable[[pa.Array], EncodedBatch]:
    """Return a function that encodes texts as (ids, offsets), appending ``end_id`` to each text.

    The tokenizer definition is broadcast, so executors do not need the file. Each worker caches its
    encoder on the broadcast value to reuse it across tasks.
    """
    definition = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def encode(texts: pa.Array) -> EncodedBatch:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        ids, offsets = state["encoder"].encode(texts)
        return np.insert(ids.astype("<u4"), offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    return encode


class Encoder:
    """Caching batch encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str, cache_bits: int = CACHE_BITS) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _is_plain_byte_level(json.loads(definition))

        vocabulary = self._tokenizer.get_vocab()
        max_id = max(vocabulary.values())
        self._token_bytes = np.zeros(max_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

        self._shift = np.uint64(64 - cache_bits)
        self._keys = np.zeros((1 << cache_bits, 2), np.uint64)
        self._ids = np.zeros((1 << cache_bits, _CACHED_IDS), np.min_scalar_type(max_id))
        self._counts = np.zeros(1 << cache_bits, np.uint8)

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        if not self._may_cut:
            return self._by_library(texts.fill_null(""))
        data, text_offsets = raw_bytes(texts)
        split_points = _find_safe_split_points(data, text_offsets)
        starts = split_points[:-1]
        lengths = np.diff(split_points)

        # The cache key holds the fragment's bytes and length, so a hit is never a false positive.
        key_low = read_uint64_prefixes(data, starts, lengths)
        key_high = np.minimum(lengths, _KEY_BYTES + 1).view(np.uint64)
        long_idx = np.flatnonzero(lengths > 8)
        key_high[long_idx] |= read_uint64_prefixes(
            data, starts[long_idx] + 8, lengths[long_idx] - 8
        ) << np.uint64(8)
        slots = (
            (key_low + key_high * GOLDEN_RATIO_64) * GOLDEN_RATIO_64 >> self._shift
        ).view(np.int64)
        cached_keys = self._keys.take(slots, axis=0)
        misses = np.flatnonzero(
            (cached_keys[:, 0] != key_low) | (cached_keys[:, 1] != key_high)
        )

        # Only the first miss per slot can be cached. Its duplicates in this batch reuse its ids.
        _, first_idx, inverse = np.unique(
            slots[misses], return_index=True, return_inverse=True
        )
        to_cache = misses[first_idx]
        first_miss = misses[first_idx[inverse]]
        same_key = (key_low[first_miss] == key_low[misses]) & (
            key_high[first_miss] == key_high[misses]
        )
        is_duplicate = (
            same_key & (first_miss != misses) & (lengths[misses] <= _KEY_BYTES)
        )
        to_encode = misses[~is_duplicate]
        ids, id_offsets = self._encode_fragments(
            data, starts[to_encode], lengths[to_encode], text_offsets
        )

        id_buffer = np.concatenate([self._ids.take(slots, axis=0).ravel(), ids])
        counts = self._counts.take(slots).astype(np.int64)
        buffer_starts = np.arange(len(slots)) * _CACHED_IDS
        counts[to_encode] = np.diff(id_offsets)
        buffer_starts[to_encode] = len(slots) * _CACHED_IDS + id_offsets[:-1]
        for column in (counts, buffer_starts):
            column[misses[is_duplicate]] = column[first_miss[is_duplicate]]

        to_cache = to_cache[
            (lengths[to_cache] <= _KEY_BYTES) & (counts[to_cache] <= _CACHED_IDS)
        ]
        target_slots = slots[to_cache]
        self._keys[target_slots] = np.column_stack(
            [key_low[to_cache], key_high[to_cache]]
        )
        self._ids[target_slots] = id_buffer.take(
            buffer_starts[to_cache, None] + np.arange(_CACHED_IDS), mode="clip"
        )
        self._counts[target_slots] = counts[to_cache]

        offsets = lengths_to_offsets(counts)[
            np.searchsorted(split_points, text_offsets)
        ]
        return id_buffer.take(spans(buffer_starts, counts)), offsets

    def _encode_fragments(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        text_offsets: np.ndarray,
    ) -> EncodedBatch:
        """Encode fragments with the underlying tokenizer.

        To reduce calls, a fragment that starts with whitespace is appended to the previous fragment
        from the same text.
        """
        byte_offsets = lengths_to_offsets(lengths)
        text_idx = np.searchsorted(text_offsets, starts, side="right")
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (text_idx[1:] != text_idx[:-1]) | (data[starts[1:]] > 0x20)
        joined = binary_array(data[spans(starts, lengths)], byte_offsets[is_boundary])
        ids, _ = self._by_library(joined.cast(pa.string()))
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_offsets
        )

    def _by_library(self, texts: pa.Array) -> EncodedBatch:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        id_lists = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return (
            id_lists.values.to_numpy().astype(self._ids.dtype),
            id_lists.offsets.to_numpy(),
        )


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether ``_find_safe_split_points`` is valid for this tokenizer."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    delimiters = set(WHITE_SPACE + _PUNCTUATION)
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(definition["model"].get, unsupported_options))
        and not any(
            token["lstrip"] or token["rstrip"] or delimiters & set(token["content"])
            for token in definition["added_tokens"]
        )
    )


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte positions that no byte-level token crosses, including all text boundaries.

    It is safe to split before a space or line feed that follows non-whitespace, and before a full
    stop or comma that follows an ASCII letter or digit.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev3 = padded[:-3]
    prev2 = padded[1:-2]
    prev1 = padded[2:-1]
    # In UTF-8, every non-ASCII whitespace character starts with the byte C2, E1, E2 or E3.
    after_whitespace = (prev1 <= 0x20) | (prev2 == 0xC2) | (prev3 - np.uint8(0xE1) < 3)
    is_split_point = np.append(
        ((data == 0x20) | (data == 0x0A)) & ~after_whitespace, True
    )

    is_alphanumeric = np.zeros(256, bool)
    is_alphanumeric[list((string.ascii_letters + string.digits).encode())] = True
    punctuation_idx = np.flatnonzero(
        np.any([data == byte for byte in _PUNCTUATION.encode()], axis=0)
    )
    is_split_point[punctuation_idx] = is_alphanumeric[prev1[punctuation_idx]]
    is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point)
