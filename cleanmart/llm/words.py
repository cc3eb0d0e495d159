"""Split batches of texts into words and compute 64-bit fingerprints of words and word n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cleanmart.llm.arrays import (
    GOLDEN_RATIO_64,
    read_uint64_prefixes,
    mix64,
    lengths_to_offsets,
    raw_bytes,
    spans,
)

# Word delimiters: space, and tab through carriage return (0x09-0x0D).
WHITE_SPACE = " \t\n\x0b\x0c\r"


class WordSpans(NamedTuple):
    """Byte spans in ``data`` of the words in a batch of texts. ``offsets`` groups them by text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = read_uint64_prefixes(self.data, self.starts, self.lengths)
        hashes += self.lengths.view(np.uint64) * GOLDEN_RATIO_64
        long_idx = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_extra_chunks)
        chunk_offsets = 8 * spans(np.ones_like(long_idx), n_extra_chunks)
        chunks = read_uint64_prefixes(
            self.data,
            self.starts[word_idx] + chunk_offsets,
            self.lengths[word_idx] - chunk_offsets,
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(chunks ^ mix64(chunk_offsets)),
            lengths_to_offsets(n_extra_chunks)[:-1],
        )
        return mix64(hashes)


def split_words(texts: pa.Array, lower: bool = False) -> WordSpans:
    """Split texts on ``WHITE_SPACE``, lower-casing ASCII letters first if ``lower`` is set."""
    data, text_offsets = raw_bytes(texts)
    if lower:
        data = np.frombuffer(data.tobytes().lower(), np.uint8)
    return find_words(data, text_offsets, (data != 0x20) & (data - np.uint8(0x09) > 4))


def find_words(
    data: np.ndarray, text_offsets: np.ndarray, in_word: np.ndarray
) -> WordSpans:
    """Find the maximal runs of ``in_word`` bytes that do not cross a text boundary."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends - starts, np.searchsorted(starts, text_offsets))


def ngram_fingerprints(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the ``n`` word fingerprints starting at each position.

    Text boundaries are ignored; use ``ngram_starts`` to select the n-grams within a single text.
    """
    return mix64(
        _rolling_hash(np.concatenate([word_hashes, np.zeros(n - 1, np.uint64)]), n),
        seed=n,
    )


def ngram_starts(offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of n-grams that fit within one text, and per-text offsets."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    return spans(offsets[:-1], counts), lengths_to_offsets(counts)


def _rolling_hash(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute the rolling hash of every ``n`` consecutive words in O(log n) passes."""
    if n == 1:
        return word_hashes
    if n % 2:
        return (
            _rolling_hash(word_hashes, n - 1)[:-1] * GOLDEN_RATIO_64
            + word_hashes[n - 1 :]
        )
    half_hashes = _rolling_hash(word_hashes, n // 2)
    return (
        half_hashes[: -n // 2] * np.uint64(pow(int(GOLDEN_RATIO_64), n // 2, 2**64))
        + half_hashes[n // 2 :]
    )
