"""String similarity scores from 0 to 100, based on the longest common subsequence (LCS).

Spark has no LCS function, and Levenshtein distance ranks pairs differently, so this is the only
expression that runs in Python. It uses the bit-parallel recurrence of Hyyrö, "Bit-Parallel
LCS-length Computation Revisited" (2004), vectorized over each Arrow batch.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cleanmart.functions.text import sort_words
from cleanmart.functions.values import ColumnOrName

_WORD_SIZES = (8, 16, 32, 64)
# Longer strings span several machine words (limbs), each reserving its top bit for the carry.
_LIMB_BITS = 63
# Vectorizing long pairs only pays off from _MIN_PAIRS pairs. The other limits bound memory usage.
_MIN_PAIRS = 256
_MAX_PAIRS = 4096
_MAX_CELLS = 4_000_000


def ratio(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return ``200 * LCS length / combined length``, measured in code points.

    Two empty strings score 100. The result is null if either input is null.
    """
    # Non-deterministic only to stop Spark evaluating the UDF twice, in a filter and a projection.
    return F.arrow_udf(pair_ratios, DoubleType()).asNondeterministic()(left, right)


def token_ratio(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the token sort ``ratio`` of two strings, which ignores word order and spacing."""
    return ratio(sort_words(left), sort_words(right))


class Scorer:
    """Scores one string against a fixed list of candidates in a single pass.

    The candidates' bit vectors are packed into one integer, with a guard bit after each to stop
    carry propagation.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        self._lengths = np.array([len(text) for text in texts], np.int64)
        self._starts = np.cumsum(self._lengths + 1) - self._lengths - 1
        self._bytes = int(np.sum(self._lengths + 1)) // 8 + 1
        self._positions: dict[str, int] = {}
        for start, text in zip(self._starts.tolist(), texts, strict=True):
            for position, char in enumerate(text, start):
                self._positions[char] = self._positions.get(char, 0) | 1 << position
        self._all_positions = sum(self._positions.values())

    def ratios(self, text: str) -> np.ndarray:
        """Return the ``ratio`` of ``text`` against each candidate."""
        state = self._all_positions
        for char in text:
            state = (
                _advance_lcs_state(state, self._positions.get(char, 0))
                & self._all_positions
            )
        lcs_bytes = (state ^ self._all_positions).to_bytes(self._bytes, "little")
        lcs_bits = np.unpackbits(np.frombuffer(lcs_bytes, np.uint8), bitorder="little")
        return _to_ratios(
            np.add.reduceat(lcs_bits, self._starts), self._lengths + len(text)
        )


def pair_ratios(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the ``ratio`` of each pair in an Arrow batch."""
    null_mask = pc.or_(left.is_null(), right.is_null()).to_numpy(zero_copy_only=False)
    left = left.fill_null("")
    right = right.fill_null("")
    length_buckets = np.searchsorted(
        _WORD_SIZES, np.maximum(_lengths(left), _lengths(right))
    )
    scores = np.zeros(len(left))
    for bucket in np.unique(length_buckets):
        indices = np.flatnonzero(length_buckets == bucket)
        left_texts = left.take(indices)
        right_texts = right.take(indices)
        if bucket < len(_WORD_SIZES):
            scores[indices] = _short_pair_ratios(
                left_texts, right_texts, _WORD_SIZES[bucket]
            )
        else:
            for start in range(0, len(indices), _MAX_PAIRS):
                chunk = slice(start, start + _MAX_PAIRS)
                scores[indices[chunk]] = _long_pair_ratios(
                    left_texts[chunk], right_texts[chunk]
                )
    return pa.array(scores, mask=null_mask)


def _long_pair_ratios(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Score long pairs with vectorized LCS, using several limbs per pair.

    Falls back to scoring pairs individually if the batch is too small or needs too much memory.
    """
    left_enc = left.dictionary_encode()
    right_enc = right.dictionary_encode()
    texts = left_enc.dictionary.to_pylist()
    alphabet = np.array(sorted(map(ord, set().union(*texts))), np.int32)
    width = int(max(_lengths(left).max(), _lengths(right).max()))
    symbols = len(alphabet) + 1
    limbs = width // _LIMB_BITS + 1
    if (
        len(left) < _MIN_PAIRS
        or max(limbs * len(texts) * symbols, width * len(left)) > _MAX_CELLS
    ):
        scorers = {text: Scorer([text]) for text in texts}
        pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
        return np.array(
            [scorers[left_str].ratios(right_str)[0] for left_str, right_str in pairs]
        )

    masks = np.zeros((limbs, len(texts) * symbols), np.uint64)
    offsets = np.arange(len(texts)) * symbols
    for pos, char_ids in enumerate(
        _encode_characters(left_enc.dictionary, width, alphabet)
    ):
        masks[pos // _LIMB_BITS, (offsets + char_ids)[char_ids > 0]] |= (
            1 << pos % _LIMB_BITS
        )
    left_offsets = offsets[left_enc.indices.to_numpy()]
    right_ids = right_enc.indices.to_numpy().astype(np.intp)
    states = np.full((limbs, len(left)), 2**_LIMB_BITS - 1, np.uint64)
    for char_ids in _encode_characters(right_enc.dictionary, width, alphabet):
        mask_indices = left_offsets + char_ids[right_ids]
        carry = 0
        for state, mask in zip(states, masks, strict=True):
            matched = state & mask.take(mask_indices)
            total = state + matched + carry
            carry = total >> _LIMB_BITS
            state[:] = (total | (state - matched)) & (2**_LIMB_BITS - 1)
    lcs_lengths = (_LIMB_BITS - np.bitwise_count(states)).sum(axis=0)
    return _to_ratios(lcs_lengths, _lengths(left) + _lengths(right))


def _encode_characters(texts: pa.Array, width: int, alphabet: np.ndarray) -> np.ndarray:
    """Encode characters as 1-based ``alphabet`` indices (0 if absent), one row per position."""
    code_points = _code_points(texts, width, padding=-1).T
    return np.where(
        np.isin(code_points, alphabet), np.searchsorted(alphabet, code_points) + 1, 0
    )


def _short_pair_ratios(left: pa.Array, right: pa.Array, word_bits: int) -> np.ndarray:
    """Score short pairs with vectorized LCS, using one machine word per pair."""
    dtype = np.dtype(f"<u{word_bits // 8}")
    left_points = _code_points(left, word_bits, padding=-1)
    state = np.full(len(left), np.iinfo(dtype).max, dtype)
    for right_points in _code_points(right, word_bits, padding=-2).T:
        matches = np.packbits(
            left_points == right_points[:, None], bitorder="little"
        ).view(dtype)
        state = _advance_lcs_state(state, matches)
    return _to_ratios(
        word_bits - np.bitwise_count(state), _lengths(left) + _lengths(right)
    )


def _advance_lcs_state(
    state: int | np.ndarray, matches: int | np.ndarray
) -> int | np.ndarray:
    """Advance the state by one character. Its number of zero bits is the current LCS length."""
    matched = state & matches
    return (state + matched) | (state - matched)


def _to_ratios(common: np.ndarray, total: np.ndarray) -> np.ndarray:
    return np.where(total == 0, 100.0, 200.0 * common / np.maximum(total, 1))


def _lengths(texts: pa.Array) -> np.ndarray:
    return pc.utf8_length(texts).to_numpy()


def _code_points(texts: pa.Array, width: int, padding: int) -> np.ndarray:
    code_points = (
        texts.to_numpy(zero_copy_only=False).astype(f"U{width}").view(np.int32)
    )
    in_bounds = np.arange(width) < _lengths(texts)[:, None]
    return np.where(in_bounds, code_points.reshape(-1, width), padding)
