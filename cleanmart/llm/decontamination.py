"""Detect exact or approximate benchmark contamination in documents using q-gram filtering.

Texts are normalized by lowercasing and collapsing each run of non-alphanumeric characters to one
space. A document is contaminated if it contains a *window* of a benchmark item within the maximum
edit distance.

By the q-gram lemma, a window of n characters that matches with k edits shares at least
n + 1 - q (k + 1) q-grams with the document, on at most k + 1 adjacent diagonals. Shared q-grams
are counted in overlapping diagonal bands, as in Rasmussen, Stoye and Myers, "Efficient q-Gram
Filters for Finding All Epsilon-Matches over a Given Length" (2006). Only bands that meet the bound
are aligned, which produces no false negatives. The search itself never shuffles the documents.
"""

from __future__ import annotations

import functools
import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.checkpoints import scratch_table
from cleanmart.functions.values import unique_column_name
from cleanmart.llm import arrays
from cleanmart.llm.corpus import select_id_and_text, text_or_empty
from cleanmart.operators.ordering import running_total, union_sources
from cleanmart.operators.skew import lookup

Q = 8
# The benchmark is indexed and broadcast in blocks of about this many characters (60 bytes each).
BLOCK_CHARS = 2_000_000
# Batch sizes within a task: q-gram hits to count (approximate) and windows to align.
HITS_PER_STEP = 1 << 20
ALIGNMENTS_PER_STEP = 4096

MATCHES_SCHEMA = "array<struct<item_id: bigint, edits: int>>"
_SPACE = ord(" ")


@dataclass(frozen=True)
class MatchRule:
    """Sliding window and edit distance settings for matching benchmark items.

    Windows of ``window`` characters start every ``stride`` characters, with a final window aligned
    to the end of the item. A shorter item is a single window. Items shorter than ``min_chars`` are
    skipped because they are too short to indicate contamination.
    """

    window: int = 100
    stride: int = 20
    error_rate: float = 0.1
    min_chars: int = 20

    def __post_init__(self) -> None:
        if not Q <= self.min_chars <= self.window or self.stride < 1:
            raise ValueError(f"Need {Q} <= min_chars <= window, and a positive stride")
        if not 0 <= self.error_rate < 1 / Q:
            raise ValueError(f"The error rate must be below 1/{Q}")

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the edits ``error_rate`` allows in a window, capped so one q-gram stays intact."""
        return np.minimum(
            np.floor(length * self.error_rate + 1e-9), length // Q - 1
        ).astype(int)


class _QGramIndex(NamedTuple):
    """The concatenated characters of a block of items, with their q-grams indexed by hash slot."""

    item_ids: pa.Array
    chars: np.ndarray
    offsets: np.ndarray
    slot_offsets: np.ndarray
    occupied: np.ndarray
    gram_items: np.ndarray
    gram_places: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return each row's ``doc_id`` and its benchmark ``matches``.

    A match holds the item id and the lowest edit distance among that item's windows.

    ``benchmark`` must have ``item_id`` and ``text`` columns. On either side, texts that are null,
    empty or too short never match, and long texts are not truncated. Ids are passed through, so
    they may be null or duplicated; duplicate items are reported once. Other columns are ignored.
    Empty ``docs`` returns no rows, and an empty benchmark returns no matches.
    """
    matched_df, matches_col = _with_matches(
        select_id_and_text(docs), benchmark, rule, block_chars
    )
    return matched_df.select(
        "doc_id", F.array_sort(F.array_distinct(matches_col)).alias("matches")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, preserving all columns."""
    matched_df, matches_col = _with_matches(docs, benchmark, rule, block_chars)
    return matched_df.filter(F.size(matches_col) == 0).drop(matches_col)


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule, block_chars: int
) -> tuple[DataFrame, str]:
    """Add a matches column to ``docs`` and return the DataFrame and the column name.

    Scans ``docs`` once per benchmark block so that a worker holds only one index at a time. Every
    scan except the last checkpoints only its matches, keyed by a digest of the text.
    """
    matches_col, digest_col, previous_col = (
        unique_column_name(docs, name) for name in ("matches", "digest", "earlier")
    )
    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias(digest_col)
    indexes = (
        _build_index(block, rule)
        for block in _iter_benchmark_blocks(benchmark, block_chars)
    )
    matches = _make_search_udf(docs, next(indexes), rule)(text_or_empty())
    checkpoints = []
    for index in indexes:
        checkpoints.append(
            scratch_table(
                docs.select(digest, F.explode(matches).alias(matches_col)), "matches"
            )
        )
        matches = _make_search_udf(docs, index, rule)(text_or_empty())
    if not checkpoints:
        return docs.withColumn(matches_col, matches), matches_col

    previous_df = (
        union_sources(*checkpoints)
        .groupBy(digest_col)
        .agg(F.collect_set(matches_col).alias(previous_col))
    )
    joined_df = lookup(docs.select("*", digest), previous_df, digest_col)
    all_matches = F.concat(
        F.coalesce(previous_col, F.array().cast(MATCHES_SCHEMA)), matches
    )
    return (
        joined_df.withColumn(matches_col, all_matches).drop(digest_col, previous_col),
        matches_col,
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[pa.Table]:
    """Yield benchmark items in blocks that may exceed ``block_chars`` by less than one item."""
    items_df = benchmark.select(F.col("item_id").cast("bigint"), "text").filter(
        F.length("text") > 0
    )
    total_chars = items_df.agg(F.sum(F.length("text"))).first()[0] or 0
    if total_chars <= block_chars:
        yield items_df.toArrow()
        return
    cumulative_df = running_total(
        items_df, ["item_id", "text"], F.length("text"), "end"
    )
    blocks_df = cumulative_df.withColumn("block", F.ceil(F.col("end") / block_chars))
    blocks_df = scratch_table(blocks_df, "items")
    for block in range(1, math.ceil(total_chars / block_chars) + 1):
        yield blocks_df.filter(F.col("block") == block).toArrow()


def _build_index(items: pa.Table, rule: MatchRule) -> _QGramIndex:
    chars, offsets = _normalize(
        items["text"].combine_chunks(), _build_normalization_table()
    )
    lengths = np.diff(offsets)
    gram_counts = np.where(lengths >= rule.min_chars, lengths - Q + 1, 0)
    item_idx = np.repeat(np.arange(len(gram_counts), dtype=np.int32), gram_counts)
    positions = arrays.spans(offsets[:-1], gram_counts)

    slot_count = 1 << max(20, (4 * len(positions)).bit_length())
    slots = _gram_slots(chars, slot_count)[positions]
    order = np.argsort(slots, kind="stable")
    slot_sizes = np.bincount(slots, minlength=slot_count)
    return _QGramIndex(
        items["item_id"].combine_chunks(),
        chars,
        offsets,
        arrays.lengths_to_offsets(slot_sizes).astype(np.int32),
        slot_sizes > 0,
        item_idx[order],
        (positions - offsets[item_idx])[order].astype(np.int32),
    )


def _make_search_udf(
    docs: DataFrame, index: _QGramIndex, rule: MatchRule
) -> Callable[..., Column]:
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (tuple(index), _build_normalization_table())
    )

    def search(texts: pa.Array) -> pa.Array:
        index_fields, normalization_table = broadcast.value
        return _search(
            _QGramIndex(*index_fields), rule, *_normalize(texts, normalization_table)
        )

    return arrays.make_text_udf(search, MATCHES_SCHEMA)


@functools.cache
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table that lowercases alphanumeric code points and maps others to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    alphanumeric = code_points[np.strings.isalnum(code_points.view("<U1"))]
    table = np.full(len(code_points), _SPACE, np.int32)
    table[alphanumeric] = [
        ord(chr(code_point).lower()[0]) for code_point in alphanumeric.tolist()
    ]
    return table


def _normalize(
    texts: pa.Array, normalization_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return normalized code points, with spaces collapsed and trimmed, and per-text offsets."""
    texts = texts.fill_null("")
    offsets = arrays.lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    chars = normalization_table.take(
        np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<i4")
    )
    in_word = np.append(chars != _SPACE, False)
    after_word = np.append(False, in_word[:-1])
    after_word[offsets] = False
    keep_idx = np.flatnonzero(in_word | after_word)
    chars = chars.take(keep_idx)
    offsets = np.searchsorted(keep_idx, offsets)
    last_idx = offsets[1:][np.diff(offsets) > 0] - 1
    trailing_spaces = last_idx[chars[last_idx] == _SPACE]
    return np.delete(chars, trailing_spaces), offsets - np.searchsorted(
        trailing_spaces, offsets
    )


def _gram_slots(chars: np.ndarray, slot_count: int) -> np.ndarray:
    """Hash the q-gram at each position to a slot. Collisions can only increase hit counts."""
    codes = np.append((chars ^ chars >> 8).astype(np.uint8), np.zeros(Q, np.uint8))
    hashes = np.ndarray(len(chars), "<u8", codes, strides=(1,)) * arrays.GOLDEN_RATIO_64
    return (hashes >> np.uint64(65 - slot_count.bit_length())).view(np.int64)


def _search(
    index: _QGramIndex, rule: MatchRule, chars: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Return each text's matches in the ``MATCHES_SCHEMA`` format."""
    results = [np.empty((0, 3), np.int64)]
    for text_idx, item_idx, band_starts in _find_candidate_bands(
        index, rule, chars, offsets
    ):
        item_lengths = np.diff(index.offsets)[item_idx]
        max_starts = np.maximum(item_lengths - rule.window, 0)
        window_counts = -(-max_starts // rule.stride) + 1
        ends = np.cumsum(window_counts)
        for batch_start in range(0, window_counts.sum(), ALIGNMENTS_PER_STEP):
            window_idx = np.arange(
                batch_start, min(batch_start + ALIGNMENTS_PER_STEP, ends[-1])
            )
            band_idx = np.searchsorted(ends, window_idx, side="right")
            starts = np.minimum(
                (window_idx - ends[band_idx] + window_counts[band_idx]) * rule.stride,
                max_starts[band_idx],
            )
            lengths = np.minimum(item_lengths[band_idx], rule.window)
            windows = _extract_padded_windows(
                index.chars, index.offsets, item_idx[band_idx], starts, rule.window, -1
            )
            region_length = rule.window + 2 * _band_step(rule)
            regions = _extract_padded_windows(
                chars,
                offsets,
                text_idx[band_idx],
                band_starts[band_idx] + starts,
                region_length,
                -2,
            )
            edits = _banded_edit_distance(windows, lengths, regions)
            results.append(
                np.column_stack([text_idx[band_idx], item_idx[band_idx], edits])[
                    edits <= rule.budget(lengths)
                ]
            )

    text_idx, item_idx, edits = np.unique(np.concatenate(results), axis=0).T
    best_idx = arrays.run_offsets(text_idx, item_idx)[:-1]
    matches = arrays.struct_array(
        item_id=index.item_ids.take(item_idx[best_idx]),
        edits=edits[best_idx].astype(np.int32),
    )
    return arrays.list_array(
        matches, np.searchsorted(text_idx[best_idx], np.arange(len(offsets)))
    )


def _band_step(rule: MatchRule) -> int:
    """Return the band stride. Bands are two strides wide, so one covers all of a match's diagonals."""
    return int(rule.budget(rule.window)) + 1


def _find_candidate_bands(
    index: _QGramIndex, rule: MatchRule, chars: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the text index, item index and lowest diagonal of bands with enough q-gram hits."""
    slots = _gram_slots(chars, len(index.occupied))
    positions = np.flatnonzero(index.occupied.take(slots))
    slots = slots[positions]
    slot_starts = index.slot_offsets[slots]
    hit_counts = index.slot_offsets[slots + 1] - slot_starts

    item_lengths = np.diff(index.offsets)
    window_lengths = np.minimum(item_lengths, rule.window)
    min_hits = window_lengths + 1 - Q * (rule.budget(window_lengths) + 1)
    # Map all texts onto one axis, with enough padding that no band spans two texts.
    step = _band_step(rule)
    padding = item_lengths.max(initial=0) + 4 * step
    padded_offsets = offsets + padding * np.arange(1, len(offsets) + 1)
    padded_positions = positions + padding * (
        arrays.offsets_to_run_ids(np.searchsorted(positions, offsets)) + 1
    )
    cells_per_item = padded_offsets[-1] // step + 2

    batch_offsets = arrays.run_offsets(np.cumsum(hit_counts) // HITS_PER_STEP)
    for start, end in zip(batch_offsets, batch_offsets[1:]):
        # Overlap batches by the maximum match length so one batch has all of a match's q-grams.
        batch = slice(
            start, np.searchsorted(positions, positions[end - 1] + rule.window + step)
        )
        gram_idx = arrays.spans(slot_starts[batch], hit_counts[batch])
        diagonals = (
            np.repeat(padded_positions[batch], hit_counts[batch])
            - index.gram_places[gram_idx]
        )
        cells = np.sort(index.gram_items[gram_idx] * cells_per_item + diagonals // step)
        runs = arrays.run_offsets(cells)
        cells, cell_hits = cells[runs[:-1]], np.diff(runs)

        # A band spans two adjacent cells, either of which may have no hits.
        band_hits = cell_hits + np.append(
            np.where(np.diff(cells) == 1, cell_hits[1:], 0), 0
        )
        thresholds = min_hits[cells // cells_per_item]
        bands = np.union1d(
            cells[band_hits >= thresholds], cells[cell_hits >= thresholds] - 1
        )
        item_idx, cell_idx = np.divmod(bands, cells_per_item)
        text_idx = (
            np.searchsorted(padded_offsets - padding, cell_idx * step, side="right") - 1
        )
        yield text_idx, item_idx, cell_idx * step - padded_offsets[text_idx]


def _extract_padded_windows(
    chars: np.ndarray,
    offsets: np.ndarray,
    text_idx: np.ndarray,
    starts: np.ndarray,
    length: int,
    pad_value: int,
) -> np.ndarray:
    """Return a column of ``length`` characters per window, using ``pad_value`` outside its text."""
    positions = offsets[text_idx] + starts + np.arange(length)[:, None]
    in_bounds = (positions >= offsets[text_idx]) & (positions < offsets[text_idx + 1])
    return np.where(in_bounds, chars.take(positions, mode="clip"), pad_value)


def _banded_edit_distance(
    windows: np.ndarray, lengths: np.ndarray, regions: np.ndarray
) -> np.ndarray:
    """Return the minimum edit distance of each column of ``windows`` in its band of ``regions``."""
    width = len(regions) - len(windows)
    gap_costs = np.arange(width, dtype=np.int32)[:, None]
    costs = np.zeros((width, len(lengths)), np.int32)
    edits = np.zeros(len(lengths), np.int64)
    for row, window_chars in enumerate(windows):
        next_costs = costs + (regions[row : row + width] != window_chars)
        np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
        costs = np.minimum.accumulate(next_costs - gap_costs) + gap_costs
        if (is_complete := lengths == row + 1).any():
            edits[is_complete] = costs[:, is_complete].min(axis=0)
    return edits
