"""NumPy implementation of string matching for one tile of a similarity join.

Candidate pairs are filtered by segment signature (see
``operators.signatures.PositionalSegmentScheme``) and by character bitmap before they are scored.
Neither filter produces false negatives.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cleanmart.functions.scores import pair_ratios

PAIRS_AT_A_TIME = 65_536
# Number of candidates to buffer before deduplicating, so that repeated pairs are scored once.
WAITING_PAIRS = 4_000_000
# Cost of a signature lookup and of processing one hit, relative to one bitmap comparison.
PROBE_COST, HIT_COST = 8, 4

_MAX_PAIRED_EDITS = 14
_LETTER_BINS = 128
_MIXER = np.uint64(0x9E3779B97F4A7C15)

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class _TextBlock:
    """Equal-length texts: their row indices, code points by position, and first bitmap word."""

    rows: np.ndarray
    points: np.ndarray
    bits: np.ndarray


def find_tile_matches(
    left: pa.Table, right: pa.Table, cutoff: float, within: bool
) -> Iterator[pa.RecordBatch]:
    """Yield ``(left_id, right_id, score)`` matches between two tables of ``id`` and ``text``.

    The output may contain duplicate pairs. For a self-join (``within``), a pair is kept only if
    its left text is longer, or has the same length and the lower id.
    """
    if not (len(left) and len(right)):
        return
    combined = pa.concat_tables([left, right])
    ids = combined["id"].to_numpy()
    texts = combined["text"].combine_chunks()
    for pair_codes in _rebatch_candidates(
        _generate_candidates(texts, ids, len(left), math.floor(cutoff), within)
    ):
        left_rows, right_rows = np.divmod(pair_codes, len(ids))
        scores = pair_ratios(texts.take(left_rows), texts.take(right_rows)).to_numpy()
        scored = pa.record_batch(
            {"left_id": ids[left_rows], "right_id": ids[right_rows], "score": scores}
        )
        yield scored.filter(scores >= cutoff)


def _generate_candidates(
    texts: pa.Array, ids: np.ndarray, num_left: int, cutoff: int, within: bool
) -> Iterator[np.ndarray]:
    """Yield integer-encoded candidate pairs between the first ``num_left`` rows and the rest."""
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    code_points = np.frombuffer(
        "".join(texts.to_numpy(False)).encode("utf-32-le"), np.uint32
    )
    sides = []
    for side in np.split(np.arange(len(ids)), [num_left]):
        groups = (
            (length, side[lengths[side] == length])
            for length in np.unique(lengths[side])
        )
        sides.append(
            [
                (rows, code_points[starts[rows] + np.arange(n)[:, None]])
                for n, rows in groups
            ]
        )
    bitmaps = _build_bitmaps([*sides[0], *sides[1]], lengths)
    blocks = (
        [_TextBlock(rows, text, bitmaps[0][rows]) for rows, text in side]
        for side in sides
    )

    for left, right in itertools.product(*blocks):
        length_diff = len(left.points) - len(right.points)
        total_length = len(left.points) + len(right.points)
        longer, shorter = (left, right) if length_diff >= 0 else (right, left)
        common = (cutoff * total_length + 199) // 200
        if common > len(shorter.points) or (within and length_diff < 0):
            continue
        for pairs in _find_block_candidates(longer, shorter, common):
            left_rows, right_rows = pairs if length_diff >= 0 else pairs[::-1]
            hamming_distances = np.zeros(len(left_rows), np.int32)
            for word in bitmaps:
                hamming_distances += np.bitwise_count(
                    word[left_rows] ^ word[right_rows]
                )
            is_candidate = hamming_distances <= total_length - 2 * common
            if within and not length_diff:
                is_candidate &= ids[left_rows] < ids[right_rows]
            yield left_rows[is_candidate] * len(ids) + right_rows[is_candidate]


def _rebatch_candidates(candidates: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Buffer encoded pairs, deduplicate within each buffer, and yield evenly sized batches."""
    buffer, num_buffered = [], 0
    for pair_codes in itertools.chain(candidates, [None]):
        if pair_codes is not None and len(pair_codes):
            buffer.append(pair_codes)
            num_buffered += len(pair_codes)
        if num_buffered >= WAITING_PAIRS or (num_buffered and pair_codes is None):
            sorted_codes = np.sort(np.concatenate(buffer))
            unique_codes = sorted_codes[np.diff(sorted_codes, prepend=-1) > 0]
            yield from np.array_split(
                unique_codes, math.ceil(len(unique_codes) / PAIRS_AT_A_TIME)
            )
            buffer, num_buffered = [], 0


def _build_bitmaps(
    groups: Sequence[tuple[np.ndarray, np.ndarray]], lengths: np.ndarray
) -> np.ndarray:
    """Build a character-count bitmap for each text.

    Each bit records whether a character's count exceeds a threshold, so an insertion or deletion
    flips at most one bit. The bits that split the texts most evenly come first.
    """
    counts = np.zeros((_LETTER_BINS, len(lengths)), np.min_scalar_type(lengths.max()))
    for rows, code_points in groups:
        for chars in code_points:
            counts[chars % _LETTER_BINS, rows] += 1
    predicates = sorted(
        (abs(2 * num_unset - len(lengths)), char_bin, threshold)
        for char_bin in np.flatnonzero(counts.any(axis=1)).tolist()
        for threshold, num_unset in enumerate(
            np.bincount(counts[char_bin]).cumsum()[:-1].tolist()
        )
    )
    bitmaps = np.zeros(
        (min(lengths.max() // 16, len(predicates) // 64) + 1, len(lengths)), "u8"
    )
    for bit, (_, char_bin, threshold) in enumerate(predicates[: 64 * len(bitmaps)]):
        bitmaps[bit // 64] |= (counts[char_bin] > threshold).astype("u8") << (bit % 64)
    return bitmaps


def _find_block_candidates(
    longer: _TextBlock, shorter: _TextBlock, common: int
) -> Pairs:
    """Yield row pairs that may share a subsequence of ``common`` characters.

    Uses a signature index unless comparing all pairs of bitmaps is estimated to be cheaper.
    """
    length = len(longer.points)
    num_pairs = len(longer.rows) * len(shorter.rows)
    deletions = length - common
    insertions = len(shorter.points) - common
    edits = deletions + insertions
    num_intact = 2 if edits <= _MAX_PAIRED_EDITS else 1
    num_probes = math.comb(deletions + num_intact, num_intact) * math.comb(
        insertions + num_intact, num_intact
    )
    cost = PROBE_COST * num_probes * (len(longer.rows) + len(shorter.rows))
    if cost > num_pairs:
        yield from _filter_by_bitmap(longer, shorter, edits)
        return

    bounds = np.arange(edits + num_intact + 1) * length // (edits + num_intact)
    hash_bits = len(longer.rows).bit_length() + 1
    for segments, shift_options in _segment_shifts(
        deletions, insertions, num_intact
    ).items():
        spans = [
            np.arange(bounds[segment], bounds[segment + 1]) for segment in segments
        ]
        buckets = _hash_spans(longer, spans, hash_bits)
        # Sorting values with their indices packed into the low bits is faster than an argsort.
        order = np.sort(buckets << hash_bits | np.arange(len(buckets))) & (
            (1 << hash_bits) - 1
        )
        bucket_sizes = np.bincount(buckets, minlength=1 << hash_bits)
        bucket_ends = np.cumsum(bucket_sizes)
        sorted_bits = longer.bits[order]
        for shifts in shift_options:
            shifted_spans = [span + shift for span, shift in zip(spans, shifts)]
            # With more segments than characters, a shifted span can be out of bounds.
            if any(
                ((span < 0) | (span >= len(shorter.points))).any()
                for span in shifted_spans
            ):
                continue
            probe_buckets = _hash_spans(shorter, shifted_spans, hash_bits)
            hits = bucket_sizes[probe_buckets]
            # Texts with a word in common share many signatures, so recheck the cost.
            if (cost := cost + HIT_COST * int(hits.sum())) > num_pairs:
                yield from _filter_by_bitmap(longer, shorter, edits)
                return
            hit_rows = np.flatnonzero(hits)
            batch_ids = np.cumsum(hits[hit_rows]) // PAIRS_AT_A_TIME
            for rows in np.split(hit_rows, np.flatnonzero(np.diff(batch_ids)) + 1):
                counts = hits[rows]
                ends = np.cumsum(counts)
                positions = np.repeat(bucket_ends[probe_buckets[rows]] - ends, counts)
                positions += np.arange(len(positions))
                diff_bits = sorted_bits.take(positions) ^ np.repeat(
                    shorter.bits[rows], counts
                )
                candidates = np.flatnonzero(np.bitwise_count(diff_bits) <= edits)
                probe_rows = rows[np.searchsorted(ends, candidates, "right")]
                yield longer.rows[order[positions[candidates]]], shorter.rows[
                    probe_rows
                ]


def _filter_by_bitmap(longer: _TextBlock, shorter: _TextBlock, edits: int) -> Pairs:
    step = math.ceil(PAIRS_AT_A_TIME / len(shorter.rows))
    for start in range(0, len(longer.rows), step):
        hamming_distances = np.bitwise_count(
            longer.bits[start : start + step, None] ^ shorter.bits
        )
        longer_idx, shorter_idx = np.divmod(
            np.flatnonzero(hamming_distances <= min(edits, 64)), len(shorter.rows)
        )
        yield longer.rows[start + longer_idx], shorter.rows[shorter_idx]


def _segment_shifts(
    deletions: int, insertions: int, num_intact: int
) -> dict[tuple[int, ...], list[list[int]]]:
    """Map each combination of unedited segments to its possible position shifts."""
    shifts: dict[tuple[int, ...], list[list[int]]] = {}
    for deleted in itertools.combinations_with_replacement(
        range(deletions + 1), num_intact
    ):
        for inserted in itertools.combinations_with_replacement(
            range(insertions + 1), num_intact
        ):
            segments = tuple(map(sum, zip(deleted, inserted, range(num_intact))))
            shifts.setdefault(segments, []).append(
                [n_ins - n_del for n_del, n_ins in zip(deleted, inserted)]
            )
    return shifts


def _hash_spans(
    block: _TextBlock, spans: Sequence[np.ndarray], hash_bits: int
) -> np.ndarray:
    """Hash each text's characters at the given positions to ``hash_bits`` bits."""
    hashes = np.zeros(len(block.rows), np.uint64)
    for position in np.concatenate(spans):
        hashes += block.points[position]
        hashes *= _MIXER
    return (hashes >> (64 - hash_bits)).view(np.int64)
