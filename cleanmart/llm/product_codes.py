"""Spherical-cap filters whose directions form random product codes.

See Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching with
applications to lattice sieving" (SODA 2016). A code rotates the space, splits it into blocks, and
draws a few random directions per block. Each codeword (one direction per block) defines a filter.
There are very many filters, but those a vector passes can be enumerated without testing the rest.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from cleanmart.llm.arrays import mix64, spans

MAX_DIRECTIONS = 256
# Target for the average number of filters a vector passes per code.
FILTERS_PER_CODE = 3
# Probability that a vector collides with any unrelated vector in one of its filters.
RANDOM_COLLISION_RATE = 0.05

_MIN_BLOCK_DIMENSIONS = 8
_TRIALS = 2000


class ProductCodes(NamedTuple):
    """Independent codes as a (code, dimension, block, direction) array, plus the cap height."""

    directions: np.ndarray
    height: float


def design_codes(
    n_dimensions: int, vectors: int, cosine: float, miss_rate: float, seed: int = 0
) -> ProductCodes:
    """Build codes so that a pair at ``cosine`` shares no filter with probability ``miss_rate``.

    The number of filters scales with ``vectors``, the number of vectors that could collide. The
    cap height and the number of codes are calibrated on random pairs. Each code is randomly
    rotated, so the calibration holds for any data distribution.
    """
    rng = np.random.default_rng(seed)
    anchors = _l2_normalize(rng.standard_normal((_TRIALS, n_dimensions)))
    orthogonal = rng.standard_normal(anchors.shape)
    orthogonal = _l2_normalize(
        orthogonal - anchors * np.sum(orthogonal * anchors, axis=1, keepdims=True)
    )
    neighbors = cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal

    n_filters = max(vectors, 2) * FILTERS_PER_CODE / RANDOM_COLLISION_RATE
    while True:
        n_blocks = math.ceil(math.log(n_filters, MAX_DIRECTIONS))
        n_blocks = max(min(n_blocks, n_dimensions // _MIN_BLOCK_DIMENSIONS), 1)
        shape = (
            n_dimensions,
            n_blocks,
            min(math.ceil(n_filters ** (1 / n_blocks)), MAX_DIRECTIONS),
        )
        trial_code = _random_code(rng, *shape)
        height = _calibrate_cap_height(trial_code, anchors)
        decoded = [
            np.column_stack(list_decode(trial_code, height, side))
            for side in (anchors, neighbors)
        ]
        entries, counts = np.unique(np.concatenate(decoded), axis=0, return_counts=True)
        recall = len(np.unique(entries[counts == 2, 0])) / _TRIALS
        # In low dimensions or at a low cosine, caps this small would miss nearly every pair.
        if recall >= 0.1 or n_filters <= 2:
            break
        n_filters /= 2

    recall_lower_bound = min(
        recall - 2 * math.sqrt(recall * (1 - recall) / _TRIALS), 0.9
    )
    n_codes = math.ceil(math.log(miss_rate) / math.log(1 - recall_lower_bound))
    return ProductCodes(
        np.stack([_random_code(rng, *shape) for _ in range(n_codes)]), height
    )


def assign_filters(
    codes: ProductCodes, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices and filter keys for unit ``vectors``, sorted by row."""
    decoded = [list_decode(code, codes.height, vectors) for code in codes.directions]
    rows = np.concatenate([code_rows for code_rows, _ in decoded])
    keys = np.concatenate(
        [
            mix64(codewords, code_index)
            for code_index, (_, codewords) in enumerate(decoded)
        ]
    )
    order = np.argsort(rows, kind="stable")
    return rows[order], keys[order]


def list_decode(
    code: np.ndarray, height: float, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (row, codeword) pairs whose dot product is at least ``height``.

    Each row's best codeword is always included. Codewords are built block by block, and a prefix
    is pruned if the best directions of the remaining blocks cannot bring it up to ``height``, so
    the cost is proportional to the output size.
    """
    return _enumerate_codewords(*_compute_score_gaps(code, vectors), height)


def _compute_score_gaps(
    code: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's best codeword score and each direction's gap to its block's top score."""
    scores = np.tensordot(vectors, code, axes=1)
    block_maxima = scores.max(axis=2)
    return block_maxima.sum(axis=1), block_maxima[:, :, None] - scores


def _enumerate_codewords(
    best_scores: np.ndarray, score_gaps: np.ndarray, height: float
) -> tuple[np.ndarray, np.ndarray]:
    n_rows, n_blocks, n_directions = score_gaps.shape
    rows, codewords = np.arange(n_rows), np.zeros(n_rows, np.int64)
    slack = np.maximum(best_scores - height, 0)
    # Sort only the few directions that score close enough to the best to appear in a codeword.
    is_candidate = score_gaps <= slack[:, None, None]
    for block in range(n_blocks):
        candidate_rows, directions = np.divmod(
            np.flatnonzero(is_candidate[:, block]), n_directions
        )
        gaps = score_gaps[candidate_rows, block, directions]
        # Gaps and slack are always below 4, so an offset of 4 per row lets all rows share one sort.
        sort_keys = gaps + 4 * candidate_rows
        order = np.argsort(sort_keys)
        row_starts = np.searchsorted(candidate_rows, rows)
        n_choices = (
            np.searchsorted(sort_keys[order], slack + 4 * rows, side="right")
            - row_starts
        )
        rows, codewords, slack = (
            np.repeat(column, n_choices) for column in (rows, codewords, slack)
        )
        selected = order[spans(row_starts, n_choices)]
        codewords = codewords * n_directions + directions[selected]
        slack = np.maximum(slack - gaps[selected], 0)
    return rows, codewords


def _calibrate_cap_height(code: np.ndarray, vectors: np.ndarray) -> float:
    """Lower the cap height until the vectors pass ``FILTERS_PER_CODE`` filters on average."""
    best_scores, score_gaps = _compute_score_gaps(code, vectors)
    target_count = FILTERS_PER_CODE * len(best_scores)
    height = np.quantile(best_scores, 0.9)
    step = best_scores.std() / 10 + 1e-6
    while (
        height > -1
        and len(_enumerate_codewords(best_scores, score_gaps, height)[0]) < target_count
    ):
        height -= step
    return float(height)


def _random_code(
    rng: np.random.Generator, n_dimensions: int, n_blocks: int, n_directions: int
) -> np.ndarray:
    """Draw directions in mutually orthogonal random subspaces, so every codeword has unit norm."""
    rotation, _ = np.linalg.qr(rng.standard_normal((n_dimensions, n_dimensions)))
    subcodes = [
        basis @ _l2_normalize(rng.standard_normal((n_directions, basis.shape[1]))).T
        for basis in np.array_split(rotation, n_blocks, axis=1)
    ]
    return np.stack(subcodes, axis=1) / math.sqrt(n_blocks)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
