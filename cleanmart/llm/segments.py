"""Find the maximal scoring segments of a sequence and estimate their statistical significance."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Segments(NamedTuple):
    """Segments of several sequences. ``start`` and ``end`` index the scores, ``end`` exclusive."""

    sequence: np.ndarray
    start: np.ndarray
    end: np.ndarray
    score: np.ndarray


class GumbelParams(NamedTuple):
    """Parameters of the Gumbel null distribution for maximum segment scores.

    In ``n`` random tokens, the expected number of segments scoring at least ``s`` is
    ``exp(log_rate) * n * exp(-decay * s)``. See Karlin and Altschul, PNAS 87 (1990).
    """

    decay: float = 1.0
    log_rate: float = 0.0

    def surprise(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the negative log of the E-value (the count of such segments expected by chance)."""
        return self.decay * scores - self.log_rate - np.log(np.maximum(lengths, 1))


def fit_gumbel(max_scores: np.ndarray, lengths: np.ndarray) -> GumbelParams:
    """Fit Gumbel parameters to the top scores of background sequences by maximum likelihood.

    A score of 0 means that the sequence has no segment.
    """
    # Add one pseudo-observation so the fit stays finite when no sequence has a segment.
    max_scores = np.append(max_scores, 1.0)
    lengths = np.append(lengths, 1.0)
    positive_scores = max_scores[max_scores > 0]
    low, high = 1e-3, 1e2
    for _ in range(40):
        decay = np.sqrt(low * high)
        weights = lengths * np.exp(-decay * max_scores)
        gradient = (
            1 / decay - positive_scores.mean() + weights @ max_scores / weights.sum()
        )
        low, high = (decay, high) if gradient > 0 else (low, decay)
    return GumbelParams(
        float(decay), float(np.log(len(positive_scores) / weights.sum()))
    )


def maximal_segments(scores: np.ndarray, offsets: np.ndarray) -> Segments:
    """Find all maximal scoring segments in each sequence of integer ``scores``, in linear time.

    A segment must start and end on a positive score, so the scan uses prefix sums to skip from one
    run of positive scores to the next.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    is_positive = scores > 0
    continues_run = np.zeros(len(scores) + 1, bool)
    continues_run[1:-1] = is_positive[1:] & is_positive[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(is_positive & ~continues_run[:-1])
    ends = np.flatnonzero(is_positive & ~continues_run[1:]) + 1

    positive_runs = list(
        zip(
            *(
                column.tolist()
                for column in (starts, ends, prefix_sums[starts], prefix_sums[ends])
            )
        )
    )
    bounds = np.searchsorted(starts, offsets)
    segments = [
        (sequence, start, end)
        for sequence in np.flatnonzero(np.diff(bounds))
        for start, end in _ruzzo_tompa_scan(
            positive_runs[bounds[sequence] : bounds[sequence + 1]]
        )
    ]
    sequence, start, end = np.array(segments, np.int64).reshape(-1, 3).T
    return Segments(sequence, start, end, prefix_sums[end] - prefix_sums[start])


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: int
    total_after: int
    # Stack index of the nearest earlier candidate that starts at a lower prefix sum, or -1.
    lower: int


def _ruzzo_tompa_scan(
    positive_runs: Iterable[tuple[int, int, int, int]],
) -> list[tuple[int, int]]:
    """Merge runs of positive scores into maximal segments (Ruzzo and Tompa, ISMB 1999)."""
    stack: list[_Candidate] = []
    for start, end, total_before, total_after in positive_runs:
        lower_index = len(stack) - 1
        while True:
            while lower_index >= 0 and stack[lower_index].total_before >= total_before:
                lower_index = stack[lower_index].lower
            if lower_index < 0 or stack[lower_index].total_after >= total_after:
                break
            to_merge = stack[lower_index]
            del stack[lower_index:]
            start = to_merge.start
            total_before = to_merge.total_before
            lower_index = to_merge.lower
        stack.append(_Candidate(start, end, total_before, total_after, lower_index))
    return [(candidate.start, candidate.end) for candidate in stack]
