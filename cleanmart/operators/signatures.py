"""Signature schemes guaranteeing that any two texts meeting a similarity cutoff share a signature.

Two texts match if a bounded number of deletions and insertions turns the longer into the shorter.
The longer text is indexed and its length selects the scheme; the shorter text probes the index.
Signatures covering more characters yield fewer false positives, but each text needs more of them,
so the most selective scheme is used for the shortest texts.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

MAX_SUBSEQUENCE_LENGTH = 8
MAX_PAIRED_EDITS = 9
MAX_POSITIONAL_EDITS = 13


@dataclass(frozen=True)
class EditBudget:
    """Length and edit bounds for a cutoff. String inputs and outputs are SQL integer expressions."""

    cutoff: int

    def min_common(self, length: str, other_length: str) -> str:
        """Return the minimum common subsequence length for texts of these lengths to match."""
        return f"(({self.cutoff} * ({length} + {other_length}) + 199) div 200)"

    def longest_partner(self, length: str) -> str:
        """Return the maximum length of a text that can match one of ``length``."""
        return f"({length} * {200 - self.cutoff} div {self.cutoff})"

    def shortest_partner(self, length: str) -> str:
        """Return the minimum length of a text that can match one of ``length``."""
        return f"(({length} * {self.cutoff} + {199 - self.cutoff}) div {200 - self.cutoff})"

    def edits(self, length: str) -> str:
        """Return the maximum edit distance between a text and a match of equal or shorter length."""
        same_length_edits = f"2 * {length} - 2 * {self.min_common(length, length)}"
        shorter_edits = (
            f"2 * {length} - 1 - 2 * {self.min_common(length, f'{length} - 1')}"
        )
        return f"greatest({same_length_edits}, {shorter_edits})"

    @property
    def edits_per_character(self) -> float:
        """Upper bound on a match's edit distance, relative to the longer text's length."""
        return max(100 - self.cutoff, 1) / 50

    def longest_with(self, max_edits: int) -> int:
        """Return the maximum length up to which no match exceeds ``max_edits``."""
        return (50 * (max_edits + 1) - 1) // max(100 - self.cutoff, 1)


@dataclass(frozen=True)
class SignatureSpec:
    """SQL definition of signatures over ``text`` and ``length``, hashing ``parts`` per exploded row.

    ``loops`` maps aliases to array expressions to explode. Each may reference earlier aliases.
    """

    loops: dict[str, str]
    parts: list[str]
    start: str = "0L"

    def query(self, table: str, passthrough_cols: Sequence[str]) -> str:
        """Build a query for ``signature``, ``start`` and the ``passthrough_cols`` of ``table``."""
        columns = [
            f"xxhash64({', '.join(self.parts)}) AS signature",
            self.start,
            *passthrough_cols,
        ]
        views = [
            f"LATERAL VIEW explode({array_sql}) _ AS {alias}"
            for alias, array_sql in self.loops.items()
        ]
        return f"SELECT {', '.join(columns)} FROM {table} {' '.join(views)}"


@dataclass(frozen=True)
class SignatureScheme(ABC):
    """Base scheme for pairs whose longer text has ``shortest`` to ``longest`` characters."""

    budget: EditBudget
    shortest: int
    longest: int

    @abstractmethod
    def index(self) -> SignatureSpec:
        """Return the signature spec for the index side (the longer text of a pair)."""

    @abstractmethod
    def probes(self) -> SignatureSpec:
        """Return the signature spec for the probe side (the shorter text of a pair)."""

    def most_signatures(self, length: int) -> tuple[int, int]:
        """Return per-text upper bounds on index and probe signatures for an indexed ``length``."""
        return length + 1, 0

    def condition(self) -> str:
        """Return the SQL predicate that a pair sharing a signature must also satisfy."""
        return "true"

    def _if_indexed(self, array_sql: str) -> str:
        return (
            f"IF(length BETWEEN {self.shortest} AND {self.longest}, {array_sql}, NULL)"
        )

    def _partner_lengths(self) -> tuple[str, str]:
        max_length = self.budget.longest_partner("length")
        return (
            f"greatest(length, {self.shortest})",
            f"least({max_length}, {self.longest})",
        )


class CharacterScheme(SignatureScheme):
    """Unigram signatures for cutoffs up to 50, where matches share a character but maybe no bigram."""

    def index(self) -> SignatureSpec:
        return SignatureSpec({"letter": "array_distinct(split(text, ''))"}, ["letter"])

    probes = index


class SubsequenceScheme(SignatureScheme):
    """Enumerates the possible common subsequences of short texts, giving few false positives."""

    def index(self) -> SignatureSpec:
        subsequences = self._listed(self.budget.shortest_partner("length"), "length")
        return SignatureSpec({"part": self._if_indexed(subsequences)}, ["part"])

    def probes(self) -> SignatureSpec:
        min_length, max_length = self._partner_lengths()
        subsequences = f"IF({min_length} <= {max_length}, {self._listed(min_length, max_length)}, NULL)"
        return SignatureSpec({"part": subsequences}, ["part"])

    def most_signatures(self, length: int) -> tuple[int, int]:
        deletion_counts = range(int(length * self.budget.edits_per_character) + 1)
        max_signatures = sum(math.comb(length, count) for count in deletion_counts)
        return max_signatures, max_signatures

    def _listed(self, *length_bounds: str) -> str:
        min_chars, max_chars = (
            self.budget.min_common("length", bound) for bound in length_bounds
        )
        masks = f"""filter(
            sequence(0, shiftleft(1, int(length)) - 1),
            mask -> bit_count(mask) BETWEEN {min_chars} AND {max_chars})"""
        masked_chars = [
            f"substr(text, {i + 1}, getbit(mask, {i}))" for i in range(self.longest)
        ]
        return f"array_distinct(transform({masks}, mask -> concat({', '.join(masked_chars)})))"


class PositionalSegmentScheme(SignatureScheme):
    """Splits a text with an edit budget of k into k + 1 segments, so at least one is unchanged.

    Some unchanged segment is preceded by exactly as many edits as segments (Li, Deng, Wang and
    Feng, "Pass-Join", VLDB 2012). Probes therefore enumerate the preceding deletion and insertion
    counts: their sum gives the segment index and their difference gives its shift.

    One extra segment guarantees a second unchanged one, and the pair covers far more characters.
    This applies to edit budgets up to ``MAX_PAIRED_EDITS``; above that, the second segment is empty.
    """

    def index(self) -> SignatureSpec:
        loops = self._cuts(self._if_indexed("array(length)")) | {
            "edits1": "sequence(0L, most_edits)",
            "edits2": self._further("edits1", "most_edits"),
        }
        return SignatureSpec(loops, self._parts(("edits1", "0"), ("edits2", "0")))

    def probes(self) -> SignatureSpec:
        loops = self._cuts(_inclusive_range_sql(*self._partner_lengths())) | {
            "common": f"array({self.budget.min_common('cut_length', 'length')})",
            "dropped1": _inclusive_range_sql("0L", "cut_length - common"),
            "added1": _inclusive_range_sql("0L", "length - common"),
            "dropped2": self._further("dropped1", "cut_length - common"),
            "added2": self._further("added1", "length - common"),
        }
        alignments = [
            (f"dropped{n} + added{n}", f"added{n} - dropped{n}") for n in (1, 2)
        ]
        return SignatureSpec(loops, self._parts(*alignments))

    def most_signatures(self, length: int) -> tuple[int, int]:
        edits = int(length * self.budget.edits_per_character)
        num_unchanged = 2 if length <= self._longest_paired else 1
        probe_factors = (
            math.comb(half + num_unchanged, num_unchanged)
            for half in (edits // 2, -(-edits // 2))
        )
        return math.comb(edits + num_unchanged, num_unchanged), math.prod(probe_factors)

    @property
    def _longest_paired(self) -> int:
        return self.budget.longest_with(MAX_PAIRED_EDITS)

    def _cuts(self, lengths: str) -> dict[str, str]:
        return {
            "cut_length": lengths,
            "most_edits": f"array({self.budget.edits('cut_length')})",
        }

    def _further(self, prior_edits: str, max_edits: str) -> str:
        return f"sequence({prior_edits}, IF(cut_length <= {self._longest_paired}, {max_edits}, {prior_edits}))"

    def _parts(self, *alignments: tuple[str, str]) -> list[str]:
        is_paired = f"int(cut_length <= {self._longest_paired})"
        parts = ["cut_length"]
        for i, (edits, shift) in enumerate(alignments):
            start, end = (
                f"({edits} + {boundary}) * cut_length div (most_edits + 1 + {is_paired})"
                for boundary in (i, i + 1)
            )
            width = f"({end} - {start}) * {is_paired if i else 1}"
            parts += [edits, f"substr(text, {start} + {shift} + 1, {width})"]
        return parts


class NonPositionalSegmentScheme(SignatureScheme):
    """Checks segment positions after the join, as long texts would otherwise need too many probes."""

    @property
    def width(self) -> int:
        """Maximum segment width that still gives every text enough segments."""
        return max(
            int(self.shortest / (self.shortest * self.budget.edits_per_character + 1)),
            1,
        )

    def index(self) -> SignatureSpec:
        segments = self._if_indexed(f"sequence(0L, {self.budget.edits('length')})")
        return self._signing(
            {"segment": segments}, _band("length"), f"segment * {self.width}"
        )

    def probes(self) -> SignatureSpec:
        min_length, max_length = self._partner_lengths()
        bands = f"IF({min_length} <= {max_length}, sequence({_band(min_length)}, {_band(max_length)}), NULL)"
        loops = {
            "band": bands,
            "place": _inclusive_range_sql("0L", f"length - {self.width}"),
        }
        return self._signing(loops, "band", "place")

    def condition(self) -> str:
        """Require the segment's shift to be reachable with one edit per preceding segment."""
        segment = f"(long_start div {self.width})"
        shift = "(short_start - long_start)"
        min_common = self.budget.min_common("long_length", "short_length")
        return f"""long_length < {self.shortest}
            OR ({segment} + {shift}) % 2 = 0
            AND ({segment} - {shift}) div 2 BETWEEN 0 AND long_length - {min_common}
            AND ({segment} + {shift}) div 2 BETWEEN 0 AND short_length - {min_common}"""

    def _signing(self, loops: dict[str, str], band: str, start: str) -> SignatureSpec:
        return SignatureSpec(
            loops, [f"-{band}", f"substr(text, {start} + 1, {self.width})"], start
        )


def select_schemes(
    cutoff: float, min_length: int, max_length: int
) -> list[SignatureScheme]:
    """Select the schemes that cover indexed text lengths from ``min_length`` to ``max_length``."""
    budget = EditBudget(math.floor(cutoff))
    if budget.cutoff <= 50:
        return [CharacterScheme(budget, min_length, max_length)]
    length_limits = {
        SubsequenceScheme: MAX_SUBSEQUENCE_LENGTH,
        PositionalSegmentScheme: budget.longest_with(MAX_POSITIONAL_EDITS),
        NonPositionalSegmentScheme: max_length,
    }
    schemes = []
    for scheme_cls, limit in length_limits.items():
        if min_length <= (upper_bound := min(limit, max_length)):
            schemes.append(scheme_cls(budget, min_length, upper_bound))
            min_length = upper_bound + 1
    return schemes


def signature_bounds(cutoff: float) -> tuple[str, str]:
    """Return upper bounds on a text's index and probe signature counts, as SQL over ``length``."""
    budget = EditBudget(max(math.floor(cutoff), 1))
    index_counts, probe_counts = zip(
        *(
            scheme.most_signatures(length)
            for scheme in select_schemes(
                cutoff, 0, budget.longest_with(MAX_POSITIONAL_EDITS)
            )
            for length in range(scheme.shortest, scheme.longest + 1)
        )
    )
    max_length_ratio = 200 / budget.cutoff - 1
    probe_totals = [
        sum(probe_counts[n : math.ceil(n * max_length_ratio) + 1])
        for n in range(len(probe_counts))
    ]
    # Non-positional segments are probed at every offset in a text, in at most three length bands.
    return (
        f"coalesce(get(array{tuple(index_counts)}, int(length)), length + 1)",
        f"coalesce(get(array{tuple(probe_totals)}, int(length)), 0) + 3 * length + 1",
    )


def _band(length: str) -> str:
    """Return SQL for the band of ``length``, defined as its number of binary digits."""
    return f"length(bin({length}))"


def _inclusive_range_sql(first: str, last: str) -> str:
    """Return SQL for the integers from ``first`` to ``last``, or NULL if the range is empty."""
    return f"IF({first} <= {last}, sequence({first}, {last}), NULL)"
