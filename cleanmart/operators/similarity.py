"""Exact similarity joins that return every pair of rows whose texts score at least a cutoff.

The score is ``functions.scores.ratio``, applied after normalising the texts with ``compare``. Texts
are unchanged by default; use ``sort_words`` to ignore word order. Pass distinct values rather than
whole tables. Rows with null text never match.

Pairs come from the equi-join in ``candidates`` when one side's signatures can be broadcast, and
from ``length_tiles`` otherwise. If the measured right side is very small, as a product master often
is, it is sent to the tasks as a ``CandidateList`` instead. All strategies accept any cutoff above 0
and return the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.checkpoints import checkpoint, measure
from cleanmart.concurrency import run_in_parallel
from cleanmart.functions.scores import ratio
from cleanmart.functions.text import sort_words
from cleanmart.functions.values import ColumnOrName, as_column
from cleanmart.operators.candidates import (
    PreparedTexts,
    candidate_pairs,
    validate_cutoff,
    prepare_texts,
    signatures_fit_broadcast,
    spread_by_probes,
)
from cleanmart.operators.length_tiles import find_matches_by_tile
from cleanmart.operators.shortlist import CandidateList
from cleanmart.operators.skew import lookup

TextNormalizer = Callable[[ColumnOrName], Column]

# Cutoff for the first pass of the best-match search. Most mistyped values score at least this.
HIGH_SIMILARITY_CUTOFF = 80


def similarity_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    cutoff: float,
    compare: TextNormalizer = as_column,
) -> DataFrame:
    """Return the columns of ``left`` and ``right``, plus ``score``, for every matching pair."""
    validate_cutoff(cutoff)
    measured_right = measure(right)
    candidate_list = CandidateList.of(measured_right, compare(right_on))
    if candidate_list:
        return candidate_list.match(left, compare(left_on), cutoff, best_only=False)
    return _indexed_join(
        left, measured_right.df, compare(left_on), compare(right_on), cutoff
    )


def token_similarity_join(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str, cutoff: float = 85
) -> DataFrame:
    """Run ``similarity_join``, ignoring word order and spacing."""
    return similarity_join(left, right, left_on, right_on, cutoff, sort_words)


def similar_rows(
    df: DataFrame, column: str, cutoff: float = 85, compare: TextNormalizer = sort_words
) -> DataFrame:
    """Return each unordered matching pair once, as structs ``left`` and ``right`` plus ``score``."""
    texts = prepare_texts(df, compare(column), cutoff)
    if not signatures_fit_broadcast(texts, texts):
        return _tiled_join(texts, texts, cutoff)
    texts = spread_by_probes(texts)
    candidates = candidate_pairs(
        texts, texts, cutoff, F.col("long_id") < F.col("short_id")
    )
    return verify_pairs(candidates, texts, texts, cutoff)


def similarity_self_join(df: DataFrame, column: str, cutoff: float = 85) -> DataFrame:
    """Return ``(value_a, value_b, score)`` for distinct values that match, ignoring word order."""
    return to_ordered_value_pairs(
        similar_rows(df.select(column).distinct(), column, cutoff), column
    )


def best_match(
    values: DataFrame,
    choices: DataFrame,
    value_on: str,
    choice_on: str,
    cutoff: float,
    order: Sequence[ColumnOrName],
    compare: TextNormalizer = as_column,
) -> DataFrame:
    """Return each distinct row of ``values`` that has a match, with its best choice and ``score``.

    Ties are broken by taking the first choice by ``order``.
    """
    validate_cutoff(cutoff)
    measured_choices = measure(choices)
    candidate_list = CandidateList.of(measured_choices, compare(choice_on), order)
    if candidate_list:
        return candidate_list.match(values, compare(value_on), cutoff, best_only=True)

    # Deduplicate choices by normalised text, since only the first of each group can be selected.
    first_choice = F.min_by(F.struct(*choices.columns), F.struct(*order)).alias(
        "_first"
    )
    unique_choices = (
        measured_choices.df.groupBy(compare(choice_on))
        .agg(first_choice)
        .select("_first.*")
    )

    def match_at_cutoff(min_score: float, df: DataFrame) -> DataFrame:
        pairs = _indexed_join(
            df, unique_choices, compare(value_on), compare(choice_on), min_score
        )
        return select_best_matches(pairs, values.columns, choices.columns, order)

    if cutoff >= HIGH_SIMILARITY_CUTOFF:
        return match_at_cutoff(cutoff, values)
    # Try the high cutoff first: its matches outrank the far more numerous low-scoring pairs.
    values = checkpoint(values)
    close_matches = checkpoint(match_at_cutoff(HIGH_SIMILARITY_CUTOFF, values))
    return close_matches.union(
        match_at_cutoff(cutoff, values.subtract(close_matches.select(*values.columns)))
    )


def select_best_matches(
    pairs: DataFrame,
    value_columns: Sequence[str],
    choice_columns: Sequence[str],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Keep the pair with the highest ``score`` for each value, breaking ties by ``order``."""
    best_matches = pairs.groupBy(*value_columns).agg(
        F.min_by(F.struct(*choice_columns), F.struct(-F.col("score"), *order)).alias(
            "_choice"
        ),
        F.max("score").alias("score"),
    )
    return best_matches.select(*value_columns, "_choice.*", "score")


def verify_pairs(
    candidates: DataFrame,
    left_texts: PreparedTexts,
    right_texts: PreparedTexts,
    cutoff: float,
) -> DataFrame:
    """Score each distinct pair of ids once and return ``(left, right, score)`` for the matches."""
    pairs = candidates.toDF("left_id", "right_id").distinct()
    if not (left_texts.table.is_small and right_texts.table.is_small):
        # A lookup in a large table samples its input first. Checkpoint to avoid searching twice.
        pairs = checkpoint(pairs)
    left_rows = left_texts.table.project(left_id="id", left_text="text", left="row")
    right_rows = right_texts.table.project(
        right_id="id", right_text="text", right="row"
    )
    with_left = lookup(pairs, left_rows, "left_id", "inner")
    pairs = lookup(
        with_left, right_rows, "right_id", "inner", salt_by="left_id", keys_from=pairs
    )
    scored = pairs.select(
        "left", "right", ratio("left_text", "right_text").alias("score")
    )
    return scored.filter(F.col("score") >= cutoff)


def to_ordered_value_pairs(pairs: DataFrame, column: str) -> DataFrame:
    """Convert row pairs to ``(value_a, value_b, score)``, with the smaller value first."""
    pair_values = F.col("left")[column], F.col("right")[column]
    return pairs.select(
        F.least(*pair_values).alias("value_a"),
        F.greatest(*pair_values).alias("value_b"),
        "score",
    )


def _indexed_join(
    left: DataFrame,
    right: DataFrame,
    left_expr: Column,
    right_expr: Column,
    cutoff: float,
) -> DataFrame:
    left_texts, right_texts = run_in_parallel(
        left.sparkSession,
        lambda: prepare_texts(left, left_expr, cutoff),
        lambda: prepare_texts(right, right_expr, cutoff),
    )
    if not (
        signatures_fit_broadcast(left_texts, right_texts)
        and signatures_fit_broadcast(right_texts, left_texts)
    ):
        return _tiled_join(left_texts, right_texts, cutoff).select(
            "left.*", "right.*", "score"
        )
    repartition_tasks = [
        partial(spread_by_probes, texts) for texts in (left_texts, right_texts)
    ]
    left_texts, right_texts = run_in_parallel(left.sparkSession, *repartition_tasks)
    left_longer = candidate_pairs(
        left_texts, right_texts, cutoff, same_length=F.lit(False)
    )
    right_longer = candidate_pairs(
        right_texts, left_texts, cutoff, same_length=F.lit(True)
    )
    candidates = left_longer.union(right_longer.select("short_id", "long_id"))
    return verify_pairs(candidates, left_texts, right_texts, cutoff).select(
        "left.*", "right.*", "score"
    )


def _tiled_join(
    left_texts: PreparedTexts, right_texts: PreparedTexts, cutoff: float
) -> DataFrame:
    """Return ``(left, right, score)`` for matches between two large tables, or within one."""
    pairs = checkpoint(find_matches_by_tile(left_texts, right_texts, cutoff))
    left_rows = left_texts.table.project(left_id="id", left="row")
    right_rows = right_texts.table.project(right_id="id", right="row")
    with_left = lookup(pairs, left_rows, "left_id", "inner", salt_by="right_id")
    joined = lookup(
        with_left, right_rows, "right_id", "inner", salt_by="left_id", keys_from=pairs
    )
    return joined.select("left", "right", "score")
