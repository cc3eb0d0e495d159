"""Fuzzy matching with a blended score that also matches a short text inside a longer one.

The score of a pair is the maximum of these weighted similarity ratios:

- Full ratio, weighted 100%: compares the original texts.
- Token sort ratio, weighted 95%: compares their distinct words in sorted order.
- Partial ratio, weighted 90%: if one text is at least 1.5 times as long as the other, compares the
  shorter text with every substring of the same length in the longer one. The weight drops to 60% if
  it is over 8 times as long. Substrings that extend past either end are truncated.
- Token set ratio, weighted 95%: if the texts share a word and their length ratio is below 1.5,
  compares any two of: the shared words, and those followed by either text's remaining words. A
  subset of the words therefore scores 95. At larger length ratios, a shared word scores 95% of a
  perfect partial match.

Each ratio is computed by a separate exact join, so no pair that reaches the cutoff is missed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.concurrency import run_in_parallel
from cleanmart.functions.scores import ratio
from cleanmart.functions.text import words
from cleanmart.functions.values import ColumnOrName
from cleanmart.operators.joins import filter_by_membership
from cleanmart.operators.ordering import union_sources
from cleanmart.operators.similarity import (
    best_match,
    select_best_matches,
    similarity_join,
)

TOKEN_MATCH_PERCENT = 95
PARTIAL_MATCH_PERCENT = 90
LONG_PARTIAL_MATCH_PERCENT = 60
PARTIAL_MATCH_LENGTH_RATIO = 1.5
LONG_PARTIAL_MATCH_LENGTH_RATIO = 8


def best_blended_match(
    values: DataFrame,
    choices: DataFrame,
    value_on: str,
    choice_on: str,
    cutoff: int,
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Like ``similarity.best_match``, with the blended score. Reads both inputs several times."""
    match = partial(best_match, values, choices, value_on, choice_on, cutoff, order)
    pairs = run_in_parallel(
        values.sparkSession,
        lambda: _scale_scores(match(), F.lit(100)),
        lambda: _scale_scores(match(compare=_word_set), F.lit(TOKEN_MATCH_PERCENT)),
        partial(_shared_word_pairs, values, choices, value_on, choice_on),
        partial(_partial_match_pairs, values, choices, value_on, choice_on, cutoff),
        partial(_partial_match_pairs, choices, values, choice_on, value_on, cutoff),
    )
    matches = union_sources(*pairs).filter(F.col("score") >= cutoff)
    return select_best_matches(matches, values.columns, choices.columns, order)


def _partial_match_pairs(
    longer: DataFrame, shorter: DataFrame, long_on: str, short_on: str, cutoff: int
) -> DataFrame:
    """Return the pairs where a text in ``shorter`` is similar to a substring in ``longer``."""
    length = F.length(long_on)
    width = F.col("_width")
    end = F.col("_end")
    max_width = F.floor(length / PARTIAL_MATCH_LENGTH_RATIO).cast("int")
    candidates = shorter.filter(
        F.length(short_on) <= (longer.agg(F.max(max_width)).first()[0] or 0)
    )

    widths = longer.filter(max_width > 0).withColumn(
        "_width", F.explode(F.sequence(F.lit(1), max_width))
    )
    start = F.greatest(end - width + 1, F.lit(1))
    substrings = (
        filter_by_membership(widths, "_width", candidates.select(F.length(short_on)))
        .withColumn("_end", F.explode(F.sequence(F.lit(1), length + width - 1)))
        .withColumn("_stretch", F.col(long_on).substr(start, end - start + 1))
    )
    unweighted_cutoff = min(max(100 * cutoff // PARTIAL_MATCH_PERCENT, cutoff), 100)
    pairs = similarity_join(
        substrings, candidates, "_stretch", short_on, unweighted_cutoff
    )
    return _scale_scores(
        pairs.filter(F.length(short_on) == width), _partial_match_percent(length, width)
    )


def _shared_word_pairs(
    values: DataFrame, choices: DataFrame, value_on: str, choice_on: str
) -> DataFrame:
    """Find and score the pairs that share at least one word."""

    def explode_words(df: DataFrame, column: str, word_column: str) -> DataFrame:
        return df.withColumn(word_column, F.explode(F.array_distinct(words(column))))

    sides = explode_words(values, value_on, "_word"), explode_words(
        choices, choice_on, "_other_word"
    )
    shared = F.sort_array(F.array_intersect(words(value_on), words(choice_on)))
    pairs = similarity_join(*sides, "_word", "_other_word", 100).filter(
        F.col("_word") == shared[0]
    )

    word_diffs = [
        F.sort_array(F.array_except(words(column), shared))
        for column in (value_on, choice_on)
    ]
    texts = [
        F.concat_ws(" ", shared),
        *(F.concat_ws(" ", shared, diff) for diff in word_diffs),
    ]
    token_set_ratio = F.greatest(
        *(ratio(left, right) for left, right in combinations(texts, 2))
    )
    lengths = F.length(value_on), F.length(choice_on)
    longer = F.greatest(*lengths)
    shorter = F.least(*lengths)
    similar_length = longer < shorter * PARTIAL_MATCH_LENGTH_RATIO
    score = F.when(similar_length, token_set_ratio).otherwise(
        _partial_match_percent(longer, shorter)
    )
    return _scale_scores(pairs.withColumn("score", score), F.lit(TOKEN_MATCH_PERCENT))


def _partial_match_percent(longer: Column, shorter: Column) -> Column:
    within_length_ratio = longer <= shorter * LONG_PARTIAL_MATCH_LENGTH_RATIO
    return F.when(within_length_ratio, PARTIAL_MATCH_PERCENT).otherwise(
        LONG_PARTIAL_MATCH_PERCENT
    )


def _word_set(column: ColumnOrName) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(words(column))), " ")


def _scale_scores(pairs: DataFrame, percent: Column) -> DataFrame:
    # Round to 9 decimals so floating-point error does not affect ties or cutoff comparisons.
    return pairs.withColumn("score", F.round(F.col("score") * percent / 100, 9))
