"""Correct mistyped values by fuzzy matching them to a master list or to frequent values."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.checkpoints import checkpoint, checkpoint_with
from cleanmart.concurrency import run_in_parallel
from cleanmart.functions.text import is_all_capitals, sort_words
from cleanmart.operators.blended import best_blended_match
from cleanmart.operators.frequencies import distinct_values, value_counts
from cleanmart.operators.joins import apply_corrections, find_unmatched_keys
from cleanmart.operators.ordering import assign_ids
from cleanmart.operators.similarity import best_match
from cleanmart.operators.skew import lookup


def master_corrections(
    df: DataFrame, column: str, master: DataFrame, order: str, cutoff: int = 60
) -> DataFrame:
    """Build a correction table mapping each value missing from the master to its closest match.

    ``master`` holds the reference values in a column of the same name. Ties are broken by taking
    the first value by its ``order`` column.
    """
    choices = _get_master_choices(master, column, order)
    unmatched = (
        find_unmatched_keys(df, column, master.select(column))
        .select(column)
        .toDF("value")
    )
    matches = best_match(unmatched, choices, "value", "choice", cutoff, ["position"])
    return matches.select("value", F.col("choice").alias("replacement"))


def snap_to_master(
    df: DataFrame, column: str, master: DataFrame, order: str, cutoff: int = 60
) -> DataFrame:
    """Apply ``master_corrections`` and add an ``outcome``: missing, known, snapped or unmatched."""
    known = master.select(column, column, F.lit("known")).distinct()
    corrections = master_corrections(df, column, master, order, cutoff).select(
        "*", F.lit("snapped")
    )
    outcomes = known.union(corrections).toDF(column, "_snapped", "outcome")
    default_outcome = F.when(F.isnull(column), "missing").otherwise("unmatched")
    updates = {
        column: F.coalesce("_snapped", column),
        "outcome": F.coalesce("outcome", default_outcome),
    }
    return lookup(df, outcomes, column).withColumns(updates).drop("_snapped")


def suggest_matches(
    df: DataFrame,
    column: str,
    master: DataFrame,
    order: str,
    *group_by: str,
    cutoff: int = 60,
    blended: bool = False,
) -> DataFrame:
    """Report each value missing from the master, per ``group_by``, with its closest match, if any.

    Adds ``row_count``, ``suggestion``, ``score`` and ``choice_index``, the suggestion's 0-based
    index among the master's distinct values. ``blended`` also matches substrings of longer texts.
    """
    unmatched, choices = run_in_parallel(
        df.sparkSession,
        lambda: checkpoint(
            find_unmatched_keys(df, column, master.select(column), *group_by)
        ),
        lambda: assign_ids(
            _get_master_choices(master, column, order),
            ["position"],
            "choice_index",
            start=0,
        ),
    )
    match_fn = best_blended_match if blended else best_match
    values = unmatched.select(column).distinct()
    matches = match_fn(values, choices, column, "choice", cutoff, ["choice_index"])
    suggestions = matches.select(
        column, F.col("choice").alias("suggestion"), "score", "choice_index"
    )
    return lookup(unmatched, suggestions, column)


def count_labels(
    df: DataFrame, column: str, order: str, min_count: int = 0, min_share: float = 0.0
) -> DataFrame:
    """Return each distinct ``value`` with its ``row_count``, ``first_seen`` and ``canonical`` flag.

    A canonical value occurs in more than ``min_count`` rows and in more than ``min_share`` of the
    non-null rows. Prefer ``min_share`` for large feeds, where even typos exceed any fixed count.
    """
    counts = value_counts(df, column, order=order).withColumnRenamed(column, "value")
    counts, metrics = checkpoint_with(counts, total=F.sum("row_count"))
    min_count_from_share = math.floor(
        Fraction(str(min_share)) * (metrics["total"] or 0)
    )
    return counts.withColumn(
        "canonical", F.col("row_count") > max(min_count, min_count_from_share)
    )


def match_rare_labels(labels: DataFrame, cutoff: int = 60) -> DataFrame:
    """Build a correction table mapping rare ``count_labels`` values to the closest canonical ones.

    Word order is ignored. Ties go to the more frequent value, then to the first seen. The table
    also includes ``row_count``, ``replacement_count`` and ``score``.
    """
    rare_labels = labels.filter(~F.col("canonical")).select("value", "row_count")
    tie_breakers = [-F.col("replacement_count"), "first_seen"]
    matches = best_match(
        rare_labels,
        _get_canonical_labels(labels),
        "value",
        "replacement",
        cutoff,
        tie_breakers,
        sort_words,
    )
    return matches.drop("first_seen")


def frequent_corrections(
    df: DataFrame,
    column: str,
    order: str,
    min_count: int = 0,
    min_share: float = 0.0,
    cutoff: int = 60,
) -> DataFrame:
    """Build a correction table mapping rare values to similar frequent ones."""
    labels = count_labels(df, column, order, min_count, min_share)
    return match_rare_labels(labels, cutoff).select("value", "replacement")


def cased_corrections(
    df: DataFrame,
    column: str,
    order: str,
    min_count: int = 0,
    min_share: float = 0.0,
    cutoff: int = 60,
) -> DataFrame:
    """Build a correction table like ``frequent_corrections``, for values in their original case.

    An uppercase value scores poorly against its canonical spelling, so it is first checked for a
    case-insensitive exact match among the canonical values.
    """
    labels = count_labels(df, column, order, min_count, min_share)
    preferred_spelling = F.min_by(
        "replacement", F.struct(-F.col("replacement_count"), "first_seen")
    )
    canonical_groups = _get_canonical_labels(labels).groupBy(
        F.lower("replacement").alias("folded")
    )
    uppercase_labels = labels.filter(~F.col("canonical") & is_all_capitals("value"))
    case_matches = (
        uppercase_labels.withColumn("folded", F.lower("value"))
        .join(canonical_groups.agg(preferred_spelling.alias("replacement")), "folded")
        .select("value", "replacement")
    )
    fuzzy_matches = match_rare_labels(labels, cutoff).select("value", "replacement")
    return case_matches.union(fuzzy_matches.join(case_matches, "value", "left_anti"))


def snap_to_frequent(
    df: DataFrame,
    column: str,
    order: str,
    min_count: int = 0,
    min_share: float = 0.0,
    cutoff: int = 60,
) -> DataFrame:
    """Apply ``frequent_corrections``."""
    corrections = frequent_corrections(df, column, order, min_count, min_share, cutoff)
    return apply_corrections(df, column, corrections, salt_by=order)


def snap_to_frequent_cased(
    df: DataFrame,
    column: str,
    order: str,
    min_count: int = 0,
    min_share: float = 0.0,
    cutoff: int = 60,
) -> DataFrame:
    """Apply ``cased_corrections``."""
    corrections = cased_corrections(df, column, order, min_count, min_share, cutoff)
    return apply_corrections(df, column, corrections, salt_by=order)


def suggest_name_merges(
    df: DataFrame, column: str, order: str, min_count: int = 10, cutoff: int = 80
) -> DataFrame:
    """Report rare names that are similar to a frequent one, without merging them."""
    matches = match_rare_labels(count_labels(df, column, order, min_count), cutoff)
    return matches.selectExpr(
        "value AS rare_name",
        "row_count AS rare_count",
        "replacement AS frequent_name",
        "replacement_count AS frequent_count",
        "score",
    )


def _get_master_choices(master: DataFrame, column: str, order: str) -> DataFrame:
    return distinct_values(master, column, order=order).toDF("choice", "position")


def _get_canonical_labels(labels: DataFrame) -> DataFrame:
    return labels.filter("canonical").selectExpr(
        "value AS replacement", "row_count AS replacement_count", "first_seen"
    )
