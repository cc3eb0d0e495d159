"""Candidate pair generation for similarity joins, using an equi-join with no false negatives.

The join keys are the ``signatures`` of the texts. The join condition also applies a bitmap filter:
inserting or deleting a character flips at most one bit of a text's bitmap, so the bitmaps of a
matching pair have a small Hamming distance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.checkpoints import (
    BYTES_PER_FIELD,
    MeasuredDataFrame,
    checkpoint,
    checkpoint_with,
    fits_broadcast,
    row_size_bytes,
)
from cleanmart.operators.signatures import (
    SignatureSpec,
    select_schemes,
    signature_bounds,
)
from cleanmart.operators.skew import Expansion, bucket_join

PROBES_PER_TASK = 20_000_000

_BITMAP_WORDS = 3
_WORD_BITS = 62
_BITMAP = [f"bits{word}" for word in range(_BITMAP_WORDS)]
_SUMMARY = ["id", "length", *_BITMAP]


@dataclass(frozen=True)
class PreparedTexts:
    """Rows prepared for matching, with the columns ``row``, ``id``, ``text`` and ``length``."""

    table: MeasuredDataFrame
    shortest: int
    longest: int
    max_indexed: int
    max_probes: int


def validate_cutoff(cutoff: float) -> None:
    """Raise ``ValueError`` for a cutoff outside (0, 100], which would match all pairs or none."""
    if not 0 < cutoff <= 100:
        raise ValueError(f"cutoff must be above 0 and at most 100, not {cutoff!r}")


def prepare_texts(df: DataFrame, text: Column, cutoff: float) -> PreparedTexts:
    """Drop rows with null ``text``, add ids, collect metrics and checkpoint, without a shuffle."""
    validate_cutoff(cutoff)
    rows = df.select(F.struct(*df.columns).alias("row"), text.alias("text")).dropna(
        subset="text"
    )
    rows_with_ids = rows.selectExpr(
        "*", "monotonically_increasing_id() AS id", "bigint(length(text)) AS length"
    )
    max_indexed_sql, max_probes_sql = signature_bounds(cutoff)
    checkpointed, metrics = checkpoint_with(
        rows_with_ids,
        rows=F.count("*"),
        size=F.sum(row_size_bytes(rows.schema)),
        shortest=F.min("length"),
        longest=F.max("length"),
        max_indexed=F.sum(F.expr(max_indexed_sql)),
        max_probes=F.sum(F.expr(max_probes_sql)),
    )
    metrics = {name: math.ceil(value or 0) for name, value in metrics.items()}
    return PreparedTexts(
        MeasuredDataFrame(checkpointed, metrics.pop("rows"), metrics.pop("size")),
        **metrics,
    )


def spread_by_probes(texts: PreparedTexts) -> PreparedTexts:
    """Repartition texts and add their bitmaps for a signature join, unless already done.

    Spark sizes tasks by input bytes, but the cost of these tasks depends on their probe count.
    """
    rows = texts.table.df
    if set(_BITMAP) <= set(rows.columns):
        return texts
    cores = rows.sparkSession.sparkContext.defaultParallelism
    repartitioned = rows.repartition(
        max(cores, math.ceil(texts.max_probes / PROBES_PER_TASK)), "id"
    )
    bitmap_exprs = (
        f"{_bitmap_word(word)} AS {name}" for word, name in enumerate(_BITMAP)
    )
    checkpointed = checkpoint(repartitioned.selectExpr("*", *bitmap_exprs))
    return replace(texts, table=replace(texts.table, df=checkpointed))


def signatures_fit_broadcast(longer: PreparedTexts, shorter: PreparedTexts) -> bool:
    """Return whether ``candidate_pairs`` can broadcast signatures instead of shuffling them."""
    row_count = min(longer.max_indexed, shorter.max_probes)
    columns = ["signature", "start", *_SUMMARY]
    return fits_broadcast(
        longer.table.df.sparkSession, row_count * len(columns) * BYTES_PER_FIELD
    )


def candidate_pairs(
    longer: PreparedTexts, shorter: PreparedTexts, cutoff: float, same_length: Column
) -> DataFrame:
    """Return ``(long_id, short_id)`` pairs that may reach ``cutoff``, possibly with duplicates.

    The text from ``longer`` is at least as long as that from ``shorter``. Pairs of equal length
    are kept only where ``same_length`` is true, so that callers can exclude mirrored pairs.
    """
    schemes = select_schemes(cutoff, longer.shortest, longer.longest)
    position_filter = F.expr(
        " AND ".join(f"({scheme.condition()})" for scheme in schemes)
    )
    index, probes = signature_tables(longer, shorter, cutoff)
    return join_on_signature(
        index, probes, may_match(cutoff, same_length) & position_filter
    )


def signature_tables(
    longer: PreparedTexts, shorter: PreparedTexts, cutoff: float
) -> tuple[Expansion, Expansion]:
    """Return the index signatures of ``longer`` and the probe signatures of ``shorter``."""
    schemes = select_schemes(cutoff, longer.shortest, longer.longest)
    build_index = partial(sign_as, "long", [scheme.index() for scheme in schemes])
    build_probes = partial(sign_as, "short", [scheme.probes() for scheme in schemes])
    return (
        Expansion(spread_by_probes(longer).table.df, build_index, longer.max_indexed),
        Expansion(spread_by_probes(shorter).table.df, build_probes, shorter.max_probes),
    )


def sign_as(
    side: str, signings: Sequence[SignatureSpec], texts: DataFrame
) -> DataFrame:
    """Generate all signatures of prepared rows, prefixing the other columns with ``side``."""
    query = " UNION ALL ".join(spec.query("{texts}", _SUMMARY) for spec in signings)
    names = [f"{side}_{name}" for name in ["start", *_SUMMARY]]
    return texts.sparkSession.sql(query, texts=texts).toDF("signature", *names)


def join_on_signature(
    index: Expansion, probes: Expansion, condition: Column
) -> DataFrame:
    """Join the ``long`` and ``short`` outputs of ``sign_as`` and return the id pairs."""
    return bucket_join(index, probes, "signature", condition).select(
        "long_id", "short_id"
    )


def may_match(cutoff: float, same_length: Column) -> Column:
    """Check that a pair is in (long, short) order and passes the length and bitmap filters."""
    hamming_distance = " + ".join(
        f"bit_count(long_{name} ^ short_{name})" for name in _BITMAP
    )
    min_edits = f"greatest({hamming_distance}, long_length - short_length)"
    within_edit_limit = F.expr(
        f"100 * {min_edits} <= {100 - math.floor(cutoff)} * (long_length + short_length)"
    )
    length_diff = F.expr("long_length - short_length")
    return within_edit_limit & ((length_diff > 0) | ((length_diff == 0) & same_length))


def _bitmap_word(word: int) -> str:
    """Build the SQL expression for one word of the bitmap.

    Each character that hashes to this word sets the first clear bit at or above its hash slot.
    """
    slot_mask = f"shiftleft(1L, pmod(hash(letter) div {_BITMAP_WORDS}, {_WORD_BITS}))"
    return f"""aggregate(split(text, ''), 0L, (bits, letter) -> IF(
        pmod(hash(letter), {_BITMAP_WORDS}) = {word},
        (bits | (bits + {slot_mask})) & {2**_WORD_BITS - 1}L,
        bits))"""
