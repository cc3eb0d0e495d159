"""Remove boilerplate: lines that many documents share. Uses built-in functions only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.checkpoints import scratch_table
from cleanmart.llm.corpus import (
    ROW_KEY,
    join_as_struct,
    select_id_and_text,
    row_key,
    text_or_empty,
)
from cleanmart.llm.words import WHITE_SPACE
from cleanmart.operators.skew import lookup

MIN_DOCUMENTS = 10

# Two hashes of 64 bits keep the lines of any corpus apart.
_LINE_HASH = ["hash_a", "hash_b"]


def dedup_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = 1
) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_documents`` documents.

    Lines end at line feeds. A line's key is the line stripped of ASCII white space, with A to Z in
    lower case; keys shorter than ``min_chars`` never count. Returns ``doc_id``, the remaining
    ``text``, ``n_lines`` before dropping and ``n_dropped``.

    A null or empty text is one empty line, and a very long one is split whole. Rows that share an
    id, or that have none, count as one document, and each of them gets its own result. Other
    columns are ignored, and an empty table gives no rows.
    """
    marked, cut = _with_deduplicated_text(
        select_id_and_text(docs), min_documents, min_chars
    )
    return marked.select(
        "doc_id",
        F.coalesce(F.col(cut)["text"], "text").alias("text"),
        F.size(_split_lines()).cast("bigint").alias("n_lines"),
        F.coalesce(F.col(cut)["n_dropped"], F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def strip_common_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = 1
) -> DataFrame:
    """All rows and columns of ``docs``, with the text of ``dedup_lines``. Null stays null."""
    marked, cut = _with_deduplicated_text(docs, min_documents, min_chars)
    return marked.withColumn("text", F.coalesce(F.col(cut)["text"], "text")).drop(cut)


def _with_deduplicated_text(
    docs: DataFrame, min_documents: int, min_chars: int
) -> tuple[DataFrame, str]:
    """Add a struct of the new ``text`` and ``n_dropped``, null where nothing changes."""
    marked, name = join_as_struct(
        docs, _find_common_line_positions(docs, min_documents, min_chars)
    )
    dropped = F.col(name)["positions"]

    def reassemble(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(kept, lambda position: lines[position]), "\n")

    # Passing the lines through a one-element array splits the text once, not once per line.
    text = F.transform(F.array(_split_lines()), reassemble)[0]
    cut = F.struct(text.alias("text"), F.size(dropped).alias("n_dropped"))
    return marked.withColumn(name, F.when(dropped.isNotNull(), cut)), name


def _find_common_line_positions(
    docs: DataFrame, min_documents: int, min_chars: int
) -> DataFrame:
    """The ``positions`` of the lines to drop, per row. Only hashes are shuffled, never lines."""
    stripped = F.btrim("line", F.lit(WHITE_SPACE))
    key = F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    hashes = [F.xxhash64(F.lit(name), "key").alias(name) for name in _LINE_HASH]
    lines = scratch_table(
        docs.select(*row_key(), _split_lines().alias("lines"))
        .select(*ROW_KEY, F.posexplode_outer("lines").alias("position", "line"))
        .filter(F.length(stripped) >= min_chars)
        .withColumn("key", key)
        .select(*ROW_KEY, "position", *hashes),
        "line-hashes",
    )
    common = (
        lines.select(*_LINE_HASH, "doc_id")
        .distinct()
        .groupBy(*_LINE_HASH)
        .count()
        .filter(F.col("count") >= min_documents)
        .select(*_LINE_HASH)
    )
    return (
        lookup(lines, common, _LINE_HASH, "left_semi")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("position").alias("positions"))
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")
