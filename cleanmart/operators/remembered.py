"""Incremental similarity self-join for recurring jobs. Compares only pairs involving a new text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cleanmart.checkpoints import measure
from cleanmart.concurrency import run_in_parallel
from cleanmart.operators.ordering import union_sources
from cleanmart.operators.similarity import (
    to_ordered_value_pairs,
    similar_rows,
    similarity_join,
)
from cleanmart.operators.skew import lookup
from cleanmart.sources.tables import ParquetTable


def find_similar_rows_cached(
    df: DataFrame, column: str, cutoff: float, cache_dir: str
) -> DataFrame:
    """Return the ``left`` and ``right`` structs of ``similar_rows`` for distinct, unnormalized texts.

    Processed texts and their matching pairs are cached in ``cache_dir``. Pairs are written before
    texts, so a failure between the two writes only causes some pairs to be recomputed.
    """
    spark = df.sparkSession
    texts_table, pairs_table = (
        ParquetTable(
            spark, f"{cache_dir}/cutoff-{cutoff}/{name}", StructType.fromDDL(ddl)
        )
        for name, ddl in [
            ("texts", "text string"),
            ("pairs", "value_a string, value_b string"),
        ]
    )
    input_rows = measure(
        df.select(F.col(column).alias("text"), F.struct(*df.columns).alias("row"))
    )
    cached_texts = texts_table.read()
    new_texts = measure(
        input_rows.df.select("text").dropna().join(cached_texts, "text", "left_anti")
    )

    def match_within_new() -> DataFrame:
        return to_ordered_value_pairs(
            similar_rows(new_texts.df, "text", cutoff, compare=F.col), "text"
        )

    def match_against_cached() -> DataFrame:
        join_inputs = cached_texts.toDF("value_a"), new_texts.df.toDF("value_b")
        return similarity_join(*join_inputs, "value_a", "value_b", cutoff)

    if new_texts.rows:
        tasks = (
            [match_within_new]
            if cached_texts.isEmpty()
            else [match_within_new, match_against_cached]
        )
        pairs_table.append(union_sources(*run_in_parallel(spark, *tasks)))
        texts_table.append(new_texts.df)

    cached_pairs = pairs_table.read().selectExpr(
        "least(value_a, value_b)", "greatest(value_a, value_b)"
    )
    matches = cached_pairs = cached_pairs.toDF("left_text", "right_text")
    for side in ("left", "right"):
        lookup_table = input_rows.project(**{f"{side}_text": "text", side: "row"})
        matches = lookup(
            matches, lookup_table, f"{side}_text", "inner", keys_from=cached_pairs
        )
    return matches.select("left", "right").distinct()
