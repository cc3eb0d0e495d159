"""Approximate column profiles that scan the data once and shuffle only fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.operators.profiling import QUARTILES, aggregate_columns


def approx_cardinality(df: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Return each column's exact ``filled_count`` and its ``distinct_estimate``.

    The default HyperLogLog size has a standard error of 0.8%.
    """

    def estimate_distinct(column: str) -> Column:
        # Hash first, because the sketch skips empty strings and supports only a few types.
        hashed = F.when(F.isnotnull(column), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, sketch_bits))

    return aggregate_columns(
        df, filled_count=F.count, distinct_estimate=estimate_distinct
    )


def approx_quartiles(df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Return one row per numeric column and ``quartile``, with ``estimate`` and ``number_count``.

    Each estimate is a value from the column, with a relative rank error of at most ``rank_error``.
    """

    def estimate_quartiles(column: str) -> Column:
        return F.percentile_approx(
            column, list(QUARTILES.values()), math.ceil(1 / rank_error)
        )

    column_stats = aggregate_columns(
        df, number_count=F.count, estimates=estimate_quartiles
    )
    return column_stats.withColumn("quartile", F.explode(F.lit([1, 2, 3]))).select(
        "column_name",
        "quartile",
        "number_count",
        F.try_element_at("estimates", "quartile").alias("estimate"),
    )


def approx_frequent_values(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the frequent values of each text column, with ``count_estimate`` and ``filled_count``.

    Includes every value found in more than ``min_share`` of the non-null rows, and none found in
    less than half of that share. The count error is less than a tenth of that share.
    """
    share_threshold = 0.75 * min_share
    # The sketch counts null as a value. Its error is at most 3.5 / max_tracked of the input rows.
    k = math.ceil(1 / share_threshold) + 1
    max_tracked = math.ceil(40 / min_share)

    def estimate_top_k(column: str) -> Column:
        return F.call_function(
            "approx_top_k", F.col(column), F.lit(k), F.lit(max_tracked)
        )

    top_values = aggregate_columns(df, top=estimate_top_k, filled_count=F.count).select(
        "column_name",
        F.inline("top").alias("field_value", "count_estimate"),
        "filled_count",
    )
    is_frequent = F.col("count_estimate") >= share_threshold * F.col("filled_count")
    return top_values.filter(F.isnotnull("field_value") & is_frequent)
