"""Streaming aggregations that monitor the incoming feeds.

Restarts do not double-count rows. There is no watermark, so late rows are always counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.functions.text import normalize_code, normalize_label
from cleanmart.functions.values import encode_values
from cleanmart.operators.columns import is_incomplete
from cleanmart.operators.joins import lookup_values
from cleanmart.plans.cleaning import order_timestamp
from cleanmart.sources.datasets import ORDER_FIELDS
from cleanmart.sources.feeds import FEEDS, Feed
from cleanmart.sources.tables import read_optional, write_stage
from cleanmart.streaming.runner import (
    BatchedTable,
    run_available_now,
    stream_both_feeds,
    stream_raw_orders,
)

MODE_SCHEMA = """
    pcode string, row_count bigint, null_count bigint, category string, category_count bigint"""
QUALITY_SCHEMA = """
    feed string, received_day date, row_count bigint, incomplete_rows bigint, bad_dates bigint,
    unknown_codes bigint, max_delay_days int"""


def track_category_modes(
    spark: SparkSession, landing: str, output_dir: str, feed: Feed
) -> DataFrame:
    """Update and return the ``modes`` table, which holds each product's most frequent category.

    The counts per product and label are kept in Spark's state store, which commits them together
    with the stream's checkpoint.
    """
    path = f"{output_dir}/modes"

    def write_modes(counts: DataFrame, batch_id: int) -> None:
        row_count = F.col("count")
        has_label = F.isnotnull("label")
        modes = counts.groupBy("pcode").agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(has_label, 0).otherwise(row_count)).alias("null_count"),
            F.min(F.when(has_label, F.struct(-row_count, "label")))["label"].alias(
                "category"
            ),
            F.max(F.when(has_label, row_count).otherwise(0)).alias("category_count"),
        )
        write_stage(modes, path)

    labels = stream_raw_orders(spark, landing).select(
        normalize_code(feed.code_field).alias("pcode"),
        normalize_label(feed.category_field).alias("label"),
    )
    counts = labels.dropna(subset="pcode").groupBy("pcode", "label").count()
    run_available_now(counts, f"{output_dir}/progress", write_modes, "complete")
    return read_optional(spark, path, MODE_SCHEMA)


def track_feed_quality(
    spark: SparkSession, landing: str, output_dir: str, master: DataFrame
) -> DataFrame:
    """Update and return the ``quality`` table of cumulative ``compute_feed_quality`` metrics.

    Each batch stores a few rows of partial counts, which are aggregated into the report.
    """
    path = f"{output_dir}/quality"
    batch_metrics = BatchedTable(spark, f"{output_dir}/batches", QUALITY_SCHEMA)
    count_columns = ["row_count", "incomplete_rows", "bad_dates", "unknown_codes"]

    def write_report(batch_df: DataFrame, batch_id: int) -> None:
        batch_metrics.write(compute_feed_quality(batch_df, master), batch_id)
        by_day = batch_metrics.read().groupBy("feed", "received_day")
        sums = [F.sum(name).alias(name) for name in count_columns]
        write_stage(
            by_day.agg(*sums, F.max("max_delay_days").alias("max_delay_days")), path
        )

    run_available_now(
        stream_both_feeds(spark, landing), f"{output_dir}/progress", write_report
    )
    return read_optional(spark, path, QUALITY_SCHEMA)


def compute_feed_quality(orders: DataFrame, master: DataFrame) -> DataFrame:
    """Compute incomplete rows, bad dates, unknown codes and max delay per feed and day received."""
    feed_exprs = {
        "date_text": {feed.name: F.col(feed.date_field) for feed in FEEDS},
        "order_ts": {feed.name: order_timestamp(feed) for feed in FEEDS},
        "pcode": {feed.name: normalize_code(feed.code_field) for feed in FEEDS},
    }
    parsed_df = orders.select(
        "feed",
        "row_no",
        F.col("received_at").cast("date").alias("received_day"),
        is_incomplete(ORDER_FIELDS).alias("incomplete"),
        *(
            encode_values("feed", exprs).alias(name)
            for name, exprs in feed_exprs.items()
        ),
    )
    known_codes = master.select("pcode", F.lit(True)).distinct()
    delay_days = F.datediff("received_day", F.col("order_ts").cast("date"))
    return (
        lookup_values(parsed_df, "pcode", known_codes, "known")
        .groupBy("feed", "received_day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("incomplete").alias("incomplete_rows"),
            (F.count("date_text") - F.count("order_ts")).alias("bad_dates"),
            (F.count("pcode") - F.count("known")).alias("unknown_codes"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
