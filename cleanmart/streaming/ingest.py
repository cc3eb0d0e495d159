"""Streaming order ingestion: parse landed files, repair codes, and deduplicate order lines.

Each job stores its checkpoint and tables under ``output_dir`` and returns its output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.concurrency import run_in_parallel
from cleanmart.functions.text import normalize_code
from cleanmart.operators.columns import tag_source
from cleanmart.operators.lines import LINE_KEY, repair_lines
from cleanmart.operators.ordering import union_sources
from cleanmart.operators.snapping import snap_to_master
from cleanmart.sources.datasets import ORDER_FIELDS, RAW_ORDERS
from cleanmart.sources.feeds import (
    FEEDS,
    Feed,
    data_lines,
    parse_order_lines,
    malformed_lines,
)
from cleanmart.sources.text_files import number_lines, stream_lines
from cleanmart.streaming.runner import (
    BatchedTable,
    run_available_now,
    stream_raw_orders,
)

_LINE_SCHEMA = "feed string, file_name string, line_no bigint"
RECORD_SCHEMA = ", ".join([_LINE_SCHEMA, *(f"{name} string" for name in ORDER_FIELDS)])
QUARANTINE_SCHEMA = f"{_LINE_SCHEMA}, line_text string"
CODE_SCHEMA = "row_no bigint, pcode string, outcome string"


def ingest_order_files(spark: SparkSession, landing: str, output_dir: str) -> DataFrame:
    """Append records from new files in ``<landing>/<feed>`` to the raw ``history`` table.

    Malformed lines are written to ``quarantine``.
    """
    history = BatchedTable(spark, f"{output_dir}/history", RECORD_SCHEMA)
    quarantine = BatchedTable(spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA)

    def read_feed(feed: Feed) -> DataFrame:
        lines = repair_lines(
            stream_lines(spark, f"{landing}/{feed.name}"), feed.line_repairs
        )
        return tag_source(parse_order_lines(lines, feed), "feed", feed.name)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = data_lines(number_lines(batch_df))
        valid_df = parsed_df.filter("well_formed").select(
            "feed", *LINE_KEY, *ORDER_FIELDS
        )
        run_in_parallel(
            spark,
            lambda: history.write(valid_df, batch_id),
            lambda: quarantine.write(malformed_lines(parsed_df, "feed"), batch_id),
        )

    run_available_now(
        union_sources(*map(read_feed, FEEDS)), f"{output_dir}/progress", write_batch
    )
    return history.read().drop("batch_id")


def snap_codes(
    spark: SparkSession, landing: str, output_dir: str, feed: Feed, master: DataFrame
) -> DataFrame:
    """Match incoming product codes to ``master`` and append each code and outcome to ``codes``."""
    codes = BatchedTable(spark, f"{output_dir}/codes", CODE_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        codes.write(snap_to_master(batch_df, "pcode", master, "row_no"), batch_id)

    orders = stream_raw_orders(spark, landing)
    normalized_df = orders.select(
        "row_no", normalize_code(feed.code_field).alias("pcode")
    )
    run_available_now(normalized_df, f"{output_dir}/progress", write_batch)
    return codes.read().drop("batch_id")


def dedup_orders(spark: SparkSession, landing: str, output_dir: str) -> DataFrame:
    """Deduplicate order lines, ignoring ``raw_id``, and append first occurrences to ``orders``.

    Duplicates can arrive months later, so there is no watermark. ``dropDuplicates`` would keep an
    arbitrary row within a batch, so an aggregation selects the earliest instead. A group is emitted
    only while all its rows share one batch timestamp, so it is emitted exactly once.
    """
    orders = BatchedTable(spark, f"{output_dir}/orders", RAW_ORDERS)
    dedup_columns = [name for name in ORDER_FIELDS if name != "raw_id"]
    deduped_df = (
        stream_raw_orders(spark, landing)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*dedup_columns)
        .agg(
            F.min(F.struct("received_at", "row_no", "raw_id")).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    new_lines = deduped_df.filter("is_new").select(*dedup_columns, "first.*")
    run_available_now(
        new_lines, f"{output_dir}/progress", orders.write, "update", large_state=True
    )
    return orders.read().drop("batch_id")
