"""Run the streaming jobs by replaying the archived tables.

Each query writes its input in several batches. The job runs to completion after each batch and is
restarted for the next, so every query exercises recovery after a restart.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.concurrency import run_in_parallel
from cleanmart.functions.values import encode_values
from cleanmart.queries.inputs import (
    SNAPSHOTS,
    read_both_feeds,
    product_master,
    raw_orders,
    restore_warehouse,
)
from cleanmart.sources.datasets import read_dataset
from cleanmart.sources.feeds import CATALOG, FEEDS, WEB
from cleanmart.sources.text_files import write_lines
from cleanmart.streaming import enrichment, ingest, loads, monitors
from cleanmart.streaming.replay import arrival_time, deliver, replay, split_deliveries
from cleanmart.warehouse.reports import join_dimensions
from cleanmart.warehouse.schema import DIM_CUSTOMERS, ORDER_LINE_KEY, Warehouse

_FACT_VALUES = ["invoice_num", "date_id", "product_pcode", "quantity"]


def stream_ingest_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and parse order files as they arrive; return each raw record exactly once."""
    batches = _split_by_arrival(read_dataset(spark, data_dir, "feed_lines"))
    write_batch = partial(_deliver_by_feed, write=partial(write_lines, mode="append"))
    return replay(spark, batches, ingest.ingest_order_files, write_batch).drop(
        "line_no"
    )


def stream_snap_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the product codes of incoming web orders against the product master."""
    job = partial(ingest.snap_codes, feed=WEB, master=product_master(spark, data_dir))
    return replay(spark, _split_by_arrival(raw_orders(spark, data_dir, WEB)), job)


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate catalog order lines, keeping the first, however late the duplicates arrive."""
    return replay(
        spark,
        _split_by_arrival(raw_orders(spark, data_dir, CATALOG)),
        ingest.dedup_orders,
    )


def stream_category_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each product's most frequent category, so imputation need not rescan the history."""
    job = partial(monitors.track_category_modes, feed=CATALOG)
    return replay(spark, _split_by_arrival(raw_orders(spark, data_dir, CATALOG)), job)


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor both feeds by day for incomplete rows, bad dates, unknown codes and lateness."""
    job = partial(monitors.track_feed_quality, master=product_master(spark, data_dir))
    return replay(
        spark,
        _split_by_arrival(read_both_feeds(spark, data_dir)),
        job,
        _deliver_by_feed,
    )


def stream_enrich_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming catalog orders with customer names, even if the web invoice arrives later."""
    batches = _split_by_arrival(read_both_feeds(spark, data_dir))
    return replay(spark, batches, enrichment.enrich_customers, _deliver_by_feed)


def stream_load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged orders into the warehouse batch by batch; return the inserted facts."""
    warehouse = restore_warehouse(spark, data_dir, *SNAPSHOTS)
    batches = split_deliveries(
        read_dataset(spark, data_dir, "staged_orders"), F.col("id")
    )
    job = partial(
        loads.load_facts, master=product_master(spark, data_dir), warehouse=warehouse
    )
    new_facts = _with_customers(
        replay(spark, batches, job).dropna(subset="load_id"), warehouse
    )
    return new_facts.select(
        *ORDER_LINE_KEY,
        "id",
        "transaction_id",
        "customer_id",
        "customer_name",
        *_FACT_VALUES,
    )


def load_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental clean-and-load job once per arrival year; return the final facts."""
    warehouse = restore_warehouse(spark, data_dir)
    orders = read_both_feeds(spark, data_dir)
    received_year = F.year("received_at")
    years = sorted(row[0] for row in orders.select(received_year).distinct().collect())
    batches = [orders.filter(received_year == year) for year in years] or [orders]
    job = partial(
        loads.load_incrementally,
        master=product_master(spark, data_dir),
        warehouse=warehouse,
    )
    facts = _with_customers(replay(spark, batches, job, _deliver_by_feed), warehouse)
    load_year = (
        encode_values("load_id", dict(enumerate(years))).cast("int").alias("load_year")
    )
    return facts.select(
        *ORDER_LINE_KEY, load_year, "transaction_id", *_FACT_VALUES, "customer_name"
    )


def _split_by_arrival(rows: DataFrame) -> list[DataFrame]:
    return split_deliveries(rows, arrival_time())


def _deliver_by_feed(
    rows: DataFrame, landing: str, write: Callable[[DataFrame, str], None] = deliver
) -> None:
    write_tasks = [
        partial(
            write, rows.filter(F.col("feed") == feed.name), f"{landing}/{feed.name}"
        )
        for feed in FEEDS
    ]
    run_in_parallel(rows.sparkSession, *write_tasks)


def _with_customers(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    return join_dimensions(facts, {DIM_CUSTOMERS: warehouse.read(DIM_CUSTOMERS)})
