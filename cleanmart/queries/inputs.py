"""Load job inputs from a data directory: feeds, files, the product master and the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.checkpoints import new_scratch_path
from cleanmart.concurrency import run_in_parallel
from cleanmart.functions.text import normalize_code
from cleanmart.operators.columns import tag_source
from cleanmart.operators.ordering import union_sources
from cleanmart.sources.datasets import dataset_path, read_dataset
from cleanmart.sources.feeds import FEEDS, Feed
from cleanmart.sources.products import read_master
from cleanmart.sources.text_files import write_lines
from cleanmart.warehouse.schema import (
    DIM_CUSTOMERS,
    DIM_DATE,
    FACT_ORDERS,
    DIM_PRODUCTS,
    TableSpec,
    Warehouse,
)

# Maps each warehouse table to its snapshot dataset.
SNAPSHOTS = {
    DIM_DATE: "dw_dates",
    DIM_PRODUCTS: "dw_products",
    DIM_CUSTOMERS: "dw_customers",
    FACT_ORDERS: "dw_facts",
}


def raw_orders(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the raw orders of one feed."""
    return read_dataset(spark, data_dir, feed.dataset)


def read_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw orders of both feeds, tagged with a ``feed`` column."""
    return for_each_feed(spark, partial(raw_orders, spark, data_dir))


def for_each_feed(spark: SparkSession, job: Callable[[Feed], DataFrame]) -> DataFrame:
    """Run ``job`` for both feeds in parallel and union the results, tagged with ``feed``."""
    results = run_in_parallel(spark, *(partial(job, feed) for feed in FEEDS))
    return union_sources(*map(_tag_feed, results, FEEDS))


def product_codes(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Return ``row_no`` and the normalised ``pcode`` for each row of one feed."""
    orders = raw_orders(spark, data_dir, feed)
    return orders.select("row_no", normalize_code(feed.code_field).alias("pcode"))


def read_all_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``product_codes`` for both feeds, tagged with a ``feed`` column."""
    return for_each_feed(spark, partial(product_codes, spark, data_dir))


def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product master with typed columns."""
    return read_master(spark, dataset_path(data_dir, "product_master"))


def read_archived_lines(
    spark: SparkSession, data_dir: str, feed_name: str
) -> DataFrame:
    """Read the archived file lines of one feed: web, catalog or products."""
    return read_dataset(spark, data_dir, "feed_lines").filter(
        F.col("feed") == feed_name
    )


def restore_files(spark: SparkSession, data_dir: str, *feed_names: str) -> str:
    """Restore archived text files, one subdirectory per feed, and return the landing directory."""
    landing_dir = new_scratch_path(spark, "landing")
    write_tasks = [
        partial(
            write_lines,
            read_archived_lines(spark, data_dir, feed_name),
            f"{landing_dir}/{feed_name}",
        )
        for feed_name in feed_names
    ]
    run_in_parallel(spark, *write_tasks)
    return landing_dir


def restore_warehouse(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> Warehouse:
    """Create a writable warehouse seeded with the snapshots of the given tables."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    copy_tasks = [
        partial(
            warehouse.table(spec).append, read_dataset(spark, data_dir, SNAPSHOTS[spec])
        )
        for spec in specs
    ]
    run_in_parallel(spark, *copy_tasks)
    return warehouse


def _tag_feed(df: DataFrame, feed: Feed) -> DataFrame:
    return tag_source(df, "feed", feed.name).select("feed", *df.columns)
