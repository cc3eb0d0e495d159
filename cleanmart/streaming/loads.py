"""Load the warehouse incrementally as orders arrive.

Loads are idempotent: only missing rows are inserted, so a retried batch adds no duplicates. Each
fact's ``load_id`` is the ID of the batch that inserted it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.checkpoints import scratch_scope
from cleanmart.concurrency import run_in_parallel
from cleanmart.plans.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    converted_schema,
    prepare_orders,
)
from cleanmart.plans.integration import (
    enrich_catalog_orders,
    integrate_orders,
    stage_cleaned_feeds,
    stage_prepared_feeds,
)
from cleanmart.sources.datasets import INTEGRATED_ORDERS, RAW_ORDERS
from cleanmart.sources.feeds import FEEDS, Feed
from cleanmart.sources.tables import stream_reader
from cleanmart.sources.text_files import with_position
from cleanmart.streaming.ingest import ingest_order_files
from cleanmart.streaming.runner import (
    BatchedTable,
    run_available_now,
    stream_both_feeds,
)
from cleanmart.warehouse.load import load_warehouse
from cleanmart.warehouse.schema import FACT_ORDERS, Warehouse


def load_facts(
    spark: SparkSession,
    landing: str,
    output_dir: str,
    master: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Load new Parquet files of integrated orders from ``landing`` and return all facts."""

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_warehouse(batch_df, master, warehouse, load_id=batch_id)

    stream = stream_reader(spark, INTEGRATED_ORDERS).parquet(landing)
    run_available_now(stream, f"{output_dir}/progress", load_batch)
    return warehouse.read(FACT_ORDERS)


def load_incrementally(
    spark: SparkSession,
    landing: str,
    output_dir: str,
    master: DataFrame,
    warehouse: Warehouse,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Append new raw rows from ``<landing>/<feed>`` to ``history``, then clean and load it.

    Frequencies, modes and name clusters depend on the entire feed, so each run cleans the full
    history, although only new rows are converted and only new names are compared.
    Existing facts are never updated. Returns all facts.
    """
    history = BatchedTable(spark, f"{output_dir}/history", f"{RAW_ORDERS}, feed string")

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        history.write(batch_df, batch_id)
        prepare = partial(
            _update_prepared_history, history, batch_id, f"{output_dir}/prepared"
        )
        feeds = run_in_parallel(spark, *(partial(prepare, feed) for feed in FEEDS))
        _clean_and_load(
            stage_prepared_feeds, feeds, output_dir, master, warehouse, rules, batch_id
        )

    run_available_now(
        stream_both_feeds(spark, landing), f"{output_dir}/progress", load_batch
    )
    return warehouse.read(FACT_ORDERS)


@scratch_scope()
def load_files_incrementally(
    spark: SparkSession,
    landing: str,
    output_dir: str,
    master: DataFrame,
    warehouse: Warehouse,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Load raw text files like ``load_incrementally``, reading each file only once.

    The history is cleaned in file name and line number order, and its facts have no ``load_id``.
    """
    history = with_position(ingest_order_files(spark, landing, output_dir), "row_no")
    feeds = [history.filter(F.col("feed") == feed.name) for feed in FEEDS]
    _clean_and_load(
        stage_cleaned_feeds, feeds, output_dir, master, warehouse, rules, load_id=None
    )
    return warehouse.read(FACT_ORDERS)


def _update_prepared_history(
    history: BatchedTable, batch_id: int, folder: str, feed: Feed
) -> DataFrame:
    """Convert this batch, backfill missing preceding ones, and return the feed's converted rows."""
    prepared = BatchedTable(
        history.spark, f"{folder}/{feed.name}", converted_schema(feed)
    )
    raw_df = history.read().filter(F.col("feed") == feed.name)
    start_batch_id = batch_id
    while start_batch_id and not prepared.has(start_batch_id - 1):
        start_batch_id -= 1
    for i in range(start_batch_id, batch_id + 1):
        prepared.write(prepare_orders(raw_df.filter(F.col("batch_id") == i), feed), i)
    return prepared.read().drop("batch_id")


def _clean_and_load(
    stage_feeds: Callable[..., list[DataFrame]],
    feeds: Sequence[DataFrame],
    output_dir: str,
    master: DataFrame,
    warehouse: Warehouse,
    rules: CleaningRules,
    load_id: int | None,
) -> None:
    cleaned_dir = f"{output_dir}/cleaned"
    name_cache_dir = f"{output_dir}/similar_names"
    web, catalog = stage_feeds(*feeds, master, cleaned_dir, rules, name_cache_dir)
    orders = integrate_orders(web, enrich_catalog_orders(catalog, web))
    load_warehouse(orders, master, warehouse, load_id)
