"""Scheduled ETL job that loads raw order files into a star schema."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cleanmart.checkpoints import scratch_scope
from cleanmart.concurrency import run_in_parallel
from cleanmart.filesystem import require_disjoint_paths
from cleanmart.plans.cleaning import DEFAULT_RULES, CleaningRules
from cleanmart.plans.integration import (
    integrate_orders,
    stage_cleaned_feeds,
    stage_enriched_catalog,
)
from cleanmart.plans.staging import (
    quarantine_malformed,
    stage_master,
    stage_order_records,
)
from cleanmart.sources.csv_files import write_csv
from cleanmart.sources.feeds import FEEDS, Feed, as_raw_orders, summarize_files
from cleanmart.warehouse.load import load_warehouse
from cleanmart.warehouse.schema import Warehouse

logger = logging.getLogger(__name__)


@scratch_scope()
def run_orders_etl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    master_path: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    strict_headers: bool = False,
) -> dict[str, int]:
    """Repair, clean, enrich, integrate and load all orders; return inserted row counts per table.

    ``input_dir`` contains the required ``web`` and ``catalog`` directories. Optional price lists
    are read from ``products``, unless ``master_path`` points to another product master.
    ``output_dir`` receives ``records``, ``products``, ``quarantine``, ``reports``, ``cleaned``,
    ``enriched``, the ``integrated`` CSV and the ``warehouse``.

    Fields are read by position. Files with an unexpected header are reported, and with
    ``strict_headers`` they fail the job; ``intake.admit_order_files`` can standardize them first.

    Each stage overwrites only its own output, and the load inserts only new orders, so the job is
    safe to rerun after a failure.
    """

    def read_feed(feed: Feed) -> DataFrame:
        parsed = stage_order_records(
            spark, f"{input_dir}/{feed.name}", feed, output_dir
        )
        run_in_parallel(
            spark,
            partial(quarantine_malformed, parsed, feed, output_dir),
            partial(_write_file_report, parsed, feed, output_dir, strict_headers),
        )
        return as_raw_orders(parsed)

    require_disjoint_paths(spark, input_dir, output_dir)
    raw_web, raw_catalog = run_in_parallel(
        spark, *(partial(read_feed, feed) for feed in FEEDS)
    )
    master = stage_master(spark, master_path or f"{input_dir}/products", output_dir)
    web, _ = stage_cleaned_feeds(
        raw_web, raw_catalog, master, f"{output_dir}/cleaned", rules
    )
    enriched = stage_enriched_catalog(
        spark, f"{output_dir}/cleaned", f"{output_dir}/enriched"
    )
    orders = integrate_orders(web, enriched)
    _, inserted_counts = run_in_parallel(
        spark,
        partial(write_csv, orders, f"{output_dir}/integrated"),
        partial(
            load_warehouse, orders, master, Warehouse(spark, f"{output_dir}/warehouse")
        ),
    )
    return inserted_counts


def _write_file_report(
    examined: DataFrame, feed: Feed, output_dir: str, strict_headers: bool
) -> None:
    """Write a data quality report for a feed's files. Fail if the feed has no lines.

    Loads are insert-only, so orders loaded while the other feed was missing would keep their
    unresolved customers permanently.
    """
    observation = Observation()
    path = f"{output_dir}/reports/files/{feed.name}"
    metrics = [
        F.count("*").alias("files"),
        F.count_if(~F.col("header_ok")).alias("unusual"),
    ]
    write_csv(summarize_files(examined).observe(observation, *metrics), path)
    if not observation.get["files"]:
        raise FileNotFoundError(f"There are no {feed.name} order files")
    if bad_header_count := observation.get["unusual"]:
        message = (
            f"{bad_header_count} {feed.name} files have an unusual header; see {path}"
        )
        if strict_headers:
            raise ValueError(message)
        logger.warning(message)
