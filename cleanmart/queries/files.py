"""Validate, repair and parse raw text files, and write CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.checkpoints import new_scratch_path
from cleanmart.operators import lines
from cleanmart.plans import intake, staging
from cleanmart.queries.inputs import read_archived_lines, for_each_feed, restore_files
from cleanmart.sources import csv_files
from cleanmart.sources.datasets import ORDER_FIELDS, read_dataset
from cleanmart.sources.feeds import CATALOG, WEB, Feed, audit_order_files, data_lines
from cleanmart.sources.text_files import read_lines


def stage_web_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the web files with semicolon-delimited headers to match the rows; return the lines."""
    return _stage_feed_lines(spark, data_dir, WEB)


def stage_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the catalog files, fixing unclosed quotes in empty categories; return the lines."""
    return _stage_feed_lines(spark, data_dir, CATALOG)


def stage_product_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage price lists with varying headers as one typed CSV; return its rows."""
    landing = restore_files(spark, data_dir, "products")
    return staging.stage_product_files(
        spark, f"{landing}/products", new_scratch_path(spark, "stage")
    )


def read_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order files into their seven raw fields, and quarantine the malformed lines."""
    landing = restore_files(spark, data_dir, WEB.name, CATALOG.name)
    output_dir = new_scratch_path(spark, "stage")

    def read_feed(feed: Feed) -> DataFrame:
        parsed = staging.stage_order_records(
            spark, f"{landing}/{feed.name}", feed, output_dir
        )
        staging.quarantine_malformed(parsed, feed, output_dir)
        return data_lines(parsed)

    records = for_each_feed(spark, read_feed)
    return records.select(*lines.LINE_KEY, "feed", "well_formed", *ORDER_FIELDS)


def admit_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map fields by header and reject files missing required columns; return each line's status."""
    landing = restore_files(spark, data_dir, WEB.name, CATALOG.name)
    return intake.admit_order_files(spark, landing, new_scratch_path(spark, "intake"))


def find_unbalanced_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw lines with an odd number of double quotes, which would break CSV parsing."""
    return lines.find_unbalanced_quotes(read_dataset(spark, data_dir, "feed_lines"))


def patch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the files with manual line patches applied; return all lines."""
    raw = read_dataset(spark, data_dir, "feed_lines").select(
        *lines.LINE_KEY, "line_text"
    )
    patches = read_dataset(spark, data_dir, "line_patches")
    return staging.stage_patched_lines(raw, patches, new_scratch_path(spark, "patched"))


def audit_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order file's header validity and its blank, repaired and malformed line counts."""
    return for_each_feed(
        spark,
        lambda feed: audit_order_files(
            read_archived_lines(spark, data_dir, feed.name), feed
        ),
    )


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the integrated orders as minimally quoted CSV; return its lines without the headers."""
    return _export_csv_lines(spark, data_dir, quote_all=False)


def write_csv_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the integrated orders as fully quoted CSV; return its lines without the headers."""
    return _export_csv_lines(spark, data_dir, quote_all=True)


def _stage_feed_lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    landing = restore_files(spark, data_dir, feed.name)
    staging_dir = new_scratch_path(spark, "stage")
    staging.stage_order_files(spark, f"{landing}/{feed.name}", staging_dir, feed)
    return read_lines(spark, staging_dir)


def _export_csv_lines(spark: SparkSession, data_dir: str, quote_all: bool) -> DataFrame:
    path = new_scratch_path(spark, "export")
    csv_files.write_csv(read_dataset(spark, data_dir, "staged_orders"), path, quote_all)
    return read_lines(spark, path).filter(F.col("line_no") > 1).select("line_text")
