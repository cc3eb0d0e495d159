"""Stage landed files: repaired copies of the order files, and the price lists as one typed CSV."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cleanmart.checkpoints import checkpoint, scratch_scope
from cleanmart.filesystem import require_disjoint_paths
from cleanmart.operators.lines import LINE_KEY, patch_lines, repair_lines
from cleanmart.sources.csv_files import read_csv, write_csv
from cleanmart.sources.feeds import (
    Feed,
    data_lines,
    parse_order_lines,
    malformed_lines,
    repair_feed_lines,
)
from cleanmart.sources.products import (
    PRODUCT_COLUMNS,
    contains_price_lists,
    master_from_price_lists,
    parse_product_lines,
    read_master,
)
from cleanmart.sources.tables import write_stage
from cleanmart.sources.text_files import (
    number_lines,
    read_lines,
    scan_lines,
    write_lines,
)


@scratch_scope()
def stage_order_files(
    spark: SparkSession, source: str, target: str, feed: Feed
) -> None:
    """Copy a feed's files line by line, repairing known formatting errors."""
    require_disjoint_paths(spark, source, target)
    write_lines(repair_feed_lines(read_lines(spark, source), feed), target)


def stage_patched_lines(lines: DataFrame, patches: DataFrame, target: str) -> DataFrame:
    """Write a copy of the files with manual ``patches`` applied, and return its lines."""
    patched = patch_lines(lines, patches)
    write_lines(patched, target)
    return patched


def stage_order_records(
    spark: SparkSession, source: str, feed: Feed, output_dir: str
) -> DataFrame:
    """Repair and parse a feed's files in one scan into ``records/<feed>``; return all its lines."""
    parsed = parse_order_lines(
        repair_lines(scan_lines(spark, source), feed.line_repairs), feed
    )
    return number_lines(
        parsed, partial(write_stage, path=f"{output_dir}/records/{feed.name}")
    )


def stage_patched_records(lines: DataFrame, feed: Feed, output_dir: str) -> DataFrame:
    """Parse numbered, manually patched lines into ``records/<feed>`` without automatic repairs."""
    return write_stage(
        parse_order_lines(lines, feed), f"{output_dir}/records/{feed.name}"
    )


def quarantine_malformed(examined: DataFrame, feed: Feed, output_dir: str) -> None:
    """Write a feed's malformed staged lines to ``quarantine/<feed>``."""
    write_stage(
        malformed_lines(data_lines(examined)), f"{output_dir}/quarantine/{feed.name}"
    )


@scratch_scope()
def stage_product_files(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Stage price lists as typed CSV in ``products``, and return the rows read back from it.

    Malformed lines go to ``quarantine/products``.
    """
    require_disjoint_paths(spark, source, output_dir)
    parsed = checkpoint(parse_product_lines(read_lines(spark, source)))
    write_stage(malformed_lines(parsed), f"{output_dir}/quarantine/products")
    products = parsed.filter("well_formed").select(*LINE_KEY, *PRODUCT_COLUMNS)
    write_csv(products, f"{output_dir}/products")
    return read_csv(spark, f"{output_dir}/products", products.schema)


def stage_master(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Read the optional product master, staging text price lists with ``stage_product_files``."""
    if contains_price_lists(spark, path):
        return master_from_price_lists(stage_product_files(spark, path, output_dir))
    return read_master(spark, path)
