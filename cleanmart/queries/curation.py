"""Audit code corrections, line patches and warehouse customers for analyst review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cleanmart.plans import curation
from cleanmart.queries.inputs import read_all_product_codes, product_master
from cleanmart.sources.datasets import read_dataset


def audit_code_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which entries in the reviewed code dictionary are active, unused or invalid."""
    dictionary = read_dataset(spark, data_dir, "code_corrections")
    codes = read_all_product_codes(spark, data_dir)
    master = product_master(spark, data_dir)
    return curation.audit_code_corrections(dictionary, codes, master)


def audit_line_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which manual line patches apply, target a nonexistent line, or are malformed."""
    patches = read_dataset(spark, data_dir, "line_patches")
    return curation.audit_line_patches(
        patches, read_dataset(spark, data_dir, "feed_lines")
    )


def find_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate warehouse customers by exact or fuzzy name match."""
    customers = read_dataset(spark, data_dir, "dw_customers")
    return curation.find_duplicate_customers(
        customers, read_dataset(spark, data_dir, "dw_facts")
    )
