"""Individual exact-match repairs: code corrections, imputation, singletons and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.checkpoints import scratch_table
from cleanmart.functions.numbers import coerce_integer
from cleanmart.operators import columns, imputation, ordering
from cleanmart.operators.joins import apply_corrections
from cleanmart.plans.audits import unknown_codes_by_stage
from cleanmart.plans.integration import union_raw_feeds
from cleanmart.plans.reviewed import get_reviewed_corrections
from cleanmart.queries.inputs import for_each_feed, product_codes, raw_orders
from cleanmart.sources.datasets import read_dataset
from cleanmart.sources.feeds import CATALOG, WEB, Feed

# IDs of the catalog order lines that analysts use to spot-check the imputation manually.
SPOT_CHECK_IDS = (124, 2681, 5685)


def apply_code_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the reviewed corrections to both feeds' product codes and flag the corrected rows."""
    corrections = read_dataset(spark, data_dir, "code_corrections")

    def correct_codes(feed: Feed) -> DataFrame:
        codes = product_codes(spark, data_dir, feed)
        return apply_corrections(
            codes,
            "pcode",
            get_reviewed_corrections(corrections, feed),
            flag="corrected",
        )

    return for_each_feed(spark, correct_codes)


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product codes missing from the master before and after each repair step."""
    corrections = read_dataset(spark, data_dir, "code_corrections")
    master_codes = read_dataset(spark, data_dir, "product_master").select("raw_pcode")

    def find_unknown_codes(feed: Feed) -> DataFrame:
        return unknown_codes_by_stage(
            raw_orders(spark, data_dir, feed), feed, master_codes, corrections
        )

    return for_each_feed(spark, find_unknown_codes)


def impute_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing catalog categories with the product's most frequent category."""
    orders = _read_catalog_categories(spark, data_dir)
    imputed = imputation.impute_by_mode(
        orders, "category", "raw_pcode", "imputed", salt_by="row_no"
    )
    return imputed.drop("raw_pcode")


def impute_by_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing catalog categories with the product's first non-null category."""
    orders = _read_catalog_categories(spark, data_dir)
    imputed = imputation.impute_by_first(
        orders, "category", "raw_pcode", "row_no", "imputed"
    )
    return imputed.drop("raw_pcode")


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute categories over the whole catalog feed, then filter to the spot-check lines."""
    orders = raw_orders(spark, data_dir, CATALOG).select(
        "row_no",
        coerce_integer("raw_id").alias("source_id"),
        "raw_pcode",
        "raw_catalog",
        F.col("raw_catalog").alias("category"),
    )
    imputed = imputation.impute_by_first(orders, "category", "raw_pcode", "row_no")
    return columns.filter_in(imputed, "source_id", SPOT_CHECK_IDS)


def repair_singletons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace catalog customer numbers that occur once with their invoice's most frequent one."""
    orders = _stage_customer_numbers(spark, data_dir).drop("source_id")
    return imputation.repair_singletons(
        orders, "custnum", "inv", "row_no", flag="repaired"
    )


def audit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every customer number that the analyst's singleton repair replaces or sets to null."""
    orders = _stage_customer_numbers(spark, data_dir).selectExpr(
        "* EXCEPT (custnum)", "custnum AS old_custnum", "custnum AS new_custnum"
    )
    repaired = imputation.repair_singletons(
        orders, "new_custnum", "inv", "row_no", on_miss="null"
    )
    keys = ["row_no", "source_id", "inv"]
    return columns.audit_changes(repaired, keys, "old_custnum", "new_custnum")


def dedup_except_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate catalog rows on all order fields except the ID, keeping the first occurrence."""
    orders = raw_orders(spark, data_dir, CATALOG).drop("received_at")
    return ordering.dedup_except_id(orders, "row_no", id_column="raw_id")


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both raw feeds into a common schema, tagged by channel and numbered from 1."""
    return union_raw_feeds(
        raw_orders(spark, data_dir, WEB), raw_orders(spark, data_dir, CATALOG)
    )


def _read_catalog_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = raw_orders(spark, data_dir, CATALOG)
    return orders.selectExpr("row_no", "raw_pcode", "raw_catalog AS category")


def _stage_customer_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    customer_numbers = raw_orders(spark, data_dir, CATALOG).select(
        "row_no",
        coerce_integer("raw_id").alias("source_id"),
        coerce_integer("raw_inv").alias("inv"),
        coerce_integer("raw_custnum").alias("custnum"),
    )
    return scratch_table(customer_numbers, "converted")
