"""Repair product codes and categories by fuzzy matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.functions.text import normalize_label, strip
from cleanmart.operators import similarity, snapping
from cleanmart.operators.joins import apply_corrections, find_unmatched_keys
from cleanmart.plans.cleaning import DEFAULT_RULES
from cleanmart.queries.inputs import (
    read_all_product_codes,
    product_codes,
    product_master,
    raw_orders,
)
from cleanmart.sources.feeds import CATALOG, WEB


def similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each unknown catalog code to all master codes with a similarity score of at least 60."""
    master_codes = (
        product_master(spark, data_dir)
        .select(F.col("pcode").alias("master_code"))
        .distinct()
    )
    unmatched = find_unmatched_keys(
        product_codes(spark, data_dir, CATALOG), "pcode", master_codes
    )
    codes = unmatched.select(F.col("pcode").alias("code"))
    return similarity.similarity_join(
        codes, master_codes, "code", "master_code", cutoff=60
    )


def suggest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's unknown product codes for review, with the closest master code if any."""
    return _build_suggestions(spark, data_dir, blended=False)


def suggest_matches_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``suggest_matches``, but also match codes surrounded by padding or free text."""
    return _build_suggestions(spark, data_dir, blended=True)


def snap_to_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog row's product code, replacing unknown codes with the closest master code."""
    codes = product_codes(spark, data_dir, CATALOG)
    master = product_master(spark, data_dir)
    return snapping.snap_to_master(codes, "pcode", master, "row_no")


def snap_to_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web row's uppercased category, replacing rare values with similar frequent ones."""
    category = normalize_label(WEB.category_field).alias("category")
    labels = raw_orders(spark, data_dir, WEB).select("row_no", category)
    thresholds = DEFAULT_RULES.for_categories(WEB)
    return snapping.snap_to_frequent(labels, "category", "row_no", **thresholds)


def snap_to_frequent_by_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog's category correction table; labels on over 2% of rows are canonical."""
    label = normalize_label(CATALOG.category_field).alias("label")
    df = raw_orders(spark, data_dir, CATALOG).select("row_no", label)
    label_counts = snapping.count_labels(df, "label", "row_no", min_share=0.02)
    mapping = label_counts.selectExpr(
        "value AS label", "row_count", "canonical", "value AS category"
    )
    return apply_corrections(
        mapping, "category", snapping.match_rare_labels(label_counts)
    )


def snap_to_frequent_cased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each catalog row's category to its common spelling without uppercasing it."""
    category = strip(CATALOG.category_field).alias("category")
    labels = raw_orders(spark, data_dir, CATALOG).select("row_no", category)
    thresholds = DEFAULT_RULES.for_categories(CATALOG)
    return snapping.snap_to_frequent_cased(labels, "category", "row_no", **thresholds)


def _build_suggestions(spark: SparkSession, data_dir: str, blended: bool) -> DataFrame:
    codes = read_all_product_codes(spark, data_dir)
    master = product_master(spark, data_dir)
    report = snapping.suggest_matches(
        codes, "pcode", master, "row_no", "feed", blended=blended
    )
    return report.withColumnRenamed("pcode", "code")
