"""Profile the raw inputs before cleaning and the integrated orders afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.functions.numbers import coerce_integer, coerce_number
from cleanmart.functions.text import coerce_text
from cleanmart.operators import (
    columns,
    frequencies,
    inference,
    ordering,
    profiling,
    sketches,
)
from cleanmart.queries.inputs import read_both_feeds, for_each_feed, raw_orders
from cleanmart.sources.datasets import ORDER_FIELDS, read_dataset
from cleanmart.sources.feeds import CATALOG, FEEDS, WEB


def profile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, cardinality, top value and numeric statistics for every raw column."""
    return profiling.profile(_read_raw_inputs(spark, data_dir), order="row_no")


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw column's type and count the values that parse as numbers or dates."""
    tables = {
        name: df.drop("row_no")
        for name, df in _read_raw_inputs(spark, data_dir).items()
    }
    return inference.infer_column_types(tables)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build full, ranked frequency tables for the code, category, quantity and customer columns."""
    columns_by_feed = {
        CATALOG: ["raw_catalog", "raw_pcode", "raw_qty", "raw_custnum"],
        WEB: ["raw_date", "raw_pcode", "raw_custnum"],
    }
    tables = {
        feed.dataset: raw_orders(spark, data_dir, feed).select("row_no", *column_names)
        for feed, column_names in columns_by_feed.items()
    }
    ranked = profiling.build_frequency_tables(tables, order="row_no")
    return ranked.withColumnRenamed("first_seen", "first_row_no")


def filter_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order rows with null or blank values, listing the affected columns."""
    missing = columns.filter_missing(
        read_both_feeds(spark, data_dir), ORDER_FIELDS, blank=True
    )
    return missing.select("feed", "row_no", "raw_id", "null_columns", "blank_columns")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each feed."""
    first_rows = for_each_feed(
        spark,
        lambda feed: ordering.preview(raw_orders(spark, data_dir, feed), "row_no"),
    )
    return first_rows.drop("received_at")


def find_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices with more than one customer, returning a row per conflicting customer."""
    customer_number = coerce_text(coerce_integer("raw_custnum"))
    customer = F.when(F.col("feed") == WEB.name, F.col("raw_custnum")).otherwise(
        customer_number
    )
    orders = read_both_feeds(spark, data_dir).select(
        "feed",
        "row_no",
        coerce_integer("raw_inv").alias("inv"),
        customer.alias("customer"),
    )
    conflicts = frequencies.find_conflicts(
        orders, ["feed", "inv"], "customer", "row_no"
    )
    return conflicts.withColumnsRenamed(
        {"first_seen": "first_row_no", "value_count": "customer_count"}
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every feed column in a single scan."""
    estimates = [
        sketches.approx_cardinality(
            raw_orders(spark, data_dir, feed).select(*ORDER_FIELDS)
        ).select(F.lit(feed.dataset).alias("table_name"), "*")
        for feed in FEEDS
    ]
    return ordering.union_sources(*estimates)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the catalog feed's numeric columns in a single scan."""
    numeric_columns = [
        coerce_number(name).alias(name)
        for name in ("raw_id", "raw_inv", "raw_qty", "raw_custnum")
    ]
    return sketches.approx_quartiles(
        raw_orders(spark, data_dir, CATALOG).select(*numeric_columns)
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the categories, products and customers in about 1% or more of the catalog rows."""
    orders = raw_orders(spark, data_dir, CATALOG)
    return sketches.approx_frequent_values(
        orders.select("raw_catalog", "raw_pcode", "raw_custnum")
    )


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each integrated order column's type and its non-null count after conversion."""
    return profiling.profile_schema(read_dataset(spark, data_dir, "staged_orders"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spread and exact quartiles of numeric integrated order columns to reveal outliers."""
    return profiling.describe_numeric(read_dataset(spark, data_dir, "staged_orders"))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cardinality and top value of integrated order string columns to reveal hot keys."""
    return profiling.describe_categorical(
        read_dataset(spark, data_dir, "staged_orders")
    )


def _read_raw_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    dataset_names = [CATALOG.dataset, WEB.dataset, "product_master"]
    return {
        name: read_dataset(spark, data_dir, name).drop("received_at")
        for name in dataset_names
    }
