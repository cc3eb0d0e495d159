"""Convert the feeds' string fields to numbers and timestamps. Unparseable values become null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cleanmart.functions.dates import parse_dayfirst, parse_month_year_day
from cleanmart.functions.numbers import coerce_integer, coerce_number
from cleanmart.operators.inference import parse_inferred
from cleanmart.queries.inputs import raw_orders
from cleanmart.sources.feeds import CATALOG, WEB


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the catalog feed's numeric fields to exact integers, and its quantity also to a double."""
    return raw_orders(spark, data_dir, CATALOG).select(
        "row_no",
        coerce_integer("raw_id").alias("source_id"),
        coerce_integer("raw_inv").alias("inv"),
        coerce_number("raw_qty").alias("qty_number"),
        coerce_integer("raw_qty").alias("qty"),
        coerce_integer("raw_custnum").alias("custnum"),
    )


def parse_catalog_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the catalog feed's month/year/day timestamps, resolving the century of two-digit years."""
    order_ts = parse_month_year_day(CATALOG.date_field).alias("order_ts")
    return raw_orders(spark, data_dir, CATALOG).select("row_no", order_ts)


def parse_web_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the web feed's day-first dates."""
    order_ts = parse_dayfirst(WEB.date_field).alias("order_ts")
    return raw_orders(spark, data_dir, WEB).select("row_no", order_ts)


def parse_inferred_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the web feed's dates, inferring each batch's format from its first parseable date."""
    orders = raw_orders(spark, data_dir, WEB).select(
        "row_no", "received_at", WEB.date_field
    )
    parsed = parse_inferred(
        orders, WEB.date_field, "row_no", into="order_ts", per="received_at"
    )
    return parsed.select("row_no", "layout", "order_ts")
