"""Reports on the star schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.checkpoints import measure
from cleanmart.concurrency import run_in_parallel
from cleanmart.functions.values import encode_values
from cleanmart.operators.skew import lookup
from cleanmart.warehouse.schema import (
    CHANNEL_NAMES,
    DIM_DATE,
    FACT_ORDERS,
    DIM_PRODUCTS,
    TableSpec,
)

MONEY_TYPE = "decimal(38,2)"


def join_dimensions(
    facts: DataFrame, dimensions: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Left join the facts to the given dimensions; unmatched facts get null dimension columns."""
    foreign_keys = {parent: column for column, parent in FACT_ORDERS.parents.items()}
    tables = {
        foreign_keys[spec]: df.withColumnRenamed(spec.key, foreign_keys[spec])
        for spec, df in dimensions.items()
    }
    measured = run_in_parallel(
        facts.sparkSession, *(partial(measure, df) for df in tables.values())
    )
    joined = facts
    for join_key, dimension in zip(tables, measured, strict=True):
        joined = lookup(
            joined, dimension, join_key, salt_by=FACT_ORDERS.key, keys_from=facts
        )
    return joined


def aggregate_sales_by_month(
    facts: DataFrame, dates: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate order lines, customers, units and revenue by month, channel and category."""
    dimensions = {
        DIM_DATE: dates.select("date_id", "year", "month"),
        DIM_PRODUCTS: products.select("product_id", "category", "price"),
    }
    channel = encode_values("sucursal_id", CHANNEL_NAMES).alias("sucursal_name")
    return (
        join_dimensions(facts, dimensions)
        .groupBy("year", "month", channel, "category")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum("quantity").alias("units"),
            F.sum(F.col("quantity") * F.col("price")).cast(MONEY_TYPE).alias("revenue"),
        )
    )


def compute_product_margins(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate order lines, invoices, units, revenue and margin per product, even if unsold."""
    sales = facts.groupBy(F.col("product_pcode").alias("product_id")).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("invoice_num").alias("invoice_count"),
        F.sum("quantity").alias("units"),
    )
    count_columns = ["line_count", "invoice_count", "units"]
    units, price = F.col("units"), F.col("price")
    return (
        products.join(sales, "product_id", "left")
        .fillna(0, count_columns)
        .select(
            "product_id",
            "supplier",
            *count_columns,
            (units * price).cast(MONEY_TYPE).alias("revenue"),
            (units * (price - F.col("cost"))).cast(MONEY_TYPE).alias("margin"),
        )
    )
