"""Integrity checks. Parquet enforces no keys, so each check is a job that returns its findings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.functions.dates import date_key
from cleanmart.operators.joins import find_unmatched_keys
from cleanmart.operators.ordering import union_sources
from cleanmart.operators.skew import lookup
from cleanmart.warehouse.conform import accepted_orders
from cleanmart.warehouse.schema import ORDER_LINE_KEY, TableSpec, get_channel_id


def check_constraints(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """One row per null or repeated primary key, and per foreign key without a parent."""
    findings = []
    for spec, rows in tables.items():
        keys = rows.groupBy(spec.key).agg(F.count("*").alias("row_count"))
        broken = keys.filter(F.isnull(spec.key) | (F.col("row_count") > 1))
        findings.append(_format_violations(broken, spec, spec.key, "primary_key"))
        for column, parent in spec.parents.items():
            orphans = find_unmatched_keys(
                rows, column, tables[parent].select(parent.key)
            )
            findings.append(_format_violations(orphans, spec, column, "foreign_key"))
    return union_sources(*findings)


def reconcile(orders: DataFrame, facts: DataFrame) -> DataFrame:
    """Per order line: how often it is staged and stored, and whether the two sides agree.

    ``status`` is staged_only, stored_only, same or changed; each side's first row is compared.
    Both sides go through one aggregation, so repeated lines never multiply.
    """
    compared = ["invoice_num", "product_pcode", "date_id", "quantity"]
    staged = orders.select(
        F.lit("staged").alias("side"),
        "id",
        get_channel_id("origen").alias("sucursal_id"),
        "source_id",
        F.col("inv").alias("invoice_num"),
        F.col("pcode").alias("product_pcode"),
        date_key("order_ts").alias("date_id"),
        F.col("qty").alias("quantity"),
    )
    stored = facts.withColumn("side", F.lit("stored")).select(*staged.columns)
    summaries = []
    for side in ("staged", "stored"):
        position = F.when(F.col("side") == side, F.col("id"))
        summaries.append(F.count(position).alias(f"{side}_rows"))
        summaries.append(F.min_by(F.struct(*compared), position).alias(side))
    lines = staged.union(stored).dropna(subset=ORDER_LINE_KEY).groupBy(*ORDER_LINE_KEY)
    status = (
        F.when(F.col("stored_rows") == 0, "staged_only")
        .when(F.col("staged_rows") == 0, "stored_only")
        .when(F.col("staged") == F.col("stored"), "same")
        .otherwise("changed")
    )
    return lines.agg(*summaries).withColumn("status", status).drop("staged", "stored")


def audit_position_keys(orders: DataFrame, facts: DataFrame) -> DataFrame:
    """The orders that a load keyed on row position would skip, or would load a second time."""
    positions = facts.selectExpr(
        "transaction_id AS id", "true AS position_stored"
    ).distinct()
    lines = facts.selectExpr(*ORDER_LINE_KEY, "true AS line_stored").distinct()
    accepted = accepted_orders(orders).select("id", *ORDER_LINE_KEY)
    checked = lookup(accepted, lines, ORDER_LINE_KEY).join(positions, "id", "left")
    problem = F.when(F.col("position_stored"), "skipped").otherwise("loaded_twice")
    return checked.filter(
        F.isnull("position_stored") != F.isnull("line_stored")
    ).select(*accepted.columns, problem.alias("problem"))


def _format_violations(
    values: DataFrame, spec: TableSpec, column: str, violation: str
) -> DataFrame:
    return values.select(
        F.lit(spec.name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("bad_value"),
        F.lit(violation).alias("violation"),
        "row_count",
    )
