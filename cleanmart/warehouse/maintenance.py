"""Jobs that rewrite stored tables: compaction, customer merging and key constraint repair.

Each job is idempotent and can be safely rerun after an interruption. Like loads, they must be the
warehouse's only writer. Replaced tables are retained in the ``_retired`` directory.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.checkpoints import measure, scratch_scope, scratch_table
from cleanmart.concurrency import run_in_parallel
from cleanmart.operators.entities import cluster_names
from cleanmart.operators.frequencies import distinct_values, value_counts
from cleanmart.operators.joins import apply_corrections, lookup_values
from cleanmart.operators.loading import insert_ignore
from cleanmart.operators.skew import lookup
from cleanmart.warehouse.checks import check_constraints
from cleanmart.warehouse.load import build_dim_date, build_dim_products, load_channels
from cleanmart.warehouse.schema import (
    CHANNEL_NAMES,
    DIM_CUSTOMERS,
    DIM_DATE,
    FACT_ORDERS,
    ORDER_LINE_KEY,
    DIM_PRODUCTS,
    QUARANTINED_FACTS,
    STAR_SCHEMA_TABLES,
    TableSpec,
    Warehouse,
)

logger = logging.getLogger(__name__)

KEPT = "kept"


def compact_facts(warehouse: Warehouse) -> dict[str, int]:
    """Compact the fact table's channel/year partitions and return the row and file counts."""
    table = warehouse.table(FACT_ORDERS)
    facts = table.read()
    report = {"rows": facts.count(), "files_before": len(facts.inputFiles())}
    table.replace(facts, expected_rows=report["rows"])
    return _log_report(
        "Compacted", report | {"files_after": len(table.read().inputFiles())}
    )


def find_customer_survivors(customers: DataFrame, cutoff: int = 85) -> DataFrame:
    """Return the duplicate customers, each with its ``survivor_name`` and ``survivor_id``.

    A name's canonical spelling changes as a feed grows, and an insert-only load stores each new one
    as a new customer. The survivor is the oldest row with the canonical spelling. Numeric-only
    names are deduplicated by exact match, and customers without a name are never duplicates.
    """
    named = customers.filter(F.col("customer_name").rlike(r"[^0-9\p{IsWhite_Space}]"))
    canonical_names = cluster_names(named, "customer_name", "customer_id", cutoff)
    resolved = lookup_values(
        customers, "customer_name", canonical_names, "leader"
    ).select(
        *customers.columns, F.coalesce("leader", "customer_name").alias("survivor_name")
    )
    oldest_ids = distinct_values(customers, "customer_name", order="customer_id")
    survivors = lookup_values(resolved, "survivor_name", oldest_ids, "survivor_id")
    return survivors.filter("customer_id != survivor_id")


@scratch_scope()
def merge_customers(warehouse: Warehouse, cutoff: int = 85) -> dict[str, int]:
    """Remap facts to the surviving customers, drop the duplicate customers and return both counts.

    Facts are updated first, so they never reference a deleted customer. If the job stops between
    the two writes, a rerun derives the same survivors from the unchanged dimension.
    """
    facts = warehouse.read(FACT_ORDERS)
    customers = warehouse.read(DIM_CUSTOMERS)
    survivors = find_customer_survivors(customers, cutoff)
    id_map = measure(
        survivors.selectExpr("customer_id AS value", "survivor_id AS replacement")
    )
    remapped = apply_corrections(
        facts, "customer_id", id_map, flag="moved", salt_by=FACT_ORDERS.key
    )
    fact_count, remapped_count = remapped.agg(F.count("*"), F.count_if("moved")).first()
    if remapped_count:
        warehouse.table(FACT_ORDERS).replace(remapped, fact_count)
    if id_map.rows:
        deduped = lookup(
            customers, id_map.project(customer_id="value"), "customer_id", "left_anti"
        )
        warehouse.table(DIM_CUSTOMERS).replace(deduped, customers.count() - id_map.rows)
    return _log_report(
        "Merged", {"customers_merged": id_map.rows, "facts_moved": remapped_count}
    )


@scratch_scope()
def repair_warehouse(warehouse: Warehouse, master: DataFrame) -> dict[str, int]:
    """Repair key constraint violations and return the fact count for each outcome.

    Facts whose dimension rows cannot be backfilled, and later duplicates of an order line, move
    unchanged to ``quarantined_facts``. Missing dates and products for the rest are inserted first.
    """
    validated = scratch_table(_validate_facts(warehouse), "judged-facts")
    valid = validated.filter(F.isnull("reason"))
    invalid = validated.filter(F.isnotnull("reason"))
    dates = valid.select("date_id", _parse_date_id().alias("order_ts")).dropna()
    products = valid.selectExpr(
        "product_pcode AS pcode", "string(NULL) AS category", "id"
    )

    def insert_missing(df: DataFrame, spec: TableSpec) -> int:
        return insert_ignore(df, warehouse.table(spec), [spec.key], spec.key)

    counts, *_ = run_in_parallel(
        warehouse.spark,
        lambda: dict(
            value_counts(validated.fillna(KEPT, "reason"), "reason").collect()
        ),
        partial(insert_missing, build_dim_date(dates), DIM_DATE),
        partial(insert_missing, build_dim_products(products, master), DIM_PRODUCTS),
        partial(insert_missing, invalid, QUARANTINED_FACTS),
        partial(load_channels, warehouse),
    )
    if counts.keys() - {KEPT}:
        warehouse.table(FACT_ORDERS).replace(valid, counts.get(KEPT, 0))
    if violation := check_constraints(
        {spec: warehouse.read(spec) for spec in STAR_SCHEMA_TABLES}
    ).first():
        raise RuntimeError(f"The warehouse still breaks its keys, for one: {violation}")
    return _log_report("Repaired", counts)


def _validate_facts(warehouse: Warehouse) -> DataFrame:
    """Return each fact with its first quarantine ``reason``, which is null for valid facts."""
    joined = facts = warehouse.read(FACT_ORDERS)
    for column in ("customer_id", "date_id", "product_pcode"):
        parent = FACT_ORDERS.parents[column]
        parent_keys = warehouse.read(parent).select(parent.key, F.lit(True)).distinct()
        key_lookup = parent_keys.toDF(column, f"{column}_stored")
        joined = lookup(
            joined, key_lookup, column, salt_by=FACT_ORDERS.key, keys_from=facts
        )

    def is_orphaned(column: str) -> Column:
        return F.isnotnull(column) & F.isnull(f"{column}_stored")

    too_long = F.length("product_pcode") > DIM_PRODUCTS.max_lengths[DIM_PRODUCTS.key]
    reason = (
        F.when(~F.col("sucursal_id").isin(*CHANNEL_NAMES), "unknown_channel")
        .when(is_orphaned("customer_id"), "unknown_customer")
        .when(is_orphaned("date_id") & _parse_date_id().isNull(), "bad_date")
        .when(is_orphaned("product_pcode") & too_long, "too_long")
    )
    validated = joined.select(*facts.columns, reason.alias("reason"))
    lines = validated.filter(F.isnull("reason")).groupBy(*ORDER_LINE_KEY)
    duplicates = lines.agg(
        F.min("id").alias("first_id"), F.count("*").alias("n")
    ).filter("n > 1")
    duplicate_reason = F.when(F.col("id") > F.col("first_id"), "loaded_twice")
    flagged = lookup(
        validated, duplicates, ORDER_LINE_KEY, salt_by=FACT_ORDERS.key, keys_from=facts
    )
    return flagged.select(
        *facts.columns, F.coalesce("reason", duplicate_reason).alias("reason")
    )


def _parse_date_id() -> Column:
    """Parse ``date_id`` as yyyymmdd (years 1 to 9999), returning null if it is invalid."""
    return F.expr(
        """CASE WHEN date_id BETWEEN 10101 AND 99991231 THEN try_make_timestamp_ntz(
        int(date_id div 10000), int(date_id div 100 % 100), int(date_id % 100), 0, 0, 0) END"""
    )


def _log_report(action: str, report: dict[str, int]) -> dict[str, int]:
    logger.info("%s: %s", action, report)
    return report
