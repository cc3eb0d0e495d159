"""Load, validate and report on the star schema, starting from a snapshot of its tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.checkpoints import new_scratch_path
from cleanmart.concurrency import run_in_parallel
from cleanmart.functions.values import replace_values
from cleanmart.operators import loading
from cleanmart.operators.frequencies import value_counts
from cleanmart.operators.ordering import union_sources
from cleanmart.queries.inputs import SNAPSHOTS, product_master, restore_warehouse
from cleanmart.sources.database import session_database
from cleanmart.sources.datasets import read_dataset
from cleanmart.sources.tables import ParquetTable, literal_table, write_stage
from cleanmart.warehouse import checks, conform, load, maintenance, publish, reports
from cleanmart.warehouse.schema import (
    DIM_CHANNEL,
    DIM_CUSTOMERS,
    DIM_DATE,
    FACT_ORDERS,
    DIM_PRODUCTS,
    QUARANTINED_FACTS,
    STAR_SCHEMA_TABLES,
    Warehouse,
    build_dim_channel,
)

# Loading every 30 minutes produces this many files per day.
LOADS_PER_DAY = 48


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise an existing warehouse twice (idempotent); return channels with fact counts."""
    warehouse = restore_warehouse(spark, data_dir, *SNAPSHOTS)
    load.init_warehouse(warehouse)
    load.init_warehouse(warehouse)
    fact_counts = value_counts(warehouse.read(FACT_ORDERS), DIM_CHANNEL.key).toDF(
        DIM_CHANNEL.key, "fact_count"
    )
    return (
        warehouse.read(DIM_CHANNEL)
        .join(fact_counts, DIM_CHANNEL.key, "left")
        .fillna(0, "fact_count")
    )


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record rejected staged orders; return each order's reject reason and conformed values."""
    orders = _read_staged_orders(spark, data_dir)
    load.load_rejects(orders, restore_warehouse(spark, data_dir))
    return conform.conform_to_schema(orders).select(
        "id", "reject_reason", "sucursal_id", "date_id", "invoice_num", "quantity"
    )


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged order dates into the date dimension and return the dimension."""
    warehouse = restore_warehouse(spark, data_dir, DIM_DATE)
    load.load_dates(_read_staged_orders(spark, data_dir), warehouse)
    return warehouse.read(DIM_DATE)


def load_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert newly ordered products with their master data and return the product dimension."""
    warehouse = restore_warehouse(spark, data_dir, DIM_PRODUCTS)
    load.load_products(
        _read_staged_orders(spark, data_dir), product_master(spark, data_dir), warehouse
    )
    return warehouse.read(DIM_PRODUCTS)


def load_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new customers with consecutive surrogate keys and return the customer dimension."""
    warehouse = restore_warehouse(spark, data_dir, DIM_CUSTOMERS)
    load.load_customers(_read_staged_orders(spark, data_dir), warehouse)
    return warehouse.read(DIM_CUSTOMERS)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only load of the staged orders and return the fact table."""
    warehouse = restore_warehouse(spark, data_dir, *SNAPSHOTS)
    load.load_warehouse(
        _read_staged_orders(spark, data_dir), product_master(spark, data_dir), warehouse
    )
    return warehouse.read(FACT_ORDERS).drop("load_id")


def resume_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: stop a load before the facts, resume it, rerun it; return row counts."""
    orders = _read_staged_orders(spark, data_dir)
    master = product_master(spark, data_dir)
    warehouse = restore_warehouse(spark, data_dir, *SNAPSHOTS)

    def count_rows() -> list[int]:
        return run_in_parallel(
            spark, *(warehouse.read(spec).count for spec in SNAPSHOTS)
        )

    rows_before = count_rows()
    load.load_dimensions(orders, master, warehouse)
    rows_at_stop = count_rows()
    load.load_warehouse(orders, master, Warehouse(spark, warehouse.path))
    rows_after = count_rows()
    load.load_warehouse(orders, master, Warehouse(spark, warehouse.path))
    rows_added = [
        curr - prev for curr, prev in zip(count_rows(), rows_after, strict=True)
    ]
    return literal_table(
        spark,
        zip(
            (spec.name for spec in SNAPSHOTS),
            rows_before,
            rows_at_stop,
            rows_after,
            rows_added,
            strict=True,
        ),
        """table_name string, rows_before bigint, rows_at_stop bigint, rows_after bigint,
        added_by_rerun bigint""",
    )


def append_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts keyed only on row position; return the target table with new rows flagged."""
    value_columns = [
        "invoice_num",
        "date_id",
        "product_pcode",
        "sucursal_id",
        "quantity",
    ]
    facts = read_dataset(spark, data_dir, "dw_facts")
    existing = facts.selectExpr("transaction_id", *value_columns, "false AS is_new")
    target = ParquetTable(spark, new_scratch_path(spark, "facts"), existing.schema)
    target.append(existing)

    accepted = conform.accepted_orders(_read_staged_orders(spark, data_dir))
    candidates = accepted.withColumnsRenamed(
        {"id": "transaction_id", "pcode": "product_pcode"}
    )
    loading.append_new(
        candidates.withColumn("is_new", F.lit(True)), target, ["transaction_id"]
    )
    return target.read()


def backfill_product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the product dimension with null attributes backfilled from the master."""
    products = read_dataset(spark, data_dir, "dw_products")
    master = product_master(spark, data_dir)
    backfilled = load.backfill_product_attributes(products, master)
    return write_stage(backfilled, new_scratch_path(spark, DIM_PRODUCTS.name))


def compact_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts as small files to simulate frequent loads, then compact and return them."""
    warehouse = restore_warehouse(spark, data_dir)
    facts = read_dataset(spark, data_dir, "dw_facts")
    rows_per_load = max(facts.count() // LOADS_PER_DAY, 1)
    writer = facts.orderBy("id").write.option("maxRecordsPerFile", rows_per_load)
    writer.parquet(warehouse.table(FACT_ORDERS).path)
    maintenance.compact_facts(warehouse)
    order_year = F.expr(FACT_ORDERS.partitions["order_year"]).alias("order_year")
    return warehouse.read(FACT_ORDERS).select(*facts.columns, order_year)


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged orders and merge duplicate customers; return the union of customers and facts."""
    warehouse = restore_warehouse(spark, data_dir, *SNAPSHOTS)
    load.load_warehouse(
        _read_staged_orders(spark, data_dir), product_master(spark, data_dir), warehouse
    )
    maintenance.merge_customers(warehouse)
    customers = warehouse.read(DIM_CUSTOMERS)
    facts = reports.join_dimensions(
        warehouse.read(FACT_ORDERS), {DIM_CUSTOMERS: customers}
    )
    tagged_dfs = [
        df.selectExpr(
            f"'{spec.name}' AS table_name", f"{spec.key} AS id", *customers.columns
        )
        for spec, df in {DIM_CUSTOMERS: customers, FACT_ORDERS: facts}.items()
    ]
    return union_sources(*tagged_dfs)


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair key violations; return each fact's outcome, with dimension attributes if retained."""
    warehouse = restore_warehouse(spark, data_dir, *SNAPSHOTS)
    maintenance.repair_warehouse(warehouse, product_master(spark, data_dir))
    dimensions = {
        DIM_DATE: warehouse.read(DIM_DATE).select("date_id", "full_date"),
        DIM_PRODUCTS: warehouse.read(DIM_PRODUCTS).select(
            "product_id", "price", "supplier"
        ),
    }
    valid_facts = reports.join_dimensions(
        warehouse.read(FACT_ORDERS), dimensions
    ).select(
        "id", F.lit(maintenance.KEPT).alias("outcome"), "full_date", "price", "supplier"
    )
    quarantined_facts = warehouse.read(QUARANTINED_FACTS).selectExpr(
        "id", "reason AS outcome"
    )
    return union_sources(valid_facts, quarantined_facts)


def publish_warehouse_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the snapshot to the session's SQL database, load the staged orders and republish.

    Returns, per table, the number of rows inserted by each publish and the final row count.
    """
    warehouse = restore_warehouse(spark, data_dir, *SNAPSHOTS)
    with session_database(spark) as database:
        initial_counts = publish.publish_warehouse(warehouse, database)
        load.load_warehouse(
            _read_staged_orders(spark, data_dir),
            product_master(spark, data_dir),
            warehouse,
        )
        incremental_counts = publish.publish_warehouse(warehouse, database)
        totals = {
            spec.name: publish.database_table(database, spec).count()
            for spec in STAR_SCHEMA_TABLES
        }
    return literal_table(
        spark,
        [
            (name, initial_counts[name], incremental_counts[name], total)
            for name, total in totals.items()
        ],
        "table_name string, sent_before_load bigint, sent_after_load bigint, stored_rows bigint",
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot's primary and foreign key violations."""
    tables = {
        spec: read_dataset(spark, data_dir, name) for spec, name in SNAPSHOTS.items()
    }
    violations = checks.check_constraints(
        {**tables, DIM_CHANNEL: build_dim_channel(spark)}
    )
    snapshot_names = {spec.name: name for spec, name in SNAPSHOTS.items()}
    return violations.withColumn(
        "table_name", replace_values("table_name", snapshot_names)
    )


def reconcile_staged_with_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged orders with stored facts; return each order line's status and row counts."""
    return checks.reconcile(
        _read_staged_orders(spark, data_dir), read_dataset(spark, data_dir, "dw_facts")
    )


def audit_position_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged orders that ``append_new`` would incorrectly skip or duplicate."""
    facts = read_dataset(spark, data_dir, "dw_facts")
    return checks.audit_position_keys(_read_staged_orders(spark, data_dir), facts)


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines, customers, units and revenue by month, channel and category."""
    read = partial(read_dataset, spark, data_dir)
    return reports.aggregate_sales_by_month(
        read("dw_facts"), read("dw_dates"), read("dw_products")
    )


def product_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order line and invoice counts, units, revenue and margin for each stored product."""
    read = partial(read_dataset, spark, data_dir)
    return reports.compute_product_margins(read("dw_facts"), read("dw_products"))


def _read_staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "staged_orders")
