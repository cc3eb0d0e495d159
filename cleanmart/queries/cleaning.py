"""Clean and integrate the order feeds, and audit the cleaning results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cleanmart.checkpoints import checkpoint, with_scratch_scope, new_scratch_path
from cleanmart.concurrency import run_in_parallel
from cleanmart.plans import (
    audits,
    cleaning,
    integration,
    orders_etl,
    reviewed,
    reviewed_export,
)
from cleanmart.queries.inputs import product_master, raw_orders, restore_files
from cleanmart.sources.csv_files import write_csv, write_csv_quoted
from cleanmart.sources.datasets import dataset_path, read_dataset
from cleanmart.sources.feeds import CATALOG, WEB
from cleanmart.sources.products import read_master
from cleanmart.warehouse.reports import join_dimensions
from cleanmart.warehouse.schema import DIMENSIONS, FACT_ORDERS, Warehouse


def run_orders_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL job on the raw files; return the loaded facts joined to their dimensions."""
    input_dir = restore_files(spark, data_dir, WEB.name, CATALOG.name)
    output_dir = new_scratch_path(spark, "etl")
    master_path = dataset_path(data_dir, "product_master")
    orders_etl.run_orders_etl(spark, input_dir, output_dir, master_path)

    warehouse = Warehouse(spark, f"{output_dir}/warehouse")
    dimensions = {spec: warehouse.read(spec) for spec in DIMENSIONS}
    return join_dimensions(warehouse.read(FACT_ORDERS), dimensions).selectExpr(
        "transaction_id",
        "sucursal_name",
        "source_id",
        "invoice_num",
        "full_date",
        "customer_name",
        "product_pcode AS product_id",
        "category",
        "price",
        "quantity",
    )


def run_reviewed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reviewed export job on the raw files; return the orders exported for data mining."""
    return reviewed_export.run_reviewed_export(
        spark,
        restore_files(spark, data_dir, WEB.name, CATALOG.name),
        new_scratch_path(spark, "export"),
        read_dataset(spark, data_dir, "line_patches"),
        read_dataset(spark, data_dir, "code_corrections"),
        dataset_path(data_dir, "product_master"),
    )


@with_scratch_scope("cleaned")
def clean_web_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return web orders with canonical customer names and repaired categories and codes."""
    raw = raw_orders(spark, data_dir, WEB)
    master = product_master(spark, data_dir)
    return cleaning.clean_web_orders(raw, master)


def clean_catalog_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the repaired, imputed catalog feed without duplicate or incomplete rows."""
    return _clean_catalog(spark, data_dir, dataset_path(data_dir, "product_master"))


def clean_catalog_without_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``clean_catalog_orders``, but without a product master, so codes are only normalized."""
    return _clean_catalog(
        spark, data_dir, new_scratch_path(spark, "undelivered-master")
    )


def enrich_catalog_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleaned catalog feed enriched with customer names from the web feed."""
    cleaned_dir = new_scratch_path(spark, "cleaned")
    _stage_cleaned_feeds(spark, data_dir, cleaned_dir)
    return integration.stage_enriched_catalog(
        spark, cleaned_dir, new_scratch_path(spark, "enriched")
    )


def integrate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both cleaned feeds into one renumbered order file; write it as CSV and return it."""
    web, catalog = _stage_cleaned_feeds(
        spark, data_dir, new_scratch_path(spark, "cleaned")
    )
    orders = integration.integrate_orders(
        web, integration.enrich_catalog_orders(catalog, web)
    )
    write_csv(orders, new_scratch_path(spark, "integrated"))
    return orders


def clean_web_orders_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the web feed cleaned with reviewed code corrections."""
    dictionary = read_dataset(spark, data_dir, "code_corrections")
    raw = raw_orders(spark, data_dir, WEB)
    return _export_orders(reviewed.clean_web_orders_reviewed(raw, dictionary))


def clean_catalog_orders_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the catalog feed with reviewed corrections, preserving category case."""
    dictionary = read_dataset(spark, data_dir, "code_corrections")
    raw = raw_orders(spark, data_dir, CATALOG)
    return _export_orders(reviewed.clean_catalog_orders_reviewed(raw, dictionary))


def orders_by_channel_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned order lines, invoices, products and units by channel and repaired category."""
    web = raw_orders(spark, data_dir, WEB)
    catalog = raw_orders(spark, data_dir, CATALOG)
    master = product_master(spark, data_dir)
    cleaned = run_in_parallel(
        spark,
        lambda: cleaning.clean_web_orders(web, master, unify_customers=False),
        lambda: cleaning.clean_catalog_orders(catalog, master),
    )
    return audits.orders_by_channel_category(*cleaned)


def cleaning_row_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts by feed and month as kept, duplicate or incomplete."""
    web = raw_orders(spark, data_dir, WEB)
    catalog = raw_orders(spark, data_dir, CATALOG)
    return audits.cleaning_row_balance(web, catalog, product_master(spark, data_dir))


def audit_catalog_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the old and new value of every code, category and customer changed by catalog cleaning."""
    raw = raw_orders(spark, data_dir, CATALOG)
    master = product_master(spark, data_dir)
    return audits.audit_catalog_repairs(raw, master)


def compare_cleaning_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between automatic and reviewed cleaning of the catalog feed."""
    raw = raw_orders(spark, data_dir, CATALOG)
    master = product_master(spark, data_dir)
    dictionary = read_dataset(spark, data_dir, "code_corrections")
    variants = run_in_parallel(
        spark,
        lambda: cleaning.clean_catalog_orders(raw, master),
        lambda: reviewed.clean_catalog_orders_reviewed(raw, dictionary),
    )
    return audits.compare_cleaning_variants(*variants)


@with_scratch_scope("cleaned")
def _clean_catalog(spark: SparkSession, data_dir: str, master_path: str) -> DataFrame:
    raw = raw_orders(spark, data_dir, CATALOG)
    master = read_master(spark, master_path)
    return cleaning.clean_catalog_orders(raw, master)


def _stage_cleaned_feeds(
    spark: SparkSession, data_dir: str, folder: str
) -> list[DataFrame]:
    web = raw_orders(spark, data_dir, WEB)
    catalog = raw_orders(spark, data_dir, CATALOG)
    return integration.stage_cleaned_feeds(
        web, catalog, product_master(spark, data_dir), folder
    )


def _export_orders(orders: DataFrame) -> DataFrame:
    # CSV cannot distinguish empty strings from nulls, so checkpoint instead of reading it back.
    checkpointed = checkpoint(orders)
    write_csv_quoted(checkpointed, new_scratch_path(orders.sparkSession, "export"))
    return checkpointed
