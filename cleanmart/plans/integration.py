"""Merge the two feeds into one order file."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cleanmart.checkpoints import scratch_scope
from cleanmart.concurrency import run_in_parallel
from cleanmart.operators.columns import project_columns, tag_source
from cleanmart.operators.joins import enrich_by_lookup
from cleanmart.operators.ordering import stack_and_number
from cleanmart.plans.cleaning import (
    DEFAULT_RULES,
    ORDER_CONTENT_COLUMNS,
    CleaningRules,
    clean_catalog_orders,
    clean_prepared_catalog,
    clean_prepared_web,
    clean_web_orders,
    cleaned_schema,
    realign_columns,
)
from cleanmart.sources.feeds import CATALOG, WEB
from cleanmart.sources.tables import write_stage

INTEGRATED_COLUMNS = ["id", *ORDER_CONTENT_COLUMNS, "origen", "source_id"]


@scratch_scope()
def stage_cleaned_feeds(
    raw_web: DataFrame,
    raw_catalog: DataFrame,
    master: DataFrame,
    folder: str,
    rules: CleaningRules = DEFAULT_RULES,
    name_memory: str | None = None,
) -> list[DataFrame]:
    """Clean both feeds in parallel and stage them under ``folder``; return ``[web, catalog]``."""
    clean_web = partial(clean_web_orders, name_memory=name_memory)
    return run_in_parallel(
        master.sparkSession,
        lambda: write_stage(clean_web(raw_web, master, rules), f"{folder}/web"),
        lambda: write_stage(
            clean_catalog_orders(raw_catalog, master, rules), f"{folder}/catalog"
        ),
    )


@scratch_scope()
def stage_prepared_feeds(
    web: DataFrame,
    catalog: DataFrame,
    master: DataFrame,
    folder: str,
    rules: CleaningRules = DEFAULT_RULES,
    name_memory: str | None = None,
) -> list[DataFrame]:
    """Like ``stage_cleaned_feeds``, but for the materialized output of ``prepare_orders``."""
    clean_web = partial(clean_prepared_web, name_memory=name_memory)
    return run_in_parallel(
        master.sparkSession,
        lambda: write_stage(clean_web(web, master, rules), f"{folder}/web"),
        lambda: write_stage(
            clean_prepared_catalog(catalog, master, rules), f"{folder}/catalog"
        ),
    )


def enrich_catalog_orders(catalog: DataFrame, web: DataFrame) -> DataFrame:
    """Replace customer numbers in cleaned catalog orders with web feed names, where available.

    The lookup joins the catalog customer number to the web invoice number.
    """
    return enrich_by_lookup(
        catalog, web, left_on="custnum", right_on="inv", value="custnum", order="row_no"
    )


@scratch_scope()
def stage_enriched_catalog(
    spark: SparkSession, cleaned_dir: str, target: str
) -> DataFrame:
    """Enrich the catalog feed written by ``stage_cleaned_feeds``. Fail if either feed is missing."""
    web = spark.read.schema(cleaned_schema(WEB)).parquet(f"{cleaned_dir}/web")
    catalog = spark.read.schema(cleaned_schema(CATALOG)).parquet(
        f"{cleaned_dir}/catalog"
    )
    return write_stage(enrich_catalog_orders(catalog, web), target)


def integrate_orders(web: DataFrame, enriched_catalog: DataFrame) -> DataFrame:
    """Union web and catalog orders and assign sequential IDs from 1 in feed order, web first."""
    return project_columns(
        stack_and_number([web, enriched_catalog], "row_no"), INTEGRATED_COLUMNS
    )


def union_raw_feeds(raw_web: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Align the raw feeds to a common schema, union them and assign sequential IDs."""
    web = realign_columns(raw_web, WEB).withColumnRenamed("raw_custnum", "custname")
    catalog = realign_columns(raw_catalog, CATALOG).withColumnRenamed(
        "raw_custnum", "custnum"
    )
    feeds = [
        tag_source(web, "origen", WEB.channel),
        tag_source(catalog, "origen", CATALOG.channel),
    ]
    return stack_and_number(
        [feed.drop("received_at") for feed in feeds], "row_no"
    ).select(
        "id",
        "origen",
        "row_no",
        "raw_id",
        "raw_inv",
        "pcode",
        "date_text",
        "category",
        "raw_qty",
        "custname",
        "custnum",
    )
