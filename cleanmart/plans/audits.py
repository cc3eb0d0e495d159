"""Audit reports on the results of cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.checkpoints import checkpoint
from cleanmart.functions.numbers import coerce_integer
from cleanmart.functions.text import coerce_text, normalize_code
from cleanmart.operators.columns import is_incomplete, tag_source
from cleanmart.operators.frequencies import value_counts
from cleanmart.operators.joins import apply_corrections
from cleanmart.operators.ordering import union_sources
from cleanmart.plans.cleaning import (
    ORDER_COLUMNS,
    clean_catalog_orders,
    repair_catalog_orders,
)
from cleanmart.plans.reviewed import get_reviewed_corrections
from cleanmart.sources.datasets import ORDER_FIELDS
from cleanmart.sources.feeds import CATALOG, WEB, Feed


def orders_by_channel_category(*cleaned_feeds: DataFrame) -> DataFrame:
    """Count order lines, invoices, products and units in cleaned feeds, by channel and category."""
    orders = union_sources(*(feed.drop("custnum") for feed in cleaned_feeds))
    return orders.groupBy("origen", "category").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("inv").alias("invoice_count"),
        F.count_distinct("pcode").alias("product_count"),
        F.sum(F.col("qty").cast("decimal(38,0)")).cast("bigint").alias("total_qty"),
    )


def cleaning_row_balance(
    raw_web: DataFrame, raw_catalog: DataFrame, master: DataFrame
) -> DataFrame:
    """Reconcile input, duplicate, incomplete and retained row counts by feed and month received."""
    repaired = repair_catalog_orders(raw_catalog, master, keep=["received_at"])

    def flag_rows(df: DataFrame, feed: Feed, **flags: Column | bool) -> DataFrame:
        month = F.trunc(F.col("received_at").cast("date"), "month").alias(
            "received_month"
        )
        flag_columns = [F.lit(flag).alias(name) for name, flag in flags.items()]
        return df.select(F.lit(feed.name).alias("feed"), month, *flag_columns)

    flagged = union_sources(
        flag_rows(
            raw_web, WEB, arrived=True, unique=True, kept=~is_incomplete(ORDER_FIELDS)
        ),
        flag_rows(raw_catalog, CATALOG, arrived=True),
        flag_rows(repaired, CATALOG, unique=True, kept=~is_incomplete(ORDER_COLUMNS)),
    )
    input_count, unique_count, output_count = map(
        F.count_if, ["arrived", "unique", "kept"]
    )
    return flagged.groupBy("feed", "received_month").agg(
        input_count.alias("rows_in"),
        (input_count - unique_count).alias("dropped_duplicate"),
        (unique_count - output_count).alias("dropped_incomplete"),
        output_count.alias("rows_kept"),
    )


def audit_catalog_repairs(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Return one row per code, category or customer number changed in a retained row."""
    original_columns = {
        "pcode": "raw_pcode",
        "category": "raw_catalog",
        "custnum": "old_custnum",
    }
    change_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            coerce_text(original).alias("old_value"),
            coerce_text(name).alias("new_value"),
        )
        for name, original in original_columns.items()
    ]
    with_old_custnum = raw.withColumn("old_custnum", coerce_integer("raw_custnum"))
    cleaned = clean_catalog_orders(
        with_old_custnum, master, keep=list(original_columns.values())
    )
    audit_trail = cleaned.select("row_no", F.inline(F.array(*change_structs)))
    return audit_trail.filter("old_value IS DISTINCT FROM new_value")


def compare_cleaning_variants(automatic: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Return one row per difference: a row in only one variant, or a code or category mismatch."""

    def select_variant(df: DataFrame, name: str) -> DataFrame:
        return df.select("row_no", F.struct("pcode", "category").alias(name))

    joined = select_variant(automatic, "automatic").join(
        select_variant(reviewed, "reviewed"), "row_no", "full"
    )
    differences = joined.selectExpr(
        "row_no",
        """stack(4,
            reviewed IS NULL, 'only_automatic', NULL, NULL,
            automatic IS NULL, 'only_reviewed', NULL, NULL,
            automatic.pcode != reviewed.pcode, 'pcode', automatic.pcode, reviewed.pcode,
            upper(automatic.category) != upper(reviewed.category),
                'category', automatic.category, reviewed.category
        ) AS (differs, difference, automatic_value, reviewed_value)""",
    )
    return differences.filter("differs").drop("differs")


def unknown_codes_by_stage(
    raw: DataFrame, feed: Feed, master_codes: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Report codes missing from the master at the raw, normalised and manually corrected stages.

    ``master_codes`` is a single-column DataFrame of the master's raw codes.
    """
    raw_counts = checkpoint(
        value_counts(raw, feed.code_field).toDF("code", "row_count")
    )
    normalized = raw_counts.withColumn("code", normalize_code("code"))
    corrected = apply_corrections(
        normalized, "code", get_reviewed_corrections(dictionary, feed)
    )
    stages = {"raw": raw_counts, "normalized": normalized, "corrected": corrected}
    codes = union_sources(
        *(tag_source(df, "stage", name) for name, df in stages.items())
    )

    known_codes = master_codes.toDF("code").withColumn(
        "stage", F.explode(F.lit(list(stages)))
    )
    known_codes = known_codes.withColumn(
        "code",
        F.when(F.col("stage") == "raw", F.col("code")).otherwise(
            normalize_code("code")
        ),
    )
    counts = codes.groupBy("stage", "code").agg(F.sum("row_count").alias("row_count"))
    return counts.join(known_codes, ["stage", "code"], "left_anti")
