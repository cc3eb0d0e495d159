"""Clean orders using manually reviewed corrections instead of inferred ones.

Codes are corrected from a reviewed dictionary, category case is preserved, customer names are left
unchanged, and rows whose customer number cannot be repaired are dropped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.checkpoints import scratch_table
from cleanmart.functions.text import strip
from cleanmart.operators.columns import drop_incomplete, tag_source
from cleanmart.operators.imputation import impute_by_first, singleton_corrections
from cleanmart.operators.inference import parse_inferred
from cleanmart.operators.joins import repair_columns
from cleanmart.operators.snapping import cased_corrections, frequent_corrections
from cleanmart.plans.cleaning import DEFAULT_RULES, CleaningRules, convert_orders
from cleanmart.sources.feeds import CATALOG, WEB, Feed


def get_reviewed_corrections(dictionary: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's latest non-null correction for each code in the reviewed dictionary."""
    entries = dictionary.filter(F.col("feed") == feed.name)
    complete_entries = drop_incomplete(entries, ["wrong_code", "right_code"])
    latest = F.max_by("right_code", "correction_id").alias("replacement")
    return complete_entries.groupBy(F.col("wrong_code").alias("value")).agg(latest)


def clean_web_orders_reviewed(
    raw: DataFrame, dictionary: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Convert types with an inferred date format, drop incomplete rows, fix codes and categories."""
    with_dates = parse_inferred(raw, WEB.date_field, "row_no", into="guessed_ts")
    converted = convert_orders(with_dates, WEB, order_ts=F.col("guessed_ts"))
    orders = drop_incomplete(scratch_table(converted, "converted"))
    repairs = {
        "pcode": lambda orders, column: get_reviewed_corrections(dictionary, WEB),
        "category": partial(
            frequent_corrections, order="row_no", **rules.for_categories(WEB)
        ),
    }
    repaired = repair_columns(orders, repairs)
    return tag_source(
        repaired.withColumnRenamed("custnum", "custname"), "origen", WEB.channel
    )


def clean_catalog_orders_reviewed(
    raw: DataFrame, dictionary: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Convert types, fix categories, codes and customers, impute, and drop incomplete rows."""
    converted = convert_orders(raw, CATALOG).withColumn("category", strip("category"))
    orders = scratch_table(converted, "converted")
    repairs = {
        "pcode": lambda orders, column: get_reviewed_corrections(dictionary, CATALOG),
        "category": partial(
            cased_corrections, order="row_no", **rules.for_categories(CATALOG)
        ),
        "custnum": partial(
            singleton_corrections, key="inv", order="row_no", on_miss="null"
        ),
    }
    imputed = impute_by_first(
        repair_columns(orders, repairs), "category", "pcode", "row_no"
    )
    return tag_source(drop_incomplete(imputed), "origen", CATALOG.channel)
