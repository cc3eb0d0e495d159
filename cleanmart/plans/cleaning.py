"""Automatic cleaning of the two order feeds.

Each feed is converted once and written to a staging table, from which each repair reads only the
columns it needs to build its correction table. Independent repairs build their tables in parallel,
and all corrections are then applied in a single query plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.checkpoints import measure, new_scratch_path
from cleanmart.concurrency import run_in_parallel
from cleanmart.functions.dates import parse_timestamp
from cleanmart.functions.numbers import coerce_integer
from cleanmart.functions.text import normalize_code, normalize_label
from cleanmart.functions.values import replace_values
from cleanmart.operators.columns import drop_incomplete, rename_columns, tag_source
from cleanmart.operators.entities import name_corrections
from cleanmart.operators.imputation import impute_by_mode, singleton_corrections
from cleanmart.operators.joins import (
    CorrectionBuilder,
    apply_corrections,
    repair_columns,
)
from cleanmart.operators.ordering import dedup_by_key
from cleanmart.operators.snapping import frequent_corrections, master_corrections
from cleanmart.sources.datasets import ORDER_FIELDS
from cleanmart.sources.feeds import CATALOG, WEB, Feed
from cleanmart.sources.tables import write_stage

# Catalog category typos that are too frequent or too ambiguous for fuzzy matching.
CATEGORY_TYPOS = {
    "PRTS": "PETS",
    "PATS": "PETS",
    "PEST": "PETS",
    "TOSY": "TOYS",
    "GARDNING": "GARDENING",
    "SOFTWARS": "SOFTWARE",
}
# Deduplication key: order lines that match on all of these columns are duplicates.
ORDER_CONTENT_COLUMNS = ["inv", "pcode", "order_ts", "category", "qty", "custnum"]
ORDER_COLUMNS = ["row_no", "source_id", *ORDER_CONTENT_COLUMNS]


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds for the repair steps.

    A category is canonical if its row count exceeds the feed's minimum count and its share exceeds
    ``category_min_share``. Set the share for large feeds, where typos exceed any fixed count.
    """

    web_category_min_count: int = 50
    catalog_category_min_count: int = 100
    category_min_share: float = 0.0
    category_cutoff: int = 60
    code_cutoff: int = 60
    name_cutoff: int = 85
    approximate_names: bool = False

    def for_categories(self, feed: Feed) -> dict[str, int | float]:
        """Return a feed's category repair thresholds as keyword arguments."""
        min_count = (
            self.web_category_min_count
            if feed is WEB
            else self.catalog_category_min_count
        )
        return {
            "min_count": min_count,
            "min_share": self.category_min_share,
            "cutoff": self.category_cutoff,
        }


DEFAULT_RULES = CleaningRules()


def converted_schema(feed: Feed) -> str:
    """Return the DDL schema of a feed's ``ORDER_COLUMNS``."""
    customer_type = "string" if feed.names_customers else "bigint"
    return f"""
        row_no bigint, source_id bigint, inv bigint, pcode string, order_ts timestamp_ntz,
        category string, qty bigint, custnum {customer_type}"""


def cleaned_schema(feed: Feed) -> str:
    """Return the DDL schema of a cleaned feed."""
    return f"{converted_schema(feed)}, origen string"


def realign_columns(raw: DataFrame, feed: Feed) -> DataFrame:
    """Rename the date, category and code columns to reflect their contents, not their headers."""
    column_mapping = {
        feed.date_field: "date_text",
        feed.category_field: "category",
        feed.code_field: "pcode",
    }
    return rename_columns(raw, column_mapping)


def order_timestamp(feed: Feed) -> Column:
    """Parse the raw date field using the feed's date format."""
    return parse_timestamp(feed.date_field, feed.date_layout)


def convert_orders(
    raw: DataFrame, feed: Feed, keep: Sequence[str] = (), order_ts: Column | None = None
) -> DataFrame:
    """Return typed ``ORDER_COLUMNS`` with normalised codes, plus the raw columns in ``keep``.

    Failed conversions produce null. Web customers are names; catalog customers are numbers. Dates
    are parsed with the feed's date format unless an ``order_ts`` expression is provided.
    """
    if order_ts is None:
        order_ts = order_timestamp(feed)
    customer = (
        F.col("raw_custnum") if feed.names_customers else coerce_integer("raw_custnum")
    )
    return raw.select(
        "row_no",
        coerce_integer("raw_id").alias("source_id"),
        coerce_integer("raw_inv").alias("inv"),
        normalize_code(feed.code_field).alias("pcode"),
        order_ts.alias("order_ts"),
        F.col(feed.category_field).alias("category"),
        coerce_integer("raw_qty").alias("qty"),
        customer.alias("custnum"),
        *keep,
    )


def prepare_orders(raw: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Apply the row-level cleaning steps, which a recurring job need not repeat."""
    orders = convert_orders(
        drop_incomplete(raw, ORDER_FIELDS) if feed is WEB else raw, feed, keep
    )
    orders = orders.withColumn("category", normalize_label("category"))
    typos = CATEGORY_TYPOS if feed is CATALOG else {}
    return orders.withColumn("category", replace_values("category", typos))


def clean_web_orders(
    raw: DataFrame,
    master: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    unify_customers: bool = True,
    name_memory: str | None = None,
) -> DataFrame:
    """Drop incomplete rows, convert types, and repair customer names, categories and codes.

    Rows are dropped before conversion, so a value that fails to convert remains null. Reports
    that ignore the customer can skip the most expensive repair with ``unify_customers=False``. A
    recurring job can cache name similarity results in the ``name_memory`` directory.
    """
    orders = _stage_prepared(raw, WEB)
    return clean_prepared_web(orders, master, rules, unify_customers, name_memory)


def clean_prepared_web(
    orders: DataFrame,
    master: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    unify_customers: bool = True,
    name_memory: str | None = None,
) -> DataFrame:
    """Clean the staged output of ``prepare_orders`` as in ``clean_web_orders``."""
    repairs = _build_product_repairs(WEB, master, rules)
    if unify_customers:
        repairs["custnum"] = partial(
            name_corrections,
            group="inv",
            order="row_no",
            cutoff=rules.name_cutoff,
            approximate=rules.approximate_names,
            memory=name_memory,
        )
    return tag_source(repair_columns(orders, repairs, "row_no"), "origen", WEB.channel)


def repair_catalog_orders(
    raw: DataFrame,
    master: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert types, repair codes, categories and customers, impute, and drop duplicates."""
    orders = _stage_prepared(raw, CATALOG, keep)
    return _repair_catalog(orders, master, rules)


def clean_catalog_orders(
    raw: DataFrame,
    master: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Run ``repair_catalog_orders`` and drop the rows that are still incomplete."""
    return _finalize_catalog(repair_catalog_orders(raw, master, rules, keep))


def clean_prepared_catalog(
    orders: DataFrame, master: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean the staged output of ``prepare_orders`` as in ``clean_catalog_orders``."""
    return _finalize_catalog(_repair_catalog(orders, master, rules))


def _stage_prepared(raw: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    staging_path = new_scratch_path(raw.sparkSession, "converted")
    return write_stage(prepare_orders(raw, feed, keep), staging_path)


def _repair_catalog(
    orders: DataFrame, master: DataFrame, rules: CleaningRules
) -> DataFrame:
    repairs = _build_product_repairs(CATALOG, master, rules)
    # No repair changes these columns, so customer correction and deduplication share one shuffle.
    partition_keys = ["inv", "order_ts"]
    imputed, customer_corrections = run_in_parallel(
        orders.sparkSession,
        lambda: impute_by_mode(
            repair_columns(orders, repairs, "row_no"), "category", key="pcode"
        ),
        lambda: measure(
            singleton_corrections(
                orders, "custnum", "inv", "row_no", carried=partition_keys
            )
        ),
    )
    repaired = apply_corrections(
        imputed,
        "custnum",
        customer_corrections,
        within=partition_keys,
        salt_by="row_no",
        keys_from=orders,
    )
    return dedup_by_key(repaired, ORDER_CONTENT_COLUMNS, "row_no")


def _finalize_catalog(repaired: DataFrame) -> DataFrame:
    return tag_source(
        drop_incomplete(repaired, ORDER_COLUMNS), "origen", CATALOG.channel
    )


def _build_product_repairs(
    feed: Feed, master: DataFrame, rules: CleaningRules
) -> dict[str, CorrectionBuilder]:
    return {
        "pcode": partial(
            master_corrections, master=master, order="row_no", cutoff=rules.code_cutoff
        ),
        "category": partial(
            frequent_corrections, order="row_no", **rules.for_categories(feed)
        ),
    }
