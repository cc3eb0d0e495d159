"""Enrich streaming catalog orders with customer names, including from late-arriving web invoices.

A stream-stream outer join needs a watermark and cannot update rows it has already emitted. Instead,
names and orders are stored in changelog tables: each batch appends only new or changed rows, and
the latest version of each row is the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.checkpoints import measure
from cleanmart.functions.numbers import coerce_integer
from cleanmart.functions.values import coalesce_as_type
from cleanmart.operators.columns import drop_incomplete
from cleanmart.operators.joins import filter_by_membership
from cleanmart.operators.ordering import dedup_by_key
from cleanmart.operators.skew import lookup
from cleanmart.sources.feeds import CATALOG, WEB
from cleanmart.streaming.runner import (
    BatchedTable,
    run_available_now,
    stream_both_feeds,
)

_JOIN_KEY = "customer_number"
# For names, row_no is the web row that supplied the name; for orders, it is the catalog row.
_SCHEMA = f"row_no bigint, {_JOIN_KEY} bigint, name string"


def enrich_customers(spark: SparkSession, landing: str, output_dir: str) -> DataFrame:
    """Ingest both feeds and return every catalog row so far with its current ``customer``."""
    names = BatchedTable(spark, f"{output_dir}/names", _SCHEMA)
    orders = BatchedTable(spark, f"{output_dir}/orders", _SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A retried batch must not read the output of its previous attempt.
        is_prior = F.col("batch_id") < batch_id
        is_current = F.col("batch_id") == batch_id

        # Scan the stored tables only for the customer numbers in this batch.
        batch_keys = batch_df.select(_JOIN_KEY)
        existing_names = filter_by_membership(
            names.read().filter(is_prior), _JOIN_KEY, batch_keys
        )
        incoming_names = drop_incomplete(
            batch_df.filter(F.col("feed") == WEB.name).drop("feed")
        )
        candidates = existing_names.union(
            incoming_names.withColumn("batch_id", F.lit(batch_id))
        )
        deduped = measure(dedup_by_key(candidates, [_JOIN_KEY], "row_no"))
        new_names = deduped.df.filter(is_current).drop("batch_id")
        names.write(new_names, batch_id)

        new_orders = batch_df.filter(F.col("feed") == CATALOG.name).select(
            "row_no", _JOIN_KEY
        )
        old_orders = orders.read().filter(is_prior).select("row_no", _JOIN_KEY)
        stale = filter_by_membership(
            old_orders, _JOIN_KEY, new_names.select(_JOIN_KEY)
        ).distinct()
        enriched_df = lookup(
            stale.union(new_orders), deduped.project(_JOIN_KEY, "name"), _JOIN_KEY
        )
        orders.write(enriched_df, batch_id)

    raw_key = F.when(F.col("feed") == WEB.name, F.col("raw_inv")).otherwise(
        F.col("raw_custnum")
    )
    stream = stream_both_feeds(spark, landing).select(
        "feed",
        "row_no",
        coerce_integer(raw_key).alias(_JOIN_KEY),
        F.col("raw_custnum").alias("name"),
    )
    run_available_now(stream, f"{output_dir}/progress", write_batch)

    versions = orders.read().groupBy("row_no", _JOIN_KEY)
    return versions.agg(F.max_by("name", "batch_id").alias("name")).select(
        "row_no",
        _JOIN_KEY,
        coalesce_as_type("name", _JOIN_KEY).alias("customer"),
        F.isnotnull("name").alias("matched"),
    )
