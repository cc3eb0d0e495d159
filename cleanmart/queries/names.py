"""Match, cluster and unify customer and supplier names, ignoring word order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.checkpoints import checkpoint
from cleanmart.functions.numbers import coerce_integer
from cleanmart.functions.text import sort_words
from cleanmart.operators import entities, similarity, snapping
from cleanmart.operators.joins import apply_corrections
from cleanmart.operators.minhash import approx_similar_rows
from cleanmart.queries.inputs import raw_orders
from cleanmart.sources.datasets import read_dataset
from cleanmart.sources.feeds import WEB


def similarity_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of web customer names with a similarity score of at least 85."""
    pairs = similarity.similarity_self_join(_read_web_names(spark, data_dir), "name")
    return pairs.toDF("name_a", "name_b", "score")


def approx_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``similarity_self_join`` with MinHash for large inputs; may miss a few pairs."""
    pairs = approx_similar_rows(
        _read_web_names(spark, data_dir).select("name").distinct(), "name"
    )
    return similarity.to_ordered_value_pairs(pairs, "name").toDF(
        "name_a", "name_b", "score"
    )


def token_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join web customer names to all stored names with a similarity score of at least 85."""
    web_names = _read_web_names(spark, data_dir).selectExpr("name AS web_name")
    customers = read_dataset(spark, data_dir, "dw_customers")
    stored_names = customers.selectExpr("customer_name AS stored_name")
    return similarity.token_similarity_join(
        web_names.distinct(), stored_names.distinct(), "web_name", "stored_name"
    )


def best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best-matching existing customer, if any, for each name a load would insert."""
    customers = read_dataset(spark, data_dir, "dw_customers")
    staged_customers = (
        read_dataset(spark, data_dir, "staged_orders").select("custnum").distinct()
    )
    stored_names = customers.selectExpr("customer_name AS custnum").distinct()
    staged_names = staged_customers.filter(F.col("custnum").rlike("[^0-9]"))
    new_names = checkpoint(staged_names.join(stored_names, "custnum", "left_anti"))
    matches = similarity.best_match(
        new_names,
        customers,
        "custnum",
        "customer_name",
        80,
        ["customer_id"],
        sort_words,
    )
    return new_names.join(matches, "custnum", "left")


def suggest_name_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rare web customer names that are likely misspellings of frequent ones, for review."""
    return snapping.suggest_name_merges(
        _read_web_names(spark, data_dir), "name", "row_no"
    )


def cluster_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each web customer name to its cluster's canonical name, the longest similar spelling."""
    clusters = entities.cluster_names(
        _read_web_names(spark, data_dir), "name", "row_no"
    )
    return clusters.toDF("customer_name", "leader")


def approx_cluster_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``cluster_names`` on the approximate pairs. Dissimilar names are never merged."""
    names = _read_web_names(spark, data_dir)
    clusters = entities.cluster_names(names, "name", "row_no", approximate=True)
    return clusters.toDF("customer_name", "leader")


def find_name_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of similar names, to show where clustering split a customer."""
    components = entities.find_name_chains(
        _read_web_names(spark, data_dir), "name", "row_no"
    )
    return components.withColumnRenamed("name", "customer_name")


def unify_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each web name that shares an invoice with a longer name by that longer name."""
    unified = entities.unify_by_group(
        _read_web_names(spark, data_dir), "name", "inv", "row_no"
    )
    return unified.withColumnRenamed("name", "unified_name")


def unify_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unify web names in two passes: by similar spelling, then by shared invoice."""
    return entities.unify_names(
        _read_web_names(spark, data_dir), "name", "inv", "row_no"
    ).drop("name")


def unify_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product master with one canonical name per supplier."""
    master = read_dataset(spark, data_dir, "product_master").selectExpr(
        "row_no", "raw_pcode", "raw_supplier", "raw_supplier AS supplier"
    )
    clusters = entities.cluster_names(master, "supplier", "row_no")
    return apply_corrections(master, "supplier", clusters)


def _read_web_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_orders(spark, data_dir, WEB).select(
        "row_no",
        coerce_integer("raw_inv").alias("inv"),
        F.col("raw_custnum").alias("name"),
    )
