"""Train models on labelled rows, holding out every fifth row for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.functions.text import normalize_label
from cleanmart.learning import name_matching
from cleanmart.learning.category_imputer import learn_categories
from cleanmart.operators.columns import drop_incomplete
from cleanmart.operators.frequencies import frequent_values
from cleanmart.operators.joins import filter_by_membership, lookup_values
from cleanmart.queries.inputs import product_master, raw_orders
from cleanmart.sources.datasets import read_dataset
from cleanmart.sources.feeds import CATALOG

HOLD_OUT_EVERY = 5
# Labels below this frequency are treated as typos and excluded from training.
MIN_LABEL_PERCENT = 2


def tune_name_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each name similarity cutoff from 60 to 100 against manually labelled pairs."""
    return name_matching.tune_name_cutoff(read_dataset(spark, data_dir, "name_reviews"))


def learn_name_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a customer name matcher and score the holdout and unlabelled pairs."""
    reviews = drop_incomplete(
        read_dataset(spark, data_dir, "name_reviews"), ["name_a", "name_b"]
    )
    reviews = reviews.withColumn("held_out", _is_holdout("review_id"))
    matcher = name_matching.NameMatcher.fit(reviews.filter("NOT held_out"))
    scored = matcher.predict(reviews.filter("held_out OR same_customer IS NULL"))
    return scored.select("review_id", "held_out", "probability", "predicted")


def learn_category_imputer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on product codes and predict categories for the holdout and unlabelled rows."""
    orders = raw_orders(spark, data_dir, CATALOG).dropna(subset="raw_pcode")
    examples = orders.select(
        "row_no",
        _is_holdout("row_no").alias("held_out"),
        F.col("raw_pcode").alias("code"),
        normalize_label("raw_catalog").alias("label"),
    )
    labels = frequent_values(
        examples, "label", orders.count() * MIN_LABEL_PERCENT // 100
    )
    training = filter_by_membership(
        examples.filter("NOT held_out"), "label", labels.select("label")
    )
    to_predict = examples.filter("held_out OR label IS NULL").drop("label")
    predictions = learn_categories(
        training, to_predict.select("code"), product_master(spark, data_dir)
    )
    return lookup_values(to_predict, "code", predictions, "predicted_category").drop(
        "code"
    )


def _is_holdout(key: str) -> Column:
    return F.col(key) % HOLD_OUT_EVERY == 0
