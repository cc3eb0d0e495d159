"""Predict a category from a product code, including codes not seen in the training data.

Each code has several features, from most to least specific: the raw code, its normalised form, its
prefix, the matched master code, and that product's type. Training counts the labels per feature
value. Prediction is a weighted vote over those label distributions, where more specific features
and those with more supporting rows weigh more. Both use only counts and joins on distinct codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.checkpoints import checkpoint
from cleanmart.functions.text import normalize_code, strip
from cleanmart.functions.values import encode_values
from cleanmart.operators.frequencies import most_frequent_from_counts, value_counts
from cleanmart.operators.joins import apply_corrections, join_master
from cleanmart.operators.skew import lookup
from cleanmart.operators.snapping import master_corrections

# Maximum vote weight of each feature, approached as the number of supporting rows grows.
FEATURE_WEIGHTS = {
    "code": 64.0,
    "normalized": 16.0,
    "prefix": 4.0,
    "master_code": 2.0,
    "product_type": 1.0,
}
# Number of supporting rows at which a feature gets half of its maximum weight.
HALF_WEIGHT_ROWS = 3


def learn_categories(
    train_df: DataFrame, codes: DataFrame, master: DataFrame
) -> DataFrame:
    """Train on ``train_df`` ``(code, label)`` and predict a ``label`` for each of ``codes``.

    The result has one row per distinct code in either table. A code with no feature value seen in
    training falls back to the most common label, which is null if there is no training data.
    """
    counts = checkpoint(value_counts(train_df, "code", "label"))
    all_codes = counts.select("code").union(codes).dropna().distinct()
    features = checkpoint(_extract_features(checkpoint(all_codes), master))

    train_features = _unpivot_features(
        lookup(counts, features, "code"), "label", "row_count"
    )
    label_counts = train_features.groupBy("clue", "value", "label").agg(
        F.sum("row_count").alias("rows")
    )
    totals = train_features.groupBy("clue", "value").agg(
        F.sum("row_count").alias("total")
    )
    weight = encode_values("clue", FEATURE_WEIGHTS)
    # Scale votes to integers so that their sum does not depend on aggregation order.
    vote = F.ceil(1e12 * weight * F.col("rows") / (F.col("total") + HALF_WEIGHT_ROWS))
    votes = (
        label_counts.join(totals, ["clue", "value"])
        .withColumn("vote", vote)
        .drop("rows", "total")
    )

    code_votes = lookup(
        _unpivot_features(features, "code"), votes, ["clue", "value"], "inner"
    )
    vote_totals = code_votes.groupBy("code", "label").agg(
        F.sum("vote").alias("row_count")
    )
    predictions = most_frequent_from_counts(
        vote_totals, "code", "label", tie_break="label"
    )
    label = F.coalesce("label", F.lit(_most_common_label(counts))).alias("label")
    return features.join(predictions, "code", "left").select("code", label)


def _most_common_label(counts: DataFrame) -> str | None:
    totals = counts.groupBy("label").agg(F.sum("row_count").alias("rows"))
    return totals.agg(F.min_by("label", F.struct(-F.col("rows"), "label"))).first()[0]


def _extract_features(codes: DataFrame, master: DataFrame) -> DataFrame:
    normalized = strip(normalize_code("code"))
    features = codes.select(
        "code",
        normalized.alias("normalized"),
        F.left(normalized, F.lit(2)).alias("prefix"),
        normalized.alias("pcode"),
    )
    corrections = master_corrections(features, "pcode", master, "row_no")
    corrected = apply_corrections(features, "pcode", corrections)
    product_types = master.select("row_no", "pcode", "product_type")
    enriched = join_master(corrected, product_types, "pcode", "pcode", "row_no")
    return enriched.withColumnRenamed("pcode", "master_code")


def _unpivot_features(features: DataFrame, *id_columns: str) -> DataFrame:
    return features.unpivot(
        list(id_columns), list(FEATURE_WEIGHTS), "clue", "value"
    ).dropna(subset="value")
