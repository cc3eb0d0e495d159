"""Learn to match customer names from labelled pairs ``(name_a, name_b, same_customer)``."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.checkpoints import checkpoint_with
from cleanmart.functions.scores import ratio, token_ratio
from cleanmart.operators.columns import drop_incomplete

REGULARIZATION = 0.001
TOLERANCE = 0.001


def tune_name_cutoff(
    reviews: DataFrame, min_cutoff: int = 60, max_cutoff: int = 100
) -> DataFrame:
    """Return confusion matrix counts for each cutoff.

    ``is_best`` marks the cutoff with the fewest errors, breaking ties by the highest cutoff.
    """
    labelled = drop_incomplete(reviews, ["name_a", "name_b", "same_customer"])
    scores = labelled.select(
        F.floor(token_ratio("name_a", "name_b")).alias("score"), "same_customer"
    )
    # The histogram has at most two rows per integer score. A zero-count placeholder row keeps
    # every cutoff in the report when the input is empty.
    placeholder = reviews.sparkSession.sql("SELECT 0L, true, 0L")
    histogram = scores.groupBy("score", "same_customer").count().union(placeholder)

    predicted = F.col("score") >= F.col("cutoff")
    actual = F.col("same_customer")
    outcomes = {
        "true_matches": predicted & actual,
        "false_matches": predicted & ~actual,
        "missed_matches": ~predicted & actual,
        "true_rejections": ~predicted & ~actual,
    }
    counts = [
        F.sum(F.when(outcome, F.col("count")).otherwise(0)).alias(name)
        for name, outcome in outcomes.items()
    ]
    cutoffs = F.explode(F.sequence(F.lit(min_cutoff), F.lit(max_cutoff)))
    errors = F.col("false_matches") + F.col("missed_matches")
    report, metrics = checkpoint_with(
        histogram.withColumn("cutoff", cutoffs).groupBy("cutoff").agg(*counts),
        best=F.max_by("cutoff", F.struct(-errors, "cutoff")),
    )
    return report.withColumn("is_best", F.col("cutoff") == metrics["best"])


@dataclass(frozen=True)
class NameMatcher:
    """A logistic regression model on name-pair features that are symmetric in the two names."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, reviews: DataFrame) -> NameMatcher:
        """Train on labelled pairs, falling back to the smoothed base rate if a class is missing."""
        labelled = drop_incomplete(reviews.select("name_a", "name_b", "same_customer"))
        train_df, metrics = checkpoint_with(
            _with_features(labelled).selectExpr(
                "double(same_customer) AS label", "_features.*"
            ),
            pairs=F.count("*"),
            same=F.count_if(F.col("label") == 1),
        )
        if metrics["same"] in (0, metrics["pairs"]):
            return cls(
                math.log(
                    (metrics["same"] + 1) / (metrics["pairs"] - metrics["same"] + 1)
                ),
                {},
            )
        feature_names = train_df.columns[1:]
        vectors = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(train_df)
        # With so few features, Newton steps need far fewer passes over the data than L-BFGS.
        model = GeneralizedLinearRegression(
            family="binomial", regParam=REGULARIZATION, tol=TOLERANCE
        ).fit(vectors)
        # Round for reproducibility: the last digits depend on task completion order.
        intercept, *weights = np.around(
            [model.intercept, *model.coefficients], 6
        ).tolist()
        return cls(intercept, dict(zip(feature_names, weights, strict=True)))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the match ``probability`` and a boolean ``predicted`` column to each name pair."""
        terms = (
            F.col("_features")[name] * weight for name, weight in self.weights.items()
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        scored = (
            _with_features(pairs)
            .withColumn("probability", probability)
            .drop("_features")
        )
        return scored.withColumn("predicted", F.col("probability") >= 0.5)


def _normalize_name(column: str) -> Column:
    """Normalise a name to lowercase alphanumeric words separated by single spaces."""
    return F.trim(F.regexp_replace(F.lower(column), r"[^\p{L}\p{N}\p{M}]+", " "))


def _with_features(pairs: DataFrame) -> DataFrame:
    """Add a ``_features`` struct column of name similarity features."""
    by_length = [
        F.struct(F.length(_normalize_name(name)), _normalize_name(name))
        for name in ("name_a", "name_b")
    ]
    short, long = F.col("_short"), F.col("_long")
    scored = pairs.withColumns(
        {"_short": F.least(*by_length)["col2"], "_long": F.greatest(*by_length)["col2"]}
    ).withColumns(
        {
            "_as_written": token_ratio("name_a", "name_b"),
            "_folded": F.greatest(ratio(short, long), token_ratio(short, long)),
        }
    )

    # A typo leaves one or two characters of the shorter name unmatched, whereas a different
    # person's name leaves several.
    common_length = F.col("_folded") * (F.length(short) + F.length(long)) / 200
    unmatched_short = F.rint(F.length(short) - common_length)
    unmatched_long = F.rint(F.length(long) - common_length)
    short_words = F.split(short, " ")
    long_words = F.split(long, " ")
    features = {
        "score": F.col("_as_written") / 100,
        "high_score": F.col("_as_written") >= 85,
        "folded_score": F.col("_folded") / 100,
        **{f"unmatched_over_{count}": unmatched_short > count for count in range(4)},
        **{f"surplus_over_{count}": unmatched_long > count for count in range(4)},
        "cut_short": long.startswith(short),
        "words_contained": F.size(F.array_except(short_words, long_words)) == 0,
        "words_abbreviated": F.forall(
            short_words,
            lambda word: F.exists(long_words, lambda other: other.startswith(word)),
        ),
        "same_start": F.left(short, F.lit(1)) == F.left(long, F.lit(1)),
        "same_end": F.right(short, F.lit(1)) == F.right(long, F.lit(1)),
        "same_word_count": F.size(short_words) == F.size(long_words),
    }
    feature_columns = [
        value.cast("double").alias(name) for name, value in features.items()
    ]
    return scored.select(*pairs.columns, F.struct(*feature_columns).alias("_features"))
