from collections import Counter

import pytest

from cleanmart.functions.values import replace_values
from cleanmart.operators.columns import update_where
from cleanmart.queries import learning
from cleanmart.sources.datasets import dataset_path, read_dataset
from tests import brute_force as brute
from tests.helpers import assert_same_rows, records

DATA_FOLDERS = ["built", "sf0.01"]
MIN_EVALUATION_SAMPLES = 100


def name_similarity(review):
    return brute.similarity_ratio(
        brute.sorted_words(review["name_a"]), brute.sorted_words(review["name_b"])
    )


def test_tune_name_cutoff(spark, data_dir):
    fields = ["name_a", "name_b", "same_customer"]
    labeled = brute.complete(brute.table(data_dir, "name_reviews"), fields)
    scored = [(name_similarity(review), review["same_customer"]) for review in labeled]
    confusion_matrices = {
        cutoff: Counter((score >= cutoff, is_match) for score, is_match in scored)
        for cutoff in range(100, 59, -1)
    }
    best_cutoff = min(
        confusion_matrices,
        key=lambda c: confusion_matrices[c][True, False]
        + confusion_matrices[c][False, True],
    )
    expected = [
        (
            cutoff,
            cm[True, True],
            cm[True, False],
            cm[False, True],
            cm[False, False],
            cutoff == best_cutoff,
        )
        for cutoff, cm in confusion_matrices.items()
    ]
    assert_same_rows(learning.tune_name_cutoff(spark, data_dir), expected)


def test_name_matcher_is_at_least_as_accurate_as_fixed_cutoff(spark, data_dir):
    valid_reviews = brute.complete(
        brute.table(data_dir, "name_reviews"), ["name_a", "name_b"]
    )
    reviews = {review["review_id"]: review for review in valid_reviews}
    result = records(learning.learn_name_matcher(spark, data_dir))
    expected_ids = [
        key
        for key, row in reviews.items()
        if key % 5 == 0 or row["same_customer"] is None
    ]
    assert sorted(brute.get_column(result, "review_id")) == expected_ids

    result = [{**reviews[row["review_id"]], **row} for row in result]
    probability_by_pair = {}
    for row in result:
        assert row["held_out"] == (row["review_id"] % 5 == 0)
        assert 0 <= row["probability"] <= 1 and row["predicted"] == (
            row["probability"] >= 0.5
        )
        pair = frozenset([row["name_a"], row["name_b"]])
        assert (
            probability_by_pair.setdefault(pair, row["probability"])
            == row["probability"]
        )

    labeled = brute.complete(result, ["same_customer"])
    if len(labeled) >= MIN_EVALUATION_SAMPLES:
        model_correct = sum(row["predicted"] == row["same_customer"] for row in labeled)
        assert model_correct >= sum(
            (name_similarity(row) >= 85) == row["same_customer"] for row in labeled
        )


def test_category_imputer_meets_mode_baseline_accuracy(spark, data_dir):
    orders = brute.complete(brute.table(data_dir, "catalog_orders"), ["raw_pcode"])
    counts = brute.counted(brute.label(row["raw_catalog"]) for row in orders)
    for row in orders:
        label = brute.label(row["raw_catalog"])
        row["label"] = label if counts[label] * 50 > len(orders) else None
    train_labels = brute.group_values_by_key(
        [r for r in orders if r["row_no"] % 5], "raw_pcode", "label"
    )
    modes = {
        code: Counter(sorted(code_labels)).most_common(1)[0][0]
        for code, code_labels in train_labels.items()
    }
    labels = {label for code_labels in train_labels.values() for label in code_labels}

    result = records(learning.learn_category_imputer(spark, data_dir))
    expected_rows = {
        r["row_no"]: r
        for r in orders
        if r["row_no"] % 5 == 0 or r["raw_catalog"] is None
    }
    assert sorted(brute.get_column(result, "row_no")) == list(expected_rows)

    result = [{**expected_rows[row["row_no"]], **row} for row in result]
    prediction_by_code = {}
    for row in result:
        predicted = row["predicted_category"]
        assert row["held_out"] == (row["row_no"] % 5 == 0)
        assert (
            predicted in labels
            and prediction_by_code.setdefault(row["raw_pcode"], predicted) == predicted
        )

    labeled = brute.complete(result, ["label"])
    if len(labeled) >= MIN_EVALUATION_SAMPLES:
        model_correct = sum(
            row["predicted_category"] == row["label"] for row in labeled
        )
        baseline_correct = sum(
            modes.get(row["raw_pcode"]) == row["label"] for row in labeled
        )
        assert model_correct >= baseline_correct - 0.01 * len(labeled)


@pytest.mark.parametrize(
    ("query", "name", "label", "classes"),
    [
        (learning.learn_name_matcher, "name_reviews", "same_customer", (True, False)),
        (
            learning.learn_category_imputer,
            "catalog_orders",
            "raw_catalog",
            ("Toys", "Pets"),
        ),
    ],
    ids=["names", "categories"],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, odd_dir, tmp_path, query, name, label, classes
):
    original_df = read_dataset(spark, odd_dir, name)
    swapped_label = replace_values(label, dict(zip(classes, reversed(classes))))
    relabeled_df = update_where(
        original_df, original_df[0] % 5 == 0, label, swapped_label
    )
    assert not relabeled_df.exceptAll(original_df).isEmpty()
    relabeled_df.write.parquet(dataset_path(tmp_path, name))
    master = read_dataset(spark, odd_dir, "product_master")
    master.write.parquet(dataset_path(tmp_path, "product_master"))
    assert_same_rows(query(spark, str(tmp_path)), records(query(spark, odd_dir)))
