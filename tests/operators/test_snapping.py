import random

import pytest

from cleanmart.operators import snapping
from cleanmart.operators.blended import best_blended_match
from cleanmart.sources.tables import literal_table
from tests import brute_force as brute
from tests.helpers import assert_same_rows, rows


def table(spark, values, column="v"):
    return literal_table(spark, enumerate(values), f"at int, {column} string")


def collect_values(df):
    return [value for _, value in sorted(rows(df))]


def test_snap_to_master_reports_each_match_status(spark, scale):
    orders = table(spark, ["TY1950", "TY1900", "??", None])
    snapped = snapping.snap_to_master(
        orders, "v", table(spark, ["TY1950", "TY1100", None]), "at"
    )
    assert_same_rows(
        snapped.drop("at"),
        [
            ("TY1950", "known"),
            ("TY1950", "snapped"),
            ("??", "unmatched"),
            (None, "missing"),
        ],
    )


def test_label_at_threshold_is_not_canonical(spark, scale):
    labels = table(spark, ["TOYS"] * 3 + ["TOY"] * 2 + [None])
    assert collect_values(snapping.snap_to_frequent(labels, "v", "at", 2)) == [
        "TOYS"
    ] * 5 + [None]


def test_ties_break_by_frequency_then_first_occurrence(spark, scale):
    labels = ["AAAX"] * 2 + ["AAAY"] * 3 + ["BBBY"] * 2 + ["BBBX"] * 2 + ["AAA", "BBB"]
    corrections = snapping.frequent_corrections(table(spark, labels), "v", "at", 1)
    assert_same_rows(corrections, [("AAA", "AAAY"), ("BBB", "BBBY")])


def test_min_share_comparison_has_no_rounding_error(spark):
    labels = snapping.count_labels(
        table(spark, "a" * 29 + "b" * 71), "v", "at", min_share=0.29
    )
    assert_same_rows(labels.select("value", "canonical"), [("a", False), ("b", True)])


def test_only_uppercase_labels_match_case_insensitively(spark):
    labels = table(spark, ["Toys"] * 2 + ["TOYZ"] * 2 + ["TOYS", "tOYS", "Tys"])
    snapped = snapping.snap_to_frequent_cased(labels, "v", "at", 1)
    assert collect_values(snapped)[4:] == ["Toys", "tOYS", "Toys"]


def blended_score(value, choice):
    shorter, longer = sorted([value, choice], key=len)
    token_sets = [" ".join(sorted(set(text.split()))) for text in (value, choice)]
    scores = [
        brute.similarity_ratio(value, choice),
        0.95 * brute.similarity_ratio(*token_sets),
    ]
    if shorter and len(longer) >= 1.5 * len(shorter):
        weight = 0.9 if len(longer) <= 8 * len(shorter) else 0.6
        for end in range(1, len(longer) + len(shorter)):
            scores.append(
                weight
                * brute.similarity_ratio(
                    shorter, longer[max(end - len(shorter), 0) : end]
                )
            )
    return round(max(scores), 9)


@pytest.mark.parametrize("cutoff", [60, 91])
def test_blended_matches_equal_brute_force_substring_search(spark, scale, cutoff):
    rng = random.Random(6)

    def make_texts(count):
        lengths = rng.choices([0, 2, 3, 4, 6, 6, 6, 9, 20, 60], k=count)
        return sorted(
            {"".join(rng.choices("ABCDEF012345 ", k=length)) for length in lengths}
        )

    values = [*make_texts(60), "see TY1100 above", "TY1100 "]
    choices = [*make_texts(8), "TY1100"]
    best = [
        (value, max(choices, key=lambda c: blended_score(value, c))) for value in values
    ]
    expected = [
        (*pair, blended_score(*pair)) for pair in best if blended_score(*pair) >= cutoff
    ]
    result = best_blended_match(
        table(spark, values).drop("at"),
        table(spark, choices, "c"),
        "v",
        "c",
        cutoff,
        ["at"],
    )
    assert_same_rows(result.drop("at"), expected)
