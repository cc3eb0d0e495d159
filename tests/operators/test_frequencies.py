import pytest

from cleanmart.operators import frequencies, imputation
from tests.helpers import assert_same_rows, create_indexed_df


@pytest.fixture
def orders(spark):
    data = [
        ("p", None),
        ("p", "TOYS"),
        ("p", "PETS"),
        ("q", None),
        (None, "TOYS"),
        (None, None),
    ]
    return create_indexed_df(spark, data, "code string, label string")


def test_nulls_are_not_counted(orders):
    counts = frequencies.value_counts(orders, "label", order="at")
    assert_same_rows(counts, [("TOYS", 2, 1), ("PETS", 1, 2)])
    assert_same_rows(frequencies.singleton_values(orders, "label"), [("PETS",)])
    assert_same_rows(frequencies.distinct_values(orders, "code"), [("p",), ("q",)])


def test_frequency_threshold_is_exclusive(orders):
    assert_same_rows(frequencies.frequent_values(orders, "label", 1), [("TOYS", 2)])
    assert frequencies.frequent_values(orders, "label", 2).isEmpty()


def test_ties_break_by_smallest_value_or_first_occurrence(orders):
    assert_same_rows(frequencies.group_mode(orders, "code", "label"), [("p", "PETS")])
    first_seen = frequencies.group_most_frequent(orders, "code", "label", "at")
    assert_same_rows(first_seen, [("p", "TOYS")])


def test_find_conflicts_lists_all_conflicting_values(orders, scale):
    conflicts = frequencies.find_conflicts(orders, ["code"], "label", "at")
    assert_same_rows(conflicts, [("p", "TOYS", 1, 1, 2), ("p", "PETS", 1, 2, 2)])


def test_imputes_nulls_only_when_group_has_non_null_value(orders, scale):
    by_mode = imputation.impute_by_mode(orders, "label", "code", flag="filled")
    by_first = imputation.impute_by_first(orders, "label", "code", "at", flag="filled")
    assert_same_rows(by_mode.filter("filled"), [(0, "p", "PETS", True)])
    assert_same_rows(by_first.filter("filled"), [(0, "p", "TOYS", True)])
    assert_same_rows(by_mode.filter("label IS NULL").select("at"), [(3,), (5,)])


@pytest.mark.parametrize(
    ("on_miss", "undonated"), [("keep", [902, 903]), ("null", [None, None])]
)
def test_replaces_singleton_customers_with_invoice_mode(
    spark, scale, on_miss, undonated
):
    data = [
        (1, 8),
        (1, 7),
        (1, 901),
        (1, None),
        (3, 7),
        (None, 8),
        (2, 902),
        (None, 903),
    ]
    df = create_indexed_df(spark, data, "inv int, who int")
    repaired = imputation.repair_singletons(df, "who", "inv", "at", on_miss)
    assert_same_rows(repaired.drop("inv"), enumerate([8, 7, 8, None, 7, 8, *undonated]))
