import pytest

from cleanmart.learning.category_imputer import learn_categories
from cleanmart.learning.name_matching import NameMatcher
from cleanmart.sources.tables import literal_table
from tests.helpers import assert_same_rows, rows

REVIEWS_SCHEMA = "name_a string, name_b string, same_customer boolean"
# Synthetic names for testing.
CUSTOMER_NAMES = [
    "Rowan Hale",
    "Sam Ito",
    "Kimberly Oda",
    "Alexis Brandt",
    "Noor Velasquez",
]


def test_matcher_learns_pairs_misclassified_by_similarity_score(spark):
    case_variants = [(name, name.upper(), True) for name in CUSTOMER_NAMES]
    hard_negatives = [(name + "ssen", name + "mark", False) for name in CUSTOMER_NAMES]
    matcher = NameMatcher.fit(
        literal_table(spark, case_variants + hard_negatives, REVIEWS_SCHEMA)
    )
    test_pairs = [
        ("LEE PARK", "Lee Park", True),
        ("Christoph Lindberg", "Christoph Lindholm", False),
    ]
    swapped_pairs = [(name_b, name_a, label) for name_a, name_b, label in test_pairs]
    predictions = matcher.predict(
        literal_table(spark, test_pairs + swapped_pairs, REVIEWS_SCHEMA)
    )
    assert predictions.filter("predicted != same_customer").isEmpty()
    assert len(set(rows(predictions.select("probability")))) == len(test_pairs)


@pytest.mark.parametrize(("verdicts", "probability"), [([], 0.5), ([True, True], 0.75)])
def test_matcher_predicts_base_rate_with_fewer_than_two_classes(
    spark, verdicts, probability
):
    matcher = NameMatcher.fit(
        literal_table(spark, [("a", "b", v) for v in verdicts], REVIEWS_SCHEMA)
    )
    predictions = matcher.predict(
        literal_table(spark, [("", " ", None)], REVIEWS_SCHEMA)
    )
    assert_same_rows(predictions.select("probability"), [(probability,)])


def test_category_imputer_generalizes_to_unseen_codes(spark):
    examples = (
        [("TY1100", "TOYS")] * 2 + [("PT2200", "PETS")] * 5 + [("TY9999", "PETS")]
    )
    master = [(1, "TY1100", "Kites"), (2, "KT7777", "Kites")]
    predictions = learn_categories(
        literal_table(spark, examples, "code string, label string"),
        literal_table(
            spark, zip(["ty11oo ", "Y1100", "KT7777", "??", None]), "code string"
        ),
        literal_table(spark, master, "row_no int, pcode string, product_type string"),
    )
    toy_codes = ["TY1100", "ty11oo ", "Y1100", "KT7777"]
    pet_codes = ["PT2200", "TY9999", "??"]
    assert dict(rows(predictions)) == dict.fromkeys(toy_codes, "TOYS") | dict.fromkeys(
        pet_codes, "PETS"
    )
