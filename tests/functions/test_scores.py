import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cleanmart.functions.scores import Scorer, pair_ratios, ratio, token_ratio
from cleanmart.sources.tables import literal_table
from tests import brute_force as brute
from tests.helpers import rows

LENGTHS = st.sampled_from([0, 1, 7, 8, 9, 16, 17, 32, 33, 63, 64, 65, 130])
TEXTS = LENGTHS.flatmap(
    lambda size: st.text("ab \x00é🌻", min_size=size, max_size=size)
)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(TEXTS, TEXTS), max_size=6))
def test_pair_ratios_match_brute_force(pairs):
    lefts, rights = (
        pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1)
    )
    assert pair_ratios(lefts, rights).to_pylist() == [
        brute.similarity_ratio(*pair) for pair in pairs
    ]


@settings(deadline=None, database=None)
@given(TEXTS, st.lists(TEXTS, min_size=1, max_size=6))
def test_batch_scores_match_pairwise_scores(text, choices):
    assert Scorer(choices).ratios(text).tolist() == [
        brute.similarity_ratio(text, choice) for choice in choices
    ]


def test_long_common_subsequences_do_not_overflow():
    assert Scorer(["ab" * 400]).ratios("ab" * 400).tolist() == [100.0]


def test_known_scores(spark):
    cases = [
        ("ABCD", "ABDC", 75, 75),
        ("ABCDE", "ABCXY", 60, 60),
        ("TOYS", "Toys", 25, 25),
        ("Rowan Hale", "Hale  Rowan", 200 * 5 / 21, 100),
        ("", "", 100, 100),
        ("", " ", 0, 100),
        ("a", None, None, None),
    ]
    pairs = literal_table(spark, [case[:2] for case in cases], "a string, b string")
    scores = rows(
        pairs.select(ratio("a", "b"), token_ratio("a", "b")).toDF("plain", "words")
    )
    assert scores == [pytest.approx(case[2:]) for case in cases]
