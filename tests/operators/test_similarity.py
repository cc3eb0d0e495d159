import random
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from cleanmart.functions.text import sort_words
from cleanmart.operators import remembered, shortlist, similarity
from cleanmart.operators.blended import best_blended_match
from cleanmart.operators.candidates import prepare_texts, signature_tables
from cleanmart.operators.minhash import approx_similar_rows
from cleanmart.queries.inputs import read_all_product_codes, product_master
from cleanmart.sources.datasets import read_dataset
from cleanmart.sources.tables import literal_table
from tests import brute_force as brute
from tests.helpers import assert_same_rows, rows


def make_edited_texts(seed, cutoff, alphabet="abcdefghijklmnop é🌻"):
    """Generate strings of varying length, plus variants near the cutoff's maximum edit distance."""
    rng, texts = random.Random(seed), set()
    for length in [*range(50), 64, 65, 127, 128, 200]:
        original = rng.choices(alphabet, k=length)
        max_edits = int(length * (100 - cutoff) // 50)
        for num_edits in [0, 1, max_edits, max_edits + 1, max_edits + 1]:
            chars = list(original)
            insert_probability = rng.random()
            for _ in range(num_edits):
                if chars and rng.random() > insert_probability:
                    del chars[rng.randrange(len(chars))]
                else:
                    chars.insert(rng.randint(0, len(chars)), rng.choice("XYZ"))
            texts.add("".join(chars))
    return sorted(texts)


def table(spark, texts, column):
    return literal_table(spark, zip(texts), f"{column} string")


@pytest.mark.parametrize("cutoff", [30, 51, 60, 80, 85, 87.5, 93, 100])
def test_index_finds_all_matching_pairs(spark, cutoff):
    texts = make_edited_texts(cutoff, cutoff)
    pairs = similarity.similar_rows(
        table(spark, [*texts, None], "t"), "t", cutoff, compare=F.col
    )
    expected = brute.find_matching_pairs(combinations(texts, 2), cutoff, str)
    assert_same_rows(similarity.to_ordered_value_pairs(pairs, "t"), expected)


@pytest.mark.parametrize("cutoff", [60, 85])
def test_self_join_matches_brute_force_on_all_short_strings_over_two_letters(
    spark, cutoff
):
    texts = sorted(
        "".join(letters) for size in range(8) for letters in product("ab", repeat=size)
    )
    pairs = similarity.similarity_self_join(table(spark, texts, "t"), "t", cutoff)
    assert_same_rows(pairs, brute.similar_names(texts, cutoff))


def test_shortlist_and_index_joins_match_brute_force(spark, scale):
    texts = make_edited_texts(1, 80)
    left, right = texts[::2], texts[::3]
    joined = similarity.similarity_join(
        table(spark, [*left, None], "l"),
        table(spark, [*right, None], "r"),
        "l",
        "r",
        80,
    )
    assert_same_rows(joined, brute.find_matching_pairs(product(left, right), 80, str))


def test_self_join_finds_all_pairs_despite_common_tokens(spark, scale):
    texts = [f"Buying Club {i * 7919:07}" for i in range(120)]
    pairs = similarity.similarity_self_join(table(spark, texts, "t"), "t")
    assert_same_rows(pairs, brute.similar_names(texts))


@pytest.mark.parametrize("shortlist_bytes", [0, shortlist.MAX_SHORTLIST_BYTES])
def test_best_match_breaks_ties_by_earliest_choice(spark, monkeypatch, shortlist_bytes):
    monkeypatch.setattr(shortlist, "MAX_SHORTLIST_BYTES", shortlist_bytes)
    data = [(3, "TY1100"), (2, "TY1950"), (9, "TY1950"), (1, "ABCXY"), (0, None)]
    choices = literal_table(spark, data, "at int, choice string")
    values = table(spark, ["TY1900", "ABCDE", "nothing"], "value")
    matches = similarity.best_match(values, choices, "value", "choice", 60, ["at"])
    assert_same_rows(
        matches, [("TY1900", 2, "TY1950", 1000 / 12), ("ABCDE", 1, "ABCXY", 60.0)]
    )


def test_best_match_returns_no_rows_for_empty_choices(spark, scale):
    values = table(spark, ["a"], "value")
    choices = table(spark, [], "choice")
    assert similarity.best_match(
        values, choices, "value", "choice", 60, ["choice"]
    ).isEmpty()


@pytest.mark.parametrize("shortlist_bytes", [0, shortlist.MAX_SHORTLIST_BYTES])
@pytest.mark.parametrize("cutoff", [50, 60, 62.5])
def test_best_match_handles_any_cutoff_and_master_size(
    spark, monkeypatch, cutoff, shortlist_bytes
):
    monkeypatch.setattr(shortlist, "MAX_SHORTLIST_BYTES", shortlist_bytes)
    texts = [text for text in make_edited_texts(2, 55) if len(text) < 30]
    values = [texts[0], *texts[1::2]]
    choices = texts[::3]
    matches = similarity.best_match(
        table(spark, values, "v"), table(spark, choices, "c"), "v", "c", cutoff, ["c"]
    )
    expected = brute.find_best_matches(values, choices, cutoff, str)
    assert_same_rows(matches, [(value, *match) for value, match in expected.items()])


@pytest.mark.parametrize("cutoff", [0, 100.5])
def test_rejects_invalid_cutoff_before_accessing_inputs(cutoff):
    with pytest.raises(ValueError, match="cutoff"):
        similarity.best_match(None, None, "v", "c", cutoff, ["c"])
    with pytest.raises(ValueError, match="cutoff"):
        similarity.similarity_join(None, None, "v", "c", cutoff)


def candidate_pair_fraction(longer, shorter, cutoff):
    sides = [
        prepare_texts(df.toDF("t").distinct(), F.col("t"), cutoff)
        for df in (longer, shorter)
    ]
    index, probes = (
        side.expand(side.source) for side in signature_tables(*sides, cutoff)
    )
    candidate_count = probes.join(F.broadcast(index), "signature").count()
    return candidate_count / (sides[0].table.rows * sides[1].table.rows)


def test_signature_blocking_prunes_most_pairs(spark, shared_data):
    dataset_dir = f"{shared_data}/sf0.1"
    names = read_dataset(spark, dataset_dir, "web_orders").select(
        sort_words("raw_custnum")
    )
    assert candidate_pair_fraction(names, names, 85) < 0.0025
    master = product_master(spark, dataset_dir).select("pcode")
    unknown_codes = (
        read_all_product_codes(spark, dataset_dir).select("pcode").subtract(master)
    )
    assert (
        candidate_pair_fraction(
            unknown_codes, master, similarity.HIGH_SIMILARITY_CUTOFF
        )
        < 0.005
    )
    assert candidate_pair_fraction(unknown_codes, master, 60) < 0.06


def test_blended_score_rewards_shared_tokens(spark):
    values = table(
        spark, ["TY1100 X", "X TY1100", "see TY1100 please", "red kite box"], "v"
    )
    choices = table(spark, ["TY1100", "kite box set"], "c")
    assert_same_rows(
        best_blended_match(values, choices, "v", "c", 60, ["c"]),
        [
            ("TY1100 X", "TY1100", 95.0),
            ("X TY1100", "TY1100", 95.0),
            ("see TY1100 please", "TY1100", 90.0),
            ("red kite box", "kite box set", 95 * 20 / 24),
        ],
    )


def test_cached_pairs_stay_correct_when_input_changes(spark, tmp_path, monkeypatch):
    def assert_cached_pairs(texts):
        pairs = remembered.find_similar_rows_cached(
            table(spark, texts, "t"), "t", 85, str(tmp_path)
        )
        expected = brute.find_matching_pairs(combinations(texts, 2), 85, str)
        assert_same_rows(
            pairs.selectExpr("left.t a", "right.t b"), [pair[:2] for pair in expected]
        )

    texts = make_edited_texts(3, 85)
    assert_cached_pairs(texts[::2])
    assert_cached_pairs(texts[40:])
    monkeypatch.delattr(remembered, "similar_rows")
    assert_cached_pairs(sorted({*texts[::2], *texts[40:]}))


def test_approximate_pairs_do_not_depend_on_partitioning(spark, scale):
    texts = [*make_edited_texts(5, 95), " ", "b a", "a  b"]
    results = [
        set(rows(similarity.to_ordered_value_pairs(approx_similar_rows(df, "t"), "t")))
        for df in (
            table(spark, texts, "t").distinct().repartition(count) for count in (1, 5)
        )
    ]
    exact_pairs = set(brute.similar_names(texts))
    assert results[0] == results[1]
    assert {pair for pair in exact_pairs if pair[2] == 100} <= results[0] <= exact_pairs
    assert len(results[0]) >= 0.9 * len(exact_pairs)
