import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cleanmart.llm.arrays import lengths_to_offsets
from cleanmart.llm.segments import fit_gumbel, maximal_segments
from cleanmart.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, score_toxicity
from cleanmart.sources.tables import literal_table
from tests.helpers import assert_same_rows, records
from tests.llm.samples import make_edge_case_docs, generate_text, table

# Synthetic insults used as test data.
INSULTS = ["grobnak", "snarfle", "Blorgish"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def brute_force_maximal_segments(scores, start, end):
    """Find the shortest segment with the highest positive sum, then recurse on both sides."""
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    left = brute_force_maximal_segments(scores, start, a)
    right = brute_force_maximal_segments(scores, b, end)
    return [*left, (a, b, sum(scores[a:b])), *right]


@given(st.lists(st.lists(st.integers(-4, 4), max_size=16), min_size=1, max_size=3))
def test_maximal_segments_match_brute_force(sequences):
    scores = sum(sequences, [])
    offsets = lengths_to_offsets(list(map(len, sequences)))
    expected = [
        (index, *segment)
        for index in range(len(sequences))
        for segment in brute_force_maximal_segments(
            scores, offsets[index], offsets[index + 1]
        )
    ]
    assert list(zip(*maximal_segments(np.array(scores, np.int64), offsets))) == expected


def test_fit_gumbel_recovers_distribution_parameters():
    rng = np.random.default_rng(0)
    lengths = rng.integers(10, 5000, 20_000)
    params = fit_gumbel(rng.gumbel(np.log(0.001 * lengths) / 2, 1 / 2).clip(0), lengths)
    assert (params.decay, np.exp(params.log_rate)) == pytest.approx((2, 0.001), rel=0.1)


def make_toxic_text(seed, num_words=120):
    words = generate_text(seed, num_words).split()
    rng = random.Random(seed)
    for pos in rng.sample(range(num_words), 4):
        words[pos] = rng.choice(INSULTS) + rng.choice(["", "s", "!"])
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (i, make_toxic_text(i) if i % 6 == 0 else generate_text(i, 120))
        for i in range(400)
    ] + make_edge_case_docs()
    labels = [(i, int(i % 6 == 0)) for i in range(400)]
    labels += [
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
        (9001, 0),
        (9002, 0),
        (9008, 0),
        (9008, 0),
    ]
    return fit_toxicity(table(spark, docs), literal_table(spark, labels, LABELS_SCHEMA))


def test_classifies_unseen_docs(spark, model):
    docs = [
        (i, make_toxic_text(i) if i % 2 else generate_text(i, 30 * (i % 40)))
        for i in range(1000, 1100)
    ]
    for row in records(score_toxicity(table(spark, docs), model)):
        assert (row["score"] >= THRESHOLD) == bool(row["doc_id"] % 2)


def test_detects_all_toxic_passages_with_unseen_inflections_in_long_doc(spark, model):
    toxic_passage = "GROBNAKING snarfled ka blorgishly grobnakest"
    text = " ".join(
        [
            generate_text("a", 90_000),
            toxic_passage,
            generate_text("b", 110_000),
            toxic_passage,
        ]
    )
    [row] = records(score_toxicity(table(spark, [(1, text)]), model))
    top_passages = sorted(row["passages"], key=lambda passage: passage["e_value"])[:2]
    assert row["score"] >= THRESHOLD
    top_passages.sort(key=lambda passage: passage["start"])
    for passage, start in zip(top_passages, (90_000, 200_005), strict=True):
        assert (
            start - 500 <= passage["start"] <= start
            and start + 5 <= passage["end"] <= start + 500
        )


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs = table(
        spark,
        [*make_edge_case_docs(), (5, make_toxic_text(5)), (None, make_toxic_text(6))],
    )
    assert all(0 <= row["score"] <= 1 for row in records(score_toxicity(docs, model)))
    non_toxic_docs = drop_toxic(docs, model)
    assert non_toxic_docs.columns == docs.columns
    assert_same_rows(non_toxic_docs.select("doc_id", "text"), make_edge_case_docs())


def test_training_respects_label_and_feature_limits(spark):
    docs = table(spark, [(i, generate_text(i, 20)) for i in range(50)])
    labels = literal_table(spark, [(i, 0) for i in range(50)], LABELS_SCHEMA)
    capped_model = fit_toxicity(docs, labels, max_labels=10, max_features=5)
    assert (capped_model.totals.sum(), len(capped_model.features)) == (10, 5)
    assert drop_toxic(docs, capped_model).count() == 50


def test_empty_tables(spark):
    empty_model = fit_toxicity(
        table(spark, []), literal_table(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(table(spark, []), empty_model).isEmpty()
    assert (
        records(score_toxicity(table(spark, [(1, "ka")]), empty_model))[0]["score"]
        == 0.5
    )
