import math
import random
from collections import Counter

import pytest

from cleanmart.llm import language_model as lm
from tests.helpers import assert_same_rows, records, rows
from tests.llm.samples import make_edge_case_docs, generate_text, table, split_words

START, END = " start", " end"
PHRASES = [generate_text(seed, 4) for seed in range(40)]


def sample_phrases(seed):
    return " ".join(random.Random(seed).choices(PHRASES, k=20))


TRAINING_DOCS = [(i, sample_phrases(i)) for i in range(150)] + make_edge_case_docs()
HELD_OUT_DOCS = [
    (500, sample_phrases(500)),
    (501, " ".join(sample_phrases(500).split()[::-1])),
    (502, "never seen Ka"),
]


def tokenize_text(text):
    return [*split_words(text, lower=True), END]


def score_unigram_baseline(docs):
    counts = Counter(
        token for _, text in TRAINING_DOCS for token in tokenize_text(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in docs:
        token_counts = [counts[token] for token in tokenize_text(text)]
        score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), score


def build_exact_scorer(order):
    """Build a reference scorer for the same model, using a dict to avoid false positives."""
    counts = Counter()
    for _, text in TRAINING_DOCS:
        tokens = [START] * order + tokenize_text(text)
        for n in range(1, order + 1):
            counts.update(
                tuple(tokens[end - n : end]) for end in range(order, len(tokens) + 1)
            )
    unigram_counts = [
        count
        for ngram, count in counts.items()
        if len(ngram) == 1 and ngram != (START,)
    ]
    smoothed_total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def get_quantised_count(ngram):
        lower_bound = 1 << counts[tuple(ngram)].bit_length() >> 1
        return math.sqrt(lower_bound * (2 * lower_bound - 1))

    def score(text):
        tokens = [START] * order + tokenize_text(text)
        log_prob = 0
        for end in range(order + 1, len(tokens) + 1):
            prob = (get_quantised_count(tokens[end - 1 : end]) + 0.1) / smoothed_total
            for n in range(2, order + 1):
                context_count = get_quantised_count(tokens[end - n : end - 1])
                weight = (
                    lm.MAX_WEIGHT
                    * context_count
                    / (context_count + lm.HALF_WEIGHT_COUNT)
                )
                prob += weight * (
                    get_quantised_count(tokens[end - n : end]) / max(context_count, 1)
                    - prob
                )
            log_prob += math.log10(prob)
        return log_prob

    return score


@pytest.fixture(scope="module", params=[2, 3])
def model(request, spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lm, "TEXT_BYTES_PER_SHARD", 400_000)
        return lm.train_language_model(table(spark, TRAINING_DOCS), request.param)


def test_unigram_baseline_matches_reference(spark, model):
    scored_df = lm.score_documents(table(spark, TRAINING_DOCS + HELD_OUT_DOCS), model)
    assert model.shards > 1
    assert_same_rows(
        scored_df.drop("score"), score_unigram_baseline(TRAINING_DOCS + HELD_OUT_DOCS)
    )


def test_approximate_scores_are_close_to_exact_scores(spark, model):
    docs = dict(TRAINING_DOCS[:20] + HELD_OUT_DOCS[:1])
    exact_scorer = build_exact_scorer(model.totals.order)
    for row in records(lm.score_documents(table(spark, docs.items()), model)):
        assert row["score"] == pytest.approx(
            exact_scorer(docs[row["doc_id"]]), rel=0.04
        )


def test_score_depends_on_word_order(spark, model):
    original_row, reversed_row, _ = sorted(
        rows(lm.score_documents(table(spark, HELD_OUT_DOCS), model))
    )
    assert original_row[3] == pytest.approx(reversed_row[3])
    assert original_row[4] > original_row[3] / 2 and reversed_row[4] < reversed_row[3]


@pytest.mark.parametrize("shard_bytes", [lm.TEXT_BYTES_PER_SHARD, 60_000])
def test_shuffle_scoring_matches_broadcast_scoring(
    spark, model, monkeypatch, shard_bytes
):
    monkeypatch.setattr(lm, "TEXT_BYTES_PER_SHARD", shard_bytes)
    docs_df = table(spark, TRAINING_DOCS + HELD_OUT_DOCS)
    shuffle_scores_df = lm.score_documents(docs_df, model, max_broadcast_bytes=0)
    assert_same_rows(shuffle_scores_df, rows(lm.score_documents(docs_df, model)))


@pytest.mark.parametrize("limit", [-1, 1000])
def test_empty_tables(spark, limit):
    empty_model = lm.train_language_model(table(spark, []))
    assert lm.score_documents(table(spark, []), empty_model, limit).isEmpty()
    scored_df = lm.score_documents(table(spark, [(1, "ka")]), empty_model, limit)
    assert rows(scored_df) == [(1, 2, 0, 0.0, 0.0)]
