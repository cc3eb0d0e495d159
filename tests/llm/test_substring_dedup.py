import numpy as np
import pytest

from cleanmart.llm import bloom, substring_dedup
from cleanmart.llm.arrays import mix64
from cleanmart.llm.substring_dedup import dedup_substrings
from tests.helpers import assert_same_rows, rows
from tests.llm.samples import (
    make_edge_case_docs,
    generate_text,
    replace_random_words,
    table,
    split_words,
)


def brute_force_dedup(docs, window):
    def hash_windows(doc_id, words):
        starts = range(len(words) - window + 1) if doc_id is not None else []
        return [(start, hash(tuple(words[start : start + window]))) for start in starts]

    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in docs]
    min_doc_id_by_hash = {}
    for doc_id, words in tokenized_docs:
        for _, key in hash_windows(doc_id, words):
            min_doc_id_by_hash[key] = min(min_doc_id_by_hash.get(key, doc_id), doc_id)
    for doc_id, words in tokenized_docs:
        starts = [
            start
            for start, key in hash_windows(doc_id, words)
            if min_doc_id_by_hash[key] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(remaining_words)


def make_corpus():
    base_words = generate_text("story", 400).split()
    texts = [" ".join(base_words[7 * i : 7 * i + 44 + i % 30]) for i in range(45)] + [
        " ".join(base_words)
    ]
    texts += [
        replace_random_words(generate_text("copy", 300), seed % 5, seed)
        for seed in range(10)
    ]
    texts += [
        f"{generate_text(i, i % 9)}\n{generate_text('banner', 53)}\t{generate_text(-i, i % 4)}"
        for i in range(90)
    ]
    texts += [
        "echo " * 200,
        "echo " * 49,
        "echo\n" * 60,
        "ECHO " * 60,
        f"{generate_text('own', 60)} " * 2,
    ]
    texts += [generate_text("long", 190_000)[-2000:]]
    return [
        (i * 37 % 1000 * 10, text) for i, text in enumerate(texts)
    ] + make_edge_case_docs()


@pytest.mark.parametrize(
    ("window", "suffixes_per_group"), [(50, 500_000), (50, 100), (7, 5000)]
)
def test_matches_brute_force(spark, window, suffixes_per_group):
    result = dedup_substrings(table(spark, make_corpus()), window, suffixes_per_group)
    assert_same_rows(result.drop("removed"), brute_force_dedup(make_corpus(), window))


def test_minimizer_collisions_do_not_affect_result(spark, scale, monkeypatch):
    monkeypatch.setattr(
        substring_dedup, "_minimizers", lambda fingerprints, _: fingerprints * 0
    )
    result = dedup_substrings(table(spark, make_corpus()))
    assert_same_rows(result.drop("removed"), brute_force_dedup(make_corpus(), 50))


def test_removed_spans_are_maximal(spark):
    docs = [(1, "a b c d x e f g"), (2, "z a b c d z e f g a b c")]
    removed_spans = dict(
        rows(dedup_substrings(table(spark, docs), 3).select("doc_id", "removed"))
    )
    assert removed_spans == {
        1: [],
        2: [{"start": 1, "end": 5}, {"start": 6, "end": 12}],
    }


def test_empty_table(spark):
    assert dedup_substrings(table(spark, [])).isEmpty()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    keys = mix64(np.arange(200_000))
    filter_words = bloom.build_filter(keys[:100_000])
    single_shard_filter = bloom.ShardedArray(
        filter_words, np.array([0, len(filter_words)])
    )
    hits = bloom.may_contain(single_shard_filter, np.zeros(200_000, int), keys)
    assert hits[:100_000].all() and hits[100_000:].mean() < 1 / 70
