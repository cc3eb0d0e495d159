import itertools
import random

import numpy as np
import pytest

from cleanmart.llm import components, hyperminhash, tiles
from cleanmart.llm.arrays import mix64
from cleanmart.llm.near_dedup import drop_near_duplicates, near_duplicates
from cleanmart.sources.tables import literal_table
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    lowest_reached,
    make_edge_case_docs,
    generate_text,
    replace_random_words,
    table,
    split_words,
)


def brute_force_dedup(docs, size):
    def get_shingles(words):
        starts = range(max(len(words) - size + 1, bool(words)))
        return {tuple(words[start : start + size]) for start in starts}

    shingle_sets = [
        (doc_id, get_shingles(split_words(text, lower=True))) for doc_id, text in docs
    ]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    component_ids = lowest_reached(
        (i, j)
        for (i, a), (j, b) in itertools.combinations(candidates, 2)
        if 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b))
    )
    return [
        (i, len(shingles), component_ids.get(i, i), component_ids.get(i, i) == i)
        for i, shingles in shingle_sets
    ]


def make_corpus():
    base_words = generate_text("story", 400).split()
    texts = [" ".join(base_words[start : start + 100]) for start in range(0, 200, 8)]
    texts += [
        replace_random_words(generate_text("crowd", 100), seed % 9, seed)
        for seed in range(60)
    ]
    texts += [
        f"{generate_text('banner', 60)} {generate_text(seed, seed)}"
        for seed in range(4, 40)
    ]
    texts += [
        "a b c d e",
        "A  b\tC d e f",
        "a b c d",
        "one",
        "ONE",
        "é",
        "É",
        "x y",
        "x y x y",
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_docs()]


@pytest.mark.parametrize(
    ("size", "scale"), [(2, "large"), (5, "small")], indirect=["scale"]
)
def test_matches_brute_force(spark, monkeypatch, size, scale):
    if scale == "large":
        monkeypatch.setattr(tiles, "SLICE_ROWS", 5)
    assert_same_rows(
        near_duplicates(table(spark, make_corpus()), size),
        brute_force_dedup(make_corpus(), size),
    )


def test_keeps_one_row_per_duplicate_cluster(spark):
    text = generate_text(1, 300)
    expected = [
        (2, text),
        (4, None),
        (5, None),
        (None, text),
        (6, generate_text(2, 300)),
    ]
    docs = table(
        spark,
        [
            *expected,
            (2, text),
            (3, replace_random_words(text, 1, 0)),
            (7, text.replace(" ", "\n")),
        ],
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_same_rows(result.select("doc_id", "text"), expected)


def test_empty_table(spark):
    assert near_duplicates(table(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("size", "shared"), [(9, 8), (90, 80), (9000, 8000), (5000, 0)]
)
def test_jaccard_estimates_are_unbiased(size, shared):
    starts = np.arange(400)[:, None] * 10**6 + [0, size - shared]
    hashes = mix64((starts.reshape(-1, 1) + np.arange(size)).ravel())
    registers = hyperminhash.sketch(hashes, np.arange(801) * size)
    estimates = hyperminhash.estimate_jaccard(
        registers[::2], registers[1::2], size, size
    )
    bias = estimates.mean() - shared / (2 * size - shared)
    assert abs(bias) < 3.5 * estimates.std() / 20
    keys = hyperminhash.band_keys(registers, hyperminhash.rows_per_band(0.8, 1e-5))
    assert set((keys[::2] == keys[1::2]).any(axis=1)) == {shared > 0}


def test_connected_components_span_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_BLOCK", 100)
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(150)] + [(1200, i) for i in range(1000, 1100)]
    edges += [(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(100)]
    edges = [(a, b) for a, b in edges if a != b]
    edges_df = literal_table(
        spark, [*edges, (None, 1), (7777, 7777)], "a bigint, b bigint"
    )
    assert_same_rows(
        components.find_connected_components(edges_df).df, lowest_reached(edges).items()
    )
