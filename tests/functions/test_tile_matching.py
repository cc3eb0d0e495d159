import random
from itertools import product

import pyarrow as pa
import pytest

from cleanmart.functions import scores, tile_matching
from tests import brute_force as brute


def make_similar_texts(seed):
    """Generate random strings of several lengths, plus variants with cumulative random edits."""
    rng, texts = random.Random(seed), set()
    for length in [*range(12), 20]:
        chars = rng.choices("abcdefgh é🌻", k=length)
        for _ in range(5):
            texts.add("".join(chars))
            pos = rng.randint(0, len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "X"])
    return sorted(texts)


@pytest.mark.parametrize("cost", [0, 10**9], ids=["signatures", "bitmaps"])
@pytest.mark.parametrize("cutoff", [30, 50, 60, 80, 85, 87.5, 100])
def test_finds_all_matching_pairs_in_tile(monkeypatch, cutoff, cost):
    monkeypatch.setattr(tile_matching, "PROBE_COST", cost)
    monkeypatch.setattr(tile_matching, "HIT_COST", cost)
    texts = make_similar_texts(cutoff)
    table = pa.table({"id": range(len(texts)), "text": texts})
    actual = {
        (texts[pair["left_id"]], texts[pair["right_id"]], pair["score"])
        for batch in tile_matching.find_tile_matches(table, table, cutoff, within=False)
        for pair in batch.to_pylist()
    }
    assert actual == set(brute.find_matching_pairs(product(texts, texts), cutoff, str))


def test_many_long_pairs_are_scored_in_batch(monkeypatch):
    """Use synthetic strings with lengths on either side of a machine word boundary."""
    monkeypatch.delattr(scores, "Scorer")
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("abc é🌻\0", k=size))
        for size in (65, 125, 126, 127, 128, 200)
    ]
    pairs = product(["", "a" * 190, *texts], ["X" * 70, "a" * 189, *texts])
    lefts, rights, expected = zip(*list(brute.find_matching_pairs(pairs, 0, str)) * 70)
    assert (
        tuple(scores.pair_ratios(pa.array(lefts), pa.array(rights)).to_pylist())
        == expected
    )
