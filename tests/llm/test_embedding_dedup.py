import itertools
import math
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from cleanmart.llm import product_codes, tiles
from cleanmart.llm.embedding_dedup import near_duplicate_embeddings
from cleanmart.sources.tables import literal_table
from tests.helpers import assert_same_rows
from tests.llm.samples import lowest_reached, add_conflicting_columns


def table(spark, vectors):
    schema = "vec_id bigint, embedding array<double>, label int"
    return add_conflicting_columns(literal_table(spark, vectors, schema))


def brute_force_dedup(vectors):
    valid_vectors = [
        (row, vec_id, np.array(vector) / math.hypot(*vector), (label, len(vector)))
        for row, (vec_id, vector, label) in enumerate(vectors)
        if None not in (vec_id, vector, label, *(vector or []))
        and any(vector)
        and all(map(math.isfinite, vector))
    ]
    pairs = itertools.combinations(valid_vectors, 2)
    edges = [(a, b) for a, b in pairs if a[3] == b[3] and a[2] @ b[2] >= 0.93]
    degrees = Counter(node[0] for edge in edges for node in edge)
    component_ids = lowest_reached((a[1], b[1]) for a, b in edges)
    return [
        (i, degrees[row], component_ids.get(i, i), component_ids.get(i, i) == i)
        for row, (i, _, _) in enumerate(vectors)
    ]


def make_clustered_embeddings(dimensions):
    """Generate clustered embeddings plus edge-case rows.

    Cosine similarities within a cluster fall on both sides of the threshold.
    """
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((30, dimensions))[
        np.minimum(rng.integers(0, 45, 300), 29)
    ]
    points = (centroids + 0.28 * rng.standard_normal(centroids.shape)).tolist()
    first = points[0]
    edge_cases = [
        None,
        [],
        [0.0] * dimensions,
        [None, *first[1:]],
        [math.nan, *first[1:]],
    ]
    edge_cases += [
        [math.inf, *first[1:]],
        first,
        first,
        [*first, 0.0],
        [1e200 * x for x in first],
    ]
    vectors = [(i, vector, i % 2) for i, vector in enumerate(points)]
    vectors += [
        (1000 + i, vector, 0) for i, vector in enumerate(edge_cases + edge_cases)
    ]
    vectors += [vectors[4], (4, points[9], 1)]
    return [*vectors, (None, first, 0), (-1, first, None), (-2, first, None)]


@pytest.mark.parametrize(
    ("dimensions", "scale"), [(64, "large"), (3, "small")], indirect=["scale"]
)
def test_matches_brute_force(spark, monkeypatch, dimensions, scale):
    if scale == "large":
        monkeypatch.setattr(tiles, "SLICE_ROWS", 8)
    vectors = make_clustered_embeddings(dimensions)
    result_df = near_duplicate_embeddings(table(spark, vectors))
    assert_same_rows(result_df, brute_force_dedup(vectors))


@pytest.mark.parametrize("slice_rows", [2, tiles.SLICE_ROWS])
def test_small_groups_skip_per_tile_comparison(spark, monkeypatch, slice_rows):
    def fail_if_called(*_):
        raise AssertionError("A small tile was compared on its own")

    monkeypatch.setattr(tiles.Tile, "in_common", fail_if_called)
    monkeypatch.setattr(tiles, "SLICE_ROWS", slice_rows)
    rng = np.random.default_rng(1)
    groups = np.repeat(np.arange(40), np.arange(40) % 5 + 1)
    points = rng.standard_normal((40, 64))[groups] + 0.28 * rng.standard_normal(
        (len(groups), 64)
    )
    vectors = list(zip(itertools.count(), points.tolist(), groups.tolist()))
    _, last, label = vectors[-1]
    vectors += [
        vectors[-1],
        (0, last, label),
        (None, last, label),
        (-1, last, None),
        (-2, None, 0),
    ]
    assert_same_rows(
        near_duplicate_embeddings(table(spark, vectors)), brute_force_dedup(vectors)
    )


def test_empty_table(spark):
    assert near_duplicate_embeddings(table(spark, [])).isEmpty()


def make_unit_vectors(seed, count, dimensions):
    vectors = np.random.default_rng(seed).standard_normal((count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_list_decoding_matches_exhaustive_search():
    codes = product_codes.design_codes(32, vectors=50, cosine=0.93, miss_rate=0.1)
    code = codes.directions[0]
    vectors = make_unit_vectors(1, 200, 32)
    codewords = (code[:, 0, :, None] + code[:, 1, None, :]).reshape(32, -1)
    scores = vectors @ codewords
    match_mask = (scores >= codes.height) | (
        scores == scores.max(axis=1, keepdims=True)
    )
    assert np.allclose(np.linalg.norm(codewords, axis=0), 1)
    decoded = product_codes.list_decode(code, codes.height, vectors)
    assert sorted(zip(*decoded)) == list(zip(*match_mask.nonzero()))


@pytest.mark.parametrize("height", [-1.0, 0.3, 1.0])
def test_three_block_decoding_matches_exhaustive_search_across_thresholds(height):
    code = product_codes.design_codes(24, 2000, cosine=0.93, miss_rate=0.1).directions[
        0, :, :, :9
    ]
    vectors = make_unit_vectors(1, 50, 24)
    codewords = [
        code[:, [0, 1, 2], indices].sum(axis=1)
        for indices in itertools.product(range(9), repeat=3)
    ]
    scores = vectors @ np.transpose(codewords)
    match_mask = (scores >= height) | (scores == scores.max(axis=1, keepdims=True))
    decoded = product_codes.list_decode(code, height, vectors)
    assert sorted(zip(*decoded)) == list(zip(*match_mask.nonzero()))


def decode_with_peak_bytes(code, threshold, vectors):
    tracemalloc.start()
    try:
        row_indices, _ = product_codes.list_decode(code, threshold, vectors)
        return row_indices, tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_list_decoding_peak_memory_is_bounded_by_score_and_output_size():
    codes = product_codes.design_codes(64, vectors=10**6, cosine=0.93, miss_rate=0.1)
    code = codes.directions[0]
    vectors = make_unit_vectors(1, 1000, 64)
    scores = np.tensordot(vectors, code, axes=1)
    row_indices, peak_bytes = decode_with_peak_bytes(code, codes.height, vectors)
    assert peak_bytes < 2.5 * scores.nbytes
    worst_case_vectors = vectors[[np.bincount(row_indices).argmax()] * len(vectors)]
    row_indices, peak_bytes = decode_with_peak_bytes(
        code, codes.height, worst_case_vectors
    )
    assert peak_bytes < 2.5 * scores.nbytes + 12 * row_indices.nbytes


def test_billion_scale_codes_recall_pairs_at_threshold_with_few_false_positives():
    codes = product_codes.design_codes(64, vectors=10**9, cosine=0.93, miss_rate=1e-4)
    anchors = make_unit_vectors(1, 500, 64)
    orthogonal = make_unit_vectors(2, 500, 64)
    orthogonal -= anchors * np.sum(anchors * orthogonal, axis=1, keepdims=True)
    neighbors = (
        0.93 * anchors
        + math.sqrt(1 - 0.93**2)
        * orthogonal
        / np.linalg.norm(orthogonal, axis=1)[:, None]
    )
    anchor_filters, neighbor_filters = (
        set(zip(*product_codes.assign_filters(codes, vectors)))
        for vectors in (anchors, neighbors)
    )
    assert len({row for row, _ in anchor_filters & neighbor_filters}) == 500
    assert len({key for _, key in anchor_filters}) == len(anchor_filters)
    assert (
        len(anchor_filters) / 500 / len(codes.directions)
        < 1.5 * product_codes.FILTERS_PER_CODE
    )
